"""Run one job over a corpus and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from churnmill.llm import queries
from churnmill.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.benchmark_leaks,
        queries.secret_findings,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.chat_transcripts,
        queries.token_ids,
        queries.token_round_trip,
        queries.replica_faults,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    job_help = "\n".join(f"  {name:<23}{job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "churnmill.llm",
        description=__doc__,
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=list(JOBS), metavar="JOB")
    parser.add_argument("source", help="the folder of the corpus")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
