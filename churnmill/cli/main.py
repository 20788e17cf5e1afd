"""Customer features, churn models and their monitoring as PySpark jobs."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnmill.cli.jobs import JOBS, JOBS_REQUIRING_SOURCE, LOOKUPS, TRAINERS
from churnmill.datagen.datasets import PRESETS
from churnmill.functions.clock import utc_now
from churnmill.functions.draws import DEFAULT_SEED
from churnmill.jobs.tables import CHURN_MODEL, CUSTOMER_FEATURES
from churnmill.plans.extract import AS_OF
from churnmill.plans.index import discover_plans, accepts_as_of
from churnmill.session import build_session
from churnmill.sources.catalog import Namespace, Table
from churnmill.sources.schemas import SOURCE_SCHEMAS


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_arguments(argv)
    if options.command == "list":
        _list_commands()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("churnmill").setLevel(logging.INFO)
    # Use an in-memory catalog for plans so their temporary namespaces don't accumulate in a shared metastore.
    catalog_conf = (
        {"spark.sql.catalogImplementation": "in-memory"}
        if options.command == "show"
        else {}
    )
    spark = build_session(settings=catalog_conf)
    spark.sparkContext.setLogLevel("WARN")
    execute(spark, options)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="churnmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job and plan")
    _add_run_options(
        subparsers.add_parser(
            "run", help="run jobs one after the other, stopping at the first failure"
        )
    )

    show_parser = subparsers.add_parser(
        "show", help="print the first rows of a plan's result, or write all of them"
    )
    show_parser.add_argument("plan", choices=sorted(discover_plans()), metavar="PLAN")
    show_parser.add_argument("source", help="the folder of the extract")
    show_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=AS_OF, help="default: %(default)s"
    )
    show_parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )

    options = parser.parse_args(argv)
    if (
        options.command == "run"
        and options.source is None
        and JOBS_REQUIRING_SOURCE.intersection(options.jobs)
    ):
        parser.error(
            f"--source is needed for {', '.join(sorted(JOBS_REQUIRING_SOURCE.intersection(options.jobs)))}"
        )
    return options


def execute(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.command == "run":
        namespace = Namespace.create(spark, options.namespace, options.location)
        for job_name in options.jobs:
            _print_result(job_name, JOBS[job_name](namespace, options))
        return
    plan = discover_plans()[options.plan]
    result_df = (
        plan(spark, options.source, options.as_of)
        if accepts_as_of(plan)
        else plan(spark, options.source)
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _print_result(options.plan, result_df)


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "jobs", nargs="+", choices=list(JOBS), metavar="JOB", help="any of: %(choices)s"
    )
    parser.add_argument("--namespace", required=True, help="schema or catalog.schema")
    parser.add_argument(
        "--location",
        help="where a new namespace keeps its files (default: the warehouse)",
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="default: today in UTC",
    )

    tables = parser.add_argument_group("tables")
    tables.add_argument(
        "--source", help="the folder of the extract to attach, load or stream"
    )
    tables.add_argument(
        "--tables",
        nargs="+",
        default=list(SOURCE_SCHEMAS),
        help="what to attach (default: all)",
    )
    tables.add_argument(
        "--buckets", type=int, help="set the feature table up with this many buckets"
    )
    tables.add_argument(
        "--skip-invalid",
        action="store_true",
        help="keep invalid features out instead of failing",
    )
    tables.add_argument(
        "--start-over",
        action="store_true",
        help="let the incremental job read all transactions again",
    )
    tables.add_argument(
        "--table", default=CUSTOMER_FEATURES.name, help="the table to optimize"
    )
    tables.add_argument(
        "--cluster-by", nargs="+", help="cluster on these columns instead of compacting"
    )

    synthetic = parser.add_argument_group("synthetic data")
    synthetic.add_argument("--size", choices=list(PRESETS), default="medium")
    synthetic.add_argument(
        "--customers", type=int, help="generate this many instead of what the size has"
    )
    synthetic.add_argument(
        "--corruption-rate", type=float, default=0.0, help="the share of rows to damage"
    )
    synthetic.add_argument("--seed", type=int, default=DEFAULT_SEED)

    models = parser.add_argument_group("models")
    models.add_argument("--model", default=CHURN_MODEL)
    models.add_argument(
        "--version", type=int, help="default: the newest to score with, 1 to monitor"
    )
    models.add_argument("--algorithm", choices=list(TRAINERS), default="logistic")
    models.add_argument(
        "--features",
        choices=list(LOOKUPS),
        default="current",
        help="which features to train on",
    )
    models.add_argument("--experiment", default="churn-prediction")
    models.add_argument(
        "--endpoint", default="churn-main", help="the endpoint to monitor"
    )
    models.add_argument(
        "--log", default="inference_log", help="the table of predictions to monitor"
    )

    streams = parser.add_argument_group("streams")
    streams.add_argument(
        "--interval",
        help='keep running, such as "5 minutes" (default: catch up and end)',
    )
    streams.add_argument(
        "--files-per-batch",
        type=int,
        default=1000,
        help="the most files in a micro-batch",
    )


def _list_commands() -> None:
    for title, registry in (
        ("Jobs, for run", JOBS),
        ("Plans, for show", discover_plans()),
    ):
        print(f"{title}:")
        for name, func in registry.items():
            print(f"  {name:<33}{func.__doc__.splitlines()[0]}")


def _print_result(title: str, result: object) -> None:
    if isinstance(result, dict):
        for name, value in result.items():
            _print_result(name, value)
    elif isinstance(result, Table):
        _print_result(f"{title}: {result}", result.read())
    elif isinstance(result, DataFrame):
        print(title)
        result.show(truncate=40)
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
        print(f"{title}: caught up")
    else:
        print(f"{title}: {result}")
