import pytest

from churnmill.cli.jobs import JOBS
from churnmill.cli.main import execute, main, parse_arguments
from churnmill.plans.index import discover_plans
from churnmill.sources.catalog import Namespace
from tests.helpers import TODAY, days_before_today, collect_tuples


def test_cli_runs_end_to_end_from_data_generation_to_predictions(
    spark, tmp_path, capsys
):
    jobs = "generate setup nightly incremental snapshot clean train score erase optimize describe"
    options = f"--namespace cli --location {tmp_path} --size small --buckets 2 --as-of {TODAY}"
    execute(spark, parse_arguments(f"run {jobs} {options}".split()))
    assert Namespace(spark, "cli")["churn_predictions"].dropna().count() == 1000
    assert "churn_model version 1" in capsys.readouterr().out


def test_cli_runs_monitoring_and_streaming_jobs_on_extract(
    spark, awkward_extract, capsys
):
    streaming_jobs = "stream-publish stream-features stream-events stream-monitor"
    jobs = f"attach {streaming_jobs} train stream-score log-predictions settle monitor drift dashboards views describe"
    execute(
        spark,
        parse_arguments(
            f"run {jobs} --namespace watch --source {awkward_extract} --as-of {TODAY}".split()
        ),
    )
    execute(spark, parse_arguments(["show", "label_profile", awkward_extract]))
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "stream-score: caught up",
            '"data_quality"',
            "sync_status",
            "churn_rate",
        )
    )


def test_show_writes_full_plan_output_for_as_of_date(spark, awkward_extract, tmp_path):
    output_path = str(tmp_path / "series")
    arguments = [
        "show",
        "daily_metrics",
        awkward_extract,
        "--as-of",
        str(days_before_today(40)),
        "--output",
        output_path,
    ]
    execute(spark, parse_arguments(arguments))
    assert collect_tuples(spark.read.parquet(output_path), "metric_date") == [
        (days_before_today(days),) for days in range(404, 39, -1)
    ]


def test_missing_source_is_reported_before_any_job_runs(capsys):
    with pytest.raises(SystemExit):
        parse_arguments("run setup load --namespace shop".split())
    assert "--source is needed for load" in capsys.readouterr().err


def test_every_job_and_plan_is_listed_with_a_description(capsys):
    main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in entries] == [*JOBS, *discover_plans()]
