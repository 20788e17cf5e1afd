"""Job run and cost dashboards. Lookback windows start `days` days before `as_of` and have no upper bound."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    lower,
    try_divide,
    when,
)

from churnmill.functions.clock import days_before, start_of_day, utc_date

FEATURE_JOB = "feature_computation"
PUBLISH_JOB = "publish_online"


def has_status(status: str) -> Column:
    """Compare `status` to the lowercased status column, since casing varies between jobs."""
    return lower("status") == status


def with_throughput(runs: DataFrame) -> DataFrame:
    """Add `rows_per_second`. It is 0 if the duration is zero or negative, otherwise null if an input is null."""
    duration = col("duration_seconds")
    throughput = when(duration <= 0, 0.0).otherwise(
        try_divide("num_customers_processed", duration)
    )
    return runs.withColumn("rows_per_second", throughput)


def filter_by_job(job_runs: DataFrame, job_name: str) -> DataFrame:
    return job_runs.filter(col("job_name") == job_name)


def computation_health(runs: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return the feature job's daily run count, mean duration, failure count and max throughput, newest first."""
    return _daily_feature_runs(runs, as_of, days).drop("avg_throughput")


def computation_performance(runs: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return the feature job's daily run count, mean duration, mean throughput and failure count, newest first."""
    return _daily_feature_runs(runs, as_of, days).drop("max_throughput")


def job_success_rate(job_runs: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return run counts, success rate and mean duration per job and day, newest first."""
    success_count = count_if(has_status("success"))
    return (
        _filter_recent_runs(job_runs, as_of, days)
        .groupBy("job_name", "run_date")
        .agg(
            count("*").alias("total_runs"),
            success_count.alias("successful_runs"),
            (success_count / count("*")).alias("success_rate"),
            (avg("duration_seconds") / 60).alias("avg_duration_minutes"),
        )
        .orderBy(desc("run_date"), asc_nulls_last("job_name"))
    )


def compute_cost(usage: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return DBU usage, cost and mean uptime per cluster and day, ordered by date and then cost, both descending."""
    return (
        usage.filter(col("usage_date") >= days_before(as_of, days))
        .groupBy("usage_date", "cluster_name")
        .agg(
            F.sum("dbu_consumed").alias("total_dbu"),
            F.sum(col("dbu_consumed") * col("dbu_cost")).alias("total_cost_usd"),
            avg("cluster_uptime_hours").alias("avg_uptime_hours"),
        )
        .orderBy(desc("usage_date"), desc("total_cost_usd"))
    )


def _filter_recent_runs(runs: DataFrame, as_of: date, days: int) -> DataFrame:
    recent_df = runs.filter(
        col("run_timestamp") >= start_of_day(days_before(as_of, days))
    )
    return recent_df.withColumn("run_date", utc_date("run_timestamp"))


def _daily_feature_runs(runs: DataFrame, as_of: date, days: int) -> DataFrame:
    return (
        with_throughput(_filter_recent_runs(runs, as_of, days))
        .groupBy("run_date")
        .agg(
            count("*").alias("num_runs"),
            avg("duration_seconds").alias("avg_duration_sec"),
            avg("rows_per_second").alias("avg_throughput"),
            count_if(has_status("failed")).alias("failed_runs"),
            F.max("rows_per_second").alias("max_throughput"),
        )
        .orderBy(desc("run_date"))
    )
