"""Dashboard views that are created once and reflect the current date and table contents at query time.

They are plain SQL views in the catalog, so any session can read them. As with any table, a long-lived session sees
files added by other sessions after ``REFRESH TABLE``, or after ``spark.sql.metadataCacheTTLSeconds`` expires.
"""

from datetime import date

from churnmill.features.definitions import CUSTOMER_KEY, RECENCY
from churnmill.functions.clock import SECONDS_PER_DAY
from churnmill.monitoring.feature_health import STALE_DAYS
from churnmill.monitoring.operations import FEATURE_JOB
from churnmill.sources.catalog import Namespace, Table, TableSpec
from churnmill.sources.local import create_dataframe

PERFORMANCE_DAYS = 7
VIEW_DATE = TableSpec(
    "view_date",
    "The date that the live views take as today, if any",
    schema="today date",
)

COMPUTATION_PERFORMANCE_SQL = f"""
    SELECT date_from_unix_date(int(floor(unix_seconds(run_timestamp) / {SECONDS_PER_DAY}))) AS run_date,
           count(*) AS num_runs,
           avg(duration_seconds) AS avg_duration_sec,
           avg(if(duration_seconds <= 0, 0, try_divide(num_customers_processed, duration_seconds))) AS avg_throughput,
           count_if(lower(status) = 'failed') AS failed_runs
    FROM {{table}}
    WHERE job_name = '{FEATURE_JOB}'
      AND run_timestamp >= timestamp_seconds((unix_date({{today}}) - {PERFORMANCE_DAYS}) * {SECONDS_PER_DAY}L)
    GROUP BY run_date
    ORDER BY run_date DESC"""
FRESHNESS_SQL = f"""
    SELECT {{today}} AS check_date, *, try_divide(stale_features, total_customers) AS stale_pct
    FROM (
        SELECT count(*) AS total_customers,
               max(recency) AS oldest_activity_days,
               count_if(recency > {STALE_DAYS}) AS stale_features
        FROM (SELECT max_by({RECENCY}, feature_timestamp) AS recency FROM {{table}} GROUP BY {CUSTOMER_KEY})
    )"""
# Maps each view name to its source table and query template.
LIVE_VIEWS = {
    "feature_computation_performance": ("job_runs", COMPUTATION_PERFORMANCE_SQL),
    "feature_freshness": ("feature_updates", FRESHNESS_SQL),
}


def install_views(namespace: Namespace) -> dict[str, Table]:
    """Create or replace each view whose source table exists in the namespace, and return the views by name."""
    utc_date_sql = f"date_from_unix_date(int(unix_seconds(current_timestamp()) DIV {SECONDS_PER_DAY}))"
    today_sql = f"(SELECT coalesce(max(today), {utc_date_sql}) FROM {namespace.ensure(VIEW_DATE).identifier})"
    views = {}
    for name, (table_name, query) in LIVE_VIEWS.items():
        if (table := namespace.table(table_name)).exists():
            views[name] = namespace.table(name)
            definition = query.format(table=table.identifier, today=today_sql)
            namespace.spark.sql(
                f"CREATE OR REPLACE VIEW {views[name].identifier} AS {definition}"
            )
    return views


def set_view_date(namespace: Namespace, as_of: date | None) -> None:
    """Pin the views to a fixed date, or pass None to use the current UTC date again."""
    namespace.save(
        VIEW_DATE,
        create_dataframe(namespace.spark, [{"today": as_of}], VIEW_DATE.schema),
    )
