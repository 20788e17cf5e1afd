"""CLI job registry. Each job maps the parsed options to a library call."""

from argparse import Namespace as Options
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from churnmill.datagen.datasets import PRESETS, ShopDataset
from churnmill.functions.clock import end_of_day, utc_now
from churnmill.jobs import (
    dashboards,
    erasure,
    incremental,
    ingest,
    monitoring,
    refresh,
    scoring,
    synthetic,
    training,
)
from churnmill.jobs.daily import run_daily_pipeline
from churnmill.jobs.intraday import IntradayResult, refresh_and_publish_changes
from churnmill.jobs.live_views import install_views
from churnmill.jobs.prediction_log import backfill_prediction_labels
from churnmill.jobs.tables import CHURN_LOOKUPS, POINT_IN_TIME_LOOKUPS
from churnmill.ml.forest import fit_forest
from churnmill.ml.logistic import fit_logistic
from churnmill.sources.catalog import Namespace, Table
from churnmill.sources.files import read_source, source_path
from churnmill.store import describe, maintenance
from churnmill.streaming.features import (
    maintain_customer_features,
    maintain_event_features,
    publish_updates,
)
from churnmill.streaming.model_alerts import monitor_model
from churnmill.streaming.monitoring import monitor_endpoints
from churnmill.streaming.scoring import score_events
from churnmill.streaming.sources import stream_folder

Job = Callable[[Namespace, Options], object]

JOBS: dict[str, Job] = {}
JOBS_REQUIRING_SOURCE: set[str] = set()
TRAINERS = {"logistic": fit_logistic, "forest": fit_forest}
LOOKUPS = {"current": CHURN_LOOKUPS, "point-in-time": POINT_IN_TIME_LOOKUPS}


def job(name: str, needs_source: bool = False) -> Callable[[Job], Job]:
    """Register a function as a CLI job under `name`. Its docstring is used as the help text."""

    def register(func: Job) -> Job:
        JOBS[name] = func
        if needs_source:
            JOBS_REQUIRING_SOURCE.add(name)
        return func

    return register


@job("attach", needs_source=True)
def attach(namespace: Namespace, options: Options) -> str:
    """Register an extract's tables in the namespace without copying the data."""
    namespace.attach(options.source, *options.tables)
    return ", ".join(options.tables)


@job("load", needs_source=True)
def load(namespace: Namespace, options: Options) -> DataFrame:
    """Load customers, transactions and labels from an extract, and add the daily time series."""
    return ingest.load_raw_tables(namespace, options.source, options.as_of)


@job("append", needs_source=True)
def append(namespace: Namespace, options: Options) -> Table:
    """Append a new batch of transactions from an extract to the raw transactions table."""
    ingest.append_transactions(
        namespace, read_source(namespace.spark, options.source, "raw_transactions")
    )
    return namespace.table("raw_transactions")


@job("generate")
def generate(namespace: Namespace, options: Options) -> DataFrame:
    """Generate customers, transactions, labels and the daily time series."""
    dataset = replace(
        PRESETS[options.size],
        corruption_rate=options.corruption_rate,
        seed=options.seed,
    )
    dataset = replace(dataset, customers=options.customers or dataset.customers)
    return synthetic.create_churn_dataset(namespace, dataset, options.as_of)


@job("generate-shop")
def generate_shop(namespace: Namespace, options: Options) -> DataFrame:
    """Generate products, shoppers, seasonal baskets and events."""
    dataset = ShopDataset(
        options.customers or PRESETS[options.size].customers, seed=options.seed
    )
    return synthetic.create_shop_dataset(namespace, dataset, options.as_of)


@job("clean")
def clean(namespace: Namespace, options: Options) -> dict[str, Table]:
    """Split the transactions into accepted and quarantined tables."""
    return dict(
        zip(
            ("accepted", "quarantined"),
            ingest.clean_transactions(namespace, options.as_of),
        )
    )


@job("setup")
def setup(namespace: Namespace, options: Options) -> Table:
    """Create the feature table if it does not exist."""
    return refresh.setup_feature_store(namespace, options.buckets)


@job("refresh")
def refresh_all(namespace: Namespace, options: Options) -> refresh.RefreshResult:
    """Compute, validate and merge features for all customers."""
    return refresh.refresh_features(namespace, options.as_of, options.skip_invalid)


@job("incremental")
def refresh_changed(
    namespace: Namespace, options: Options
) -> incremental.IncrementalRun:
    """Refresh features only for customers with new transactions."""
    if options.start_over:
        incremental.start_over(namespace)
    return incremental.refresh_incrementally(namespace, options.as_of)


@job("snapshot")
def snapshot(namespace: Namespace, options: Options) -> Table:
    """Write a feature snapshot for the as-of date to the history table."""
    return refresh.backfill_history(namespace, [options.as_of])


@job("publish")
def publish(namespace: Namespace, options: Options) -> Table:
    """Copy the feature table to the serving namespace."""
    return refresh.publish_features(namespace, options.as_of)


@job("publish-changes")
def publish_changes(namespace: Namespace, options: Options) -> Table:
    """Publish only the feature rows merged since the last publish."""
    return refresh.publish_features(namespace, options.as_of, changes_only=True)


@job("nightly")
def nightly(namespace: Namespace, options: Options) -> Table:
    """Refresh the valid features, then publish them."""
    return refresh.nightly(namespace, options.as_of)


@job("intraday")
def intraday(namespace: Namespace, options: Options) -> IntradayResult:
    """Merge and publish valid feature changes, including those from customer master updates."""
    return refresh_and_publish_changes(namespace, options.as_of, utc_now())


@job("daily")
def daily(namespace: Namespace, options: Options) -> str:
    """Run the daily pipeline: refresh, publish, score, log and monitor."""
    return run_daily_pipeline(
        namespace, options.as_of, options.model, options.version
    ).report


@job("train")
def train(namespace: Namespace, options: Options) -> str:
    """Train, evaluate and register a new model version."""
    trainer = TRAINERS[options.algorithm]
    lookups = LOOKUPS[options.features]
    result = training.train_churn_model(
        namespace,
        options.experiment,
        trainer=trainer,
        lookups=lookups,
        model_name=options.model,
        as_of=options.as_of,
    )
    return f"{options.model} version {result.version}: {result.metrics}"


@job("tune")
def tune(namespace: Namespace, options: Options) -> str:
    """Tune the logistic regression hyperparameters and register the best model as a new version."""
    result = training.train_tuned_model(
        namespace,
        options.experiment,
        lookups=LOOKUPS[options.features],
        model_name=options.model,
        as_of=options.as_of,
    )
    return f"{options.model} version {result.version}: {result.metrics}"


@job("score")
def score(namespace: Namespace, options: Options) -> Table:
    """Run batch scoring and overwrite the predictions table."""
    return scoring.score_batch(
        namespace, options.model, options.version, as_of=options.as_of
    )


@job("log-predictions")
def log_predictions(namespace: Namespace, options: Options) -> Table:
    """Score all customers as of the end of the day and append to the prediction log."""
    return scoring.log_predictions(
        namespace, end_of_day(options.as_of), options.model, options.version
    )


@job("settle")
def settle(namespace: Namespace, options: Options) -> Table:
    """Backfill missing outcomes in the prediction log from the stored labels."""
    return backfill_prediction_labels(
        namespace, options.model, namespace["customer_labels"]
    )


@job("monitor")
def monitor(namespace: Namespace, options: Options) -> str:
    """Run the feature, model, drift and endpoint monitors and record their alerts."""
    result = monitoring.run_monitors(
        namespace,
        options.model,
        options.version or 1,
        options.endpoint,
        options.as_of,
        options.log,
    )
    return result.report


@job("drift")
def drift(namespace: Namespace, options: Options) -> Table:
    """Test each day of the feed's last week for drift against its older rows."""
    return monitoring.track_feature_drift(namespace, options.as_of)


@job("baseline")
def baseline(namespace: Namespace, options: Options) -> Table:
    """Save the feature distributions computed for the as-of date as the drift baseline."""
    return monitoring.set_drift_baseline(namespace, options.as_of)


@job("baseline-drift")
def baseline_drift(namespace: Namespace, options: Options) -> Table:
    """Test the features computed for the as-of date for drift against the saved baseline."""
    return monitoring.track_baseline_drift(namespace, [options.as_of])


@job("dashboards")
def show_dashboards(namespace: Namespace, options: Options) -> dict[str, DataFrame]:
    """Write a daily snapshot of each dashboard whose source table exists, and point its view at the snapshot."""
    return dashboards.publish_dashboards(namespace, options.as_of)


@job("views")
def views(namespace: Namespace, _: Options) -> dict[str, Table]:
    """Create live dashboard views that reflect the current date and source data."""
    return install_views(namespace)


@job("erase")
def erase(namespace: Namespace, _: Options) -> DataFrame:
    """Delete customers from all tables if they are no longer in the customer master."""
    return erasure.erase_customers(
        namespace,
        erasure.find_orphaned_customers(namespace["raw_customers"], namespace),
    )


@job("optimize")
def optimize(namespace: Namespace, options: Options) -> dict[str, object]:
    """Compact or cluster a table, compute its statistics, and list its superseded version directories."""
    table = namespace.table(options.table)
    if options.cluster_by:
        maintenance.cluster(table, options.cluster_by)
    else:
        maintenance.compact(table)
    table.analyze()
    return {
        "layout": maintenance.file_layout(table),
        "superseded": table.superseded_versions(),
    }


@job("describe")
def describe_tables(namespace: Namespace, _: Options) -> DataFrame:
    """List the tables with their keys, descriptions and sizes."""
    return describe.describe_tables(namespace)


@job("stream-publish", needs_source=True)
def stream_publish(namespace: Namespace, options: Options) -> StreamingQuery:
    """Update the serving table from a stream of feature changes."""
    return publish_updates(
        _stream(namespace, options, "feature_updates"), namespace, options.interval
    )


@job("stream-features", needs_source=True)
def stream_features(namespace: Namespace, options: Options) -> StreamingQuery:
    """Update the feature table from a stream of transactions."""
    transactions = _stream(namespace, options, "raw_transactions")
    return maintain_customer_features(
        transactions, namespace, _resolve_as_of_date(options), options.interval
    )


@job("stream-events", needs_source=True)
def stream_events(namespace: Namespace, options: Options) -> StreamingQuery:
    """Update daily event counts from a stream of events."""
    events = _stream(namespace, options, "stream_events")
    return maintain_event_features(events, namespace, options.interval)


@job("stream-score", needs_source=True)
def stream_score(namespace: Namespace, options: Options) -> StreamingQuery:
    """Score the customer for each incoming event using the published features."""
    events = _stream(namespace, options, "stream_events")
    return score_events(
        events,
        namespace,
        options.model,
        options.version,
        options.interval,
        _resolve_as_of_date(options),
    )


@job("stream-monitor", needs_source=True)
def stream_monitor(namespace: Namespace, options: Options) -> StreamingQuery:
    """Monitor each endpoint's health over 15-minute windows of incoming requests."""
    return monitor_endpoints(
        _stream(namespace, options, "inference_log"),
        namespace,
        interval=options.interval,
    )


@job("stream-model-alerts", needs_source=True)
def stream_model_alerts(namespace: Namespace, options: Options) -> StreamingQuery:
    """Evaluate the model's latency and drift rules over 15-minute windows of incoming requests."""
    inference_log = _stream(namespace, options, "inference_log")
    return monitor_model(
        inference_log,
        namespace,
        options.model,
        options.version or 1,
        interval=options.interval,
    )


def _stream(namespace: Namespace, options: Options, table_name: str) -> DataFrame:
    return stream_folder(
        namespace.spark,
        source_path(options.source, table_name),
        table_name,
        options.files_per_batch,
    )


def _resolve_as_of_date(options: Options) -> date | None:
    """Return the as-of date, or None for a long-running stream so that it uses the current date."""
    return None if options.interval else options.as_of
