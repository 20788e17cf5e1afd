"""Refresh the feature table, publish it for serving, and backfill feature history."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from churnmill.features.customer import compute_customer_activity, get_latest_features
from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.features.history import compute_feature_snapshots
from churnmill.features.stored import (
    DELIVERED,
    NON_FEATURE_COLUMNS,
    recompute_date_features,
    build_feature_rows,
    with_metadata_columns,
)
from churnmill.jobs.feature_table import merge_features
from churnmill.jobs.runlog import logged_run
from churnmill.jobs.tables import CUSTOMER_FEATURES, FEATURE_HISTORY
from churnmill.quality.validation import require_valid
from churnmill.sources.catalog import Namespace, Table
from churnmill.sources.scratch import cached
from churnmill.store.serving import Publication

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    written: int
    kept_out: int


def setup_feature_store(namespace: Namespace, buckets: int | None = None) -> Table:
    """Create the empty feature table with its key and description. An existing table is left unchanged.

    For large tables, set `buckets` to about one per five million customers.
    """
    table = namespace.ensure(replace(CUSTOMER_FEATURES, buckets=buckets))
    keys = table.spec.keys
    features = [name for name in table.read().columns if name not in keys]
    logger.info(
        "%s holds the tables %s",
        namespace.name,
        [catalog_table.name for catalog_table in namespace.tables()],
    )
    logger.info("%s has the key %s and the features %s", table, keys, features)
    return table


def seed_from_feed(namespace: Namespace) -> Table:
    """Overwrite the feature table with each customer's latest row from the upstream feed, without validation."""
    latest_df = get_latest_features(namespace["feature_updates"])
    return namespace.save(
        CUSTOMER_FEATURES, latest_df.withColumn("origin", lit(DELIVERED))
    )


def refresh_features(
    namespace: Namespace,
    as_of: date,
    skip_invalid: bool = False,
    through: datetime | None = None,
) -> RefreshResult:
    """Compute, validate and upsert features for all customers, and log the run.

    Any invalid row fails the run before features are written, unless `skip_invalid` filters such rows out.
    Rerunning leaves feature values unchanged. For backfills, `through` excludes transactions that arrived later.
    """
    with logged_run(namespace, as_of) as run:
        namespace.ensure(CUSTOMER_FEATURES)
        transactions_df, customers_df = (
            namespace["raw_transactions"],
            namespace["raw_customers"],
        )
        if through is not None:
            transactions_df = transactions_df.filter(col("change_timestamp") <= through)
        computed_df = build_feature_rows(
            compute_customer_activity(transactions_df, customers_df), as_of
        )
        if skip_invalid:
            run.customers = merge_features(namespace, computed_df)
        else:
            with cached(computed_df):
                require_valid(computed_df, NON_FEATURE_COLUMNS)
                run.customers = merge_features(namespace, computed_df)
    result = RefreshResult(run.customers, customers_df.count() - run.customers)
    logger.info(
        "Merged %d feature rows and kept %d invalid ones out",
        result.written,
        result.kept_out,
    )
    return result


def publish_features(
    namespace: Namespace, as_of: date, changes_only: bool = False
) -> Table:
    """Copy the feature table to the serving namespace, recomputing date-dependent features for `as_of`.

    With `changes_only`, only rows merged since the last publish are copied, unless this is the first
    publish or a column has been added to the table.
    """
    publication = replace(
        build_feed_publication(namespace),
        source_name=CUSTOMER_FEATURES.name,
        prepare=lambda rows: _to_serving_schema(recompute_date_features(rows, as_of)),
        is_merged=True,
    )
    row_count = (
        publication.increment()
        if changes_only and not publication.needs_full_copy()
        else publication.full_copy()
    )
    logger.info("Published %d rows to %s", row_count, publication.table)
    return publication.table


def build_feed_publication(namespace: Namespace) -> Publication:
    """Build a publication that serves directly from the upstream feed, whose rows may arrive late and out of order."""
    return Publication(
        namespace,
        "feature_updates",
        CUSTOMER_FEATURES.name,
        newest_by="feature_timestamp",
        arrived_at="update_timestamp",
        prepare=_to_serving_schema,
    )


def nightly(namespace: Namespace, as_of: date) -> Table:
    """Refresh the valid features, publish them on success, and return the serving table.

    Both steps are idempotent, so the job can be rerun after an interruption at any point.
    """
    refresh_features(namespace, as_of, skip_invalid=True)
    return publish_features(namespace, as_of)


def backfill_history(namespace: Namespace, dates: Sequence[date]) -> Table:
    """Write feature snapshots for the given dates, overwriting only those date partitions."""
    history = namespace.ensure(FEATURE_HISTORY)
    snapshots_df = compute_feature_snapshots(
        namespace["raw_transactions"], namespace["raw_customers"], dates
    )
    partitions = [{"feature_date": day.isoformat()} for day in set(dates)]
    history.overwrite_partitions(
        snapshots_df.sortWithinPartitions("feature_date", CUSTOMER_KEY), partitions
    )
    return history


def _to_serving_schema(rows: DataFrame) -> DataFrame:
    """Conform rows to the serving schema, which is the same for every source."""
    return with_metadata_columns(rows).drop("last_run")
