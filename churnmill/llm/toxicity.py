"""Toxicity scoring with a convolutional classifier and per-language decision thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from churnmill.llm.batches import with_computed_columns
from churnmill.llm.convnet import ConvNet, NetworkSettings
from churnmill.llm.tables import store
from churnmill.operators.joins import lookup_join

DEFAULT_THRESHOLD = 0.5
# Number of bins in each language's score histogram. Thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100
# Minimum number of calibration documents per class for a language-specific threshold.
MIN_CALIBRATION_DOCUMENTS = 10
# One fold of the labelled documents is held out from training so that thresholds are calibrated on unseen texts.
CALIBRATION_FOLDS = 8


@dataclass(frozen=True)
class SampleLimits:
    """Per-class document and byte limits for the training sample, since training runs in one process on full texts."""

    documents: int = 6_000
    text_bytes: int = 20 << 20


def rate_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    limits: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Train, score and calibrate, returning `doc_id`, `lang`, `score`, `threshold` and `flagged` for each document.

    `labels` has `doc_id` and `toxic` columns. Null labels are ignored, and the maximum label per `doc_id` is used.
    Scores depend only on the text, with null treated as empty. A null language forms its own group.
    Thresholds are calibrated on all labelled documents outside the training sample.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    train_df = store(_select_training_sample(documents, doc_labels, limits))
    network = fit_network(
        documents.select("doc_id", "text").join(broadcast(train_df), "doc_id"),
        settings,
        limits,
    )
    scored_df = store(
        score_texts(documents.select("doc_id", "lang", "text"), network).drop("text")
    )

    holdout_df = lookup_join(
        scored_df,
        doc_labels.join(broadcast(train_df), "doc_id", "left_anti"),
        ["doc_id"],
        "inner",
    )
    thresholds = store(
        calibrate(holdout_df).select(_language_key().alias("language"), "threshold")
    )
    joined_df = lookup_join(
        scored_df.withColumn("language", _language_key()), thresholds, ["language"]
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD)).alias("threshold")
    return joined_df.select(
        "doc_id",
        "lang",
        "score",
        threshold,
        (col("score") >= threshold).alias("flagged"),
    )


def fit_network(
    examples: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    limits: SampleLimits = SampleLimits(),
) -> ConvNet:
    """Train a network on deduplicated rows of `text` and boolean `toxic`, downsampled to `limits`."""
    deduped_df = examples.select("text", "toxic").distinct()
    sized_df = deduped_df.withColumns(
        {"size": octet_length("text"), "draw": xxhash64("text")}
    )
    table = (
        _apply_sample_limits(sized_df, limits)
        .toArrow()
        .sort_by([("draw", "ascending"), ("toxic", "ascending")])
    )
    return ConvNet.fit(table["text"], table["toxic"].to_numpy().astype(float), settings)


def score_texts(documents: DataFrame, network: ConvNet) -> DataFrame:
    """Add a `score` from 0 to 1 for each row's full `text`, replacing any existing `score` column."""
    return with_computed_columns(
        documents,
        ["text"],
        lambda batch: {"score": network.score(batch["text"])},
        "score double",
    )


def calibrate(scored_df: DataFrame) -> DataFrame:
    """Return the `threshold` with the best F1 for each `lang` that has enough rows of `score` and `toxic`.

    Ties are broken by choosing the threshold closest to the default.
    """
    score_bin = least(
        floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1)
    ).alias("step")
    histogram = scored_df.groupBy("lang", score_bin).agg(
        count_if("toxic").alias("toxic"), count("*").alias("rows")
    )
    is_flagged = col("step") >= col("cut")
    counts_df = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .groupBy("lang", (col("cut") / THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.sum(when(is_flagged, col("toxic")).otherwise(0)).alias("caught"),
            F.sum(when(is_flagged, col("rows")).otherwise(0)).alias("flagged"),
            F.sum("toxic").alias("toxic"),
            F.sum(col("rows") - col("toxic")).alias("clean"),
        )
        .filter(least("toxic", "clean") >= MIN_CALIBRATION_DOCUMENTS)
    )
    f1 = 2 * col("caught") / (col("flagged") + col("toxic"))
    sort_key = struct(f1, -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    return counts_df.groupBy("lang").agg(
        F.max(sort_key)["threshold"].alias("threshold")
    )


def _language_key() -> Column:
    """Return a null-safe join key for `lang`."""
    return xxhash64("lang")


def _select_training_sample(
    documents: DataFrame, doc_labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Select the `doc_id` and `toxic` label of the training documents without shuffling any text."""
    id_hash = xxhash64("doc_id")
    eligible_df = doc_labels.filter(pmod(id_hash, lit(CALIBRATION_FOLDS)) != 0)
    sizes = documents.groupBy("doc_id").agg(F.max(octet_length("text")).alias("size"))
    return _apply_sample_limits(
        eligible_df.join(sizes, "doc_id").withColumn("draw", id_hash), limits
    ).select("doc_id", "toxic")


def _apply_sample_limits(df: DataFrame, limits: SampleLimits) -> DataFrame:
    """Keep the rows with the lowest `draw` in each class, up to the limits on row count and total `size`."""
    df = df.fillna({"size": 0}).filter(col("size") <= limits.text_bytes)
    toxic_df, clean_df = (
        df.filter(cond).orderBy("draw").limit(limits.documents)
        for cond in ("toxic", "NOT toxic")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    return (
        toxic_df.union(clean_df)
        .withColumn("fits", cumulative_size <= limits.text_bytes)
        .filter("fits")
        .drop("fits")
    )
