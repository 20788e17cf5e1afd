"""Predefined queries that run the corpus operators on a directory of tables with default parameters."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from churnmill.llm import bpe
from churnmill.llm.chat import format_conversations
from churnmill.llm.decontamination import flag_contaminated
from churnmill.llm.fixity import audit_replicas
from churnmill.llm.html_extraction import extract_main_text
from churnmill.llm.language_model import score_documents, train_language_model
from churnmill.llm.near_duplicates import find_near_duplicates
from churnmill.llm.quality import apply_quality_rules
from churnmill.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from churnmill.llm.tables import read_table
from churnmill.llm.toxicity import rate_toxicity
from churnmill.sources.files import list_subfolders

TOXIC_SCORE = 0.7
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return find_near_duplicates(read_table(spark, source_dir, "documents"))


def token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token ids."""
    return bpe.encode(read_table(spark, source_dir, "documents")).select(
        "doc_id", "ids"
    )


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.round_trip(read_table(spark, source_dir, "documents")).select(
        "doc_id", *token_digests()
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of the `held_out` third are reserved for evaluation."""
    labels = read_table(spark, source_dir, "labels").filter(
        ~is_held_out(TOXICITY_FOLDS)
    )
    return rate_toxicity(read_table(spark, source_dir, "documents"), labels).select(
        "doc_id",
        is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        col("threshold").alias("language_threshold"),
        col("flagged").alias("over_language_threshold"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, using its source as the host."""
    results = apply_quality_rules(read_table(spark, source_dir, "documents"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def chat_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each conversation's transcript and the spans to train on."""
    return format_conversations(read_table(spark, source_dir, "conversations"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained without the `held_out` fifth of the documents."""
    documents = read_table(spark, source_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scored = score_documents(
        documents, train_language_model(documents.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and report the closest match for each."""
    return flag_contaminated(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )


def replica_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report integrity faults in WARC files, treating each subfolder of `source_dir` as a replica."""
    return audit_replicas(
        spark,
        {
            folder.rpartition("/")[2]: folder
            for folder in list_subfolders(spark, source_dir)
        },
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule findings.

    A base rule's span covers its whole match, so an assignment's span starts at the name being assigned to.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(read_table(spark, source_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def is_held_out(n_folds: int) -> Column:
    """Return a predicate that selects one in `n_folds` ids by hash and is false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 columns that compactly identify the output of `bpe.round_trip`."""
    return [
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
