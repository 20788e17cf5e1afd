"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, secret redaction and tokenization.

Each stage consumes the previous stage's output. All stages except the last return the documents schema.

Run it as ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from churnmill.llm import bpe
from churnmill.llm.decontamination import drop_contaminated
from churnmill.llm.near_duplicates import drop_near_duplicates
from churnmill.llm.quality import apply_quality_rules
from churnmill.llm.queries import token_digests
from churnmill.llm.secret_scan import find_secrets, redact
from churnmill.llm.tables import read_table, store
from churnmill.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines, and drop null, short, repetitive or boilerplate-heavy documents."""
    return _with_text(apply_quality_rules(docs).filter("kept"), col("clean_text"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Rows with a null ID are retained."""
    return drop_near_duplicates(docs.select(COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that reproduce an item from the benchmark in `sf_dir`. Null and empty texts are retained."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped, and null text stays null."""
    return _with_text(find_secrets(docs), redact(col("text"), col("spans")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count, and digests of the IDs and the decoded text.

    Null text is treated as empty.
    """
    return bpe.round_trip(docs).select("doc_id", *token_digests(), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), bulk=True)
    return docs


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Select the document columns, replacing `text` and recomputing `n_chars`."""
    updated_df = docs.select("doc_id", text.alias("text"), "lang", "source")
    return updated_df.withColumn("n_chars", length("text").cast("bigint"))


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    run(build_session(), corpus).write.parquet(output)
