"""Score texts with a log-bilinear language model and a smoothed unigram baseline.

Each text is tokenized into words, with A-Z lowercased, followed by an end token. Both models use all training texts:

- The token count table grows with the corpus. Only a bounded head of frequent tokens is sent to tasks; the long-tail
  tokens of each text are looked up with a join.
- Documents are hash-partitioned into shards of bounded size. Each shard trains a replica of the neural model, and
  the replicas are averaged after each training phase. The model therefore depends on the corpus, not on its file
  layout or the cluster. Words outside the shortlist share their class's probability in proportion to their counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
)

from churnmill.llm import words as W
from churnmill.llm.batches import Columns, list_array, map_slices, with_computed_columns
from churnmill.llm.log_bilinear import LogBilinear, ModelSettings
from churnmill.llm.tables import document_key, store, working_tables
from churnmill.operators.joins import lookup_join

SMOOTHING = 0.5
END_TOKEN = 0
SUFFIX_BYTES = 3
# Maximum number of tokens whose counts are sent to tasks (4 MB).
HEAD_TOKENS = 1 << 18
# A task flushes its partial counts after buffering this many tokens.
TOKEN_COUNT_BATCH_SIZE = 1 << 22


@dataclass(frozen=True)
class Vocabulary:
    """The end token followed by the most frequent tokens in descending order, with their counts.

    The first `shortlist` tokens have their own symbols; all others map to a suffix class.
    """

    tokens: pd.Index
    counts: np.ndarray
    shortlist: int
    classes: int

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(self.shortlist + self.classes)

    def read(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize texts and return token hashes, vocabulary ranks (-1 if absent), symbols and text offsets."""
        tokens, classes, offsets = _tokenize(texts, self.classes)
        ranks = self.tokens.get_indexer(tokens)
        symbols = np.where(
            (ranks >= 0) & (ranks < self.shortlist), ranks, self.shortlist + classes
        )
        return tokens, ranks, symbols, offsets


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    vocabulary: Vocabulary
    # Sum of smoothed token counts per symbol. Each class includes one extra token representing its unseen words.
    masses: np.ndarray
    network: LogBilinear
    log_normalisers: np.ndarray


def train_language_model(
    documents: DataFrame,
    settings: ModelSettings = ModelSettings(),
    head_tokens: int = HEAD_TOKENS,
) -> LanguageModel:
    """Train a language model on the `text` column, treating nulls as empty strings.

    Rows with the same `doc_id` and text all contribute to token counts, but are deduplicated for network training.
    """
    counts = store(_count_tokens(documents.select("text"), settings.classes))
    class_totals = (
        counts.groupBy("class")
        .agg(F.sum("count").alias("tokens"), count("*").alias("distinct"))
        .toPandas()
    )
    n_tokens = int(class_totals["tokens"].sum())
    n_distinct = int(class_totals["distinct"].sum())

    # At most 16 * head_tokens tokens can pass this filter, regardless of corpus size.
    is_end = col("token") == END_TOKEN
    frequent = counts.where(is_end | (col("count") > n_tokens / (16 * head_tokens)))
    head = (
        frequent.orderBy(~is_end, desc("count"), "token")
        .limit(head_tokens)
        .toArrow()
        .to_pandas()
    )
    if head.empty:
        head = pd.DataFrame({"token": [END_TOKEN], "class": [0], "count": [0]})
    shortlist = head[: settings.shortlist]
    vocabulary = Vocabulary(
        pd.Index(head["token"]),
        head["count"].to_numpy(),
        len(shortlist),
        settings.classes,
    )

    class_masses = np.full(settings.classes, SMOOTHING)
    np.add.at(
        class_masses,
        class_totals["class"].to_numpy(int),
        class_totals["tokens"] + SMOOTHING * class_totals["distinct"],
    )
    np.subtract.at(
        class_masses,
        shortlist["class"],
        shortlist["count"] + SMOOTHING * (shortlist["count"] > 0),
    )
    masses = np.concatenate([shortlist["count"] + SMOOTHING, class_masses])

    network = _train(
        documents,
        LogBilinear.untrained(masses / masses.sum(), settings),
        vocabulary,
        n_tokens,
    )
    log_normalisers = _compute_log_normalisers(documents.sparkSession, network)
    return LanguageModel(
        counts, n_tokens, n_distinct, vocabulary, masses, network, log_normalisers
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, even if `doc_id` is null or duplicated, with `doc_id` and these columns:

    - `n_tokens`: the token count. A null or empty text contains only the end token.
    - `n_known`: how many of those tokens were seen in training.
    - `train_tokens`: the number of training tokens, N.
    - `base_score`: the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) over tokens, where c is the token's training count
      and V is the number of distinct training tokens.
    - `score`: the log10 probability of the text under the neural model.
    """
    vocabulary = model.vocabulary
    network = model.network
    log_normalisers = model.log_normalisers
    log_masses = np.log(model.masses)
    log_counts = np.append(np.log10(vocabulary.counts + SMOOTHING), 0)
    is_known = np.append(vocabulary.counts > 0, False)

    def score_head(batch: pa.RecordBatch) -> Columns:
        tokens, ranks, symbols, offsets = vocabulary.read(batch["text"])
        contexts = network.contexts(symbols)
        log_per_count = (
            network.log_scores(contexts, symbols)
            - log_normalisers[contexts]
            - log_masses[symbols]
        )
        return {
            "n_tokens": np.diff(offsets),
            "head_known": W.sum_runs(is_known[ranks], offsets),
            "head_log_counts": W.sum_runs(log_counts[ranks], offsets),
            "log_per_count": W.sum_runs(log_per_count, offsets) / math.log(10),
            "tail": list_array(tokens[ranks < 0], W.sum_runs(ranks < 0, offsets)),
        }

    schema = "n_tokens bigint, head_known bigint, head_log_counts double, log_per_count double, tail array<bigint>"
    head_scores = with_computed_columns(
        documents.select("doc_id", "text"), ["text"], score_head, schema
    ).drop("text")
    head_scores = store(
        head_scores.withColumn("row", monotonically_increasing_id()), bulk=True
    )
    tail_counts = lookup_join(
        head_scores.select("row", explode("tail").alias("token")),
        model.counts.drop("class"),
        ["token"],
    )
    tail_scores = tail_counts.groupBy("row").agg(
        count("count").alias("tail_known"),
        F.sum(log10(_coalesce_zero("count") + SMOOTHING)).alias("tail_log_counts"),
    )

    all_log_counts = col("head_log_counts") + _coalesce_zero("tail_log_counts")
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return (
        head_scores.drop("tail")
        .join(tail_scores, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("head_known") + _coalesce_zero("tail_known")).alias("n_known"),
            lit(model.n_tokens).cast("bigint").alias("train_tokens"),
            (all_log_counts - col("n_tokens") * log_total).alias("base_score"),
            (all_log_counts + col("log_per_count")).alias("score"),
        )
    )


def _coalesce_zero(name: str) -> Column:
    return coalesce(name, lit(0))


def _tokenize(
    texts: pa.Array, n_classes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, suffix classes and text offsets, with an end token appended to each text."""
    words = W.split_words(texts, W.LOWERCASE_TABLE)
    classes = (words.endings(SUFFIX_BYTES) % np.uint64(n_classes)).astype(np.int32)
    ends = words.offsets[1:]
    offsets = words.offsets + np.arange(len(words.offsets))
    return (
        np.insert(words.hashes.view(np.int64), ends, END_TOKEN),
        np.insert(classes, ends, 0),
        offsets,
    )


def _count_tokens(texts: DataFrame, n_classes: int) -> DataFrame:
    """Return `class` and `count` per distinct `token`. Tasks pre-aggregate so frequent words do not become hot keys."""

    def aggregate_buffer(buffer: list[tuple[np.ndarray, np.ndarray]]) -> Columns:
        tokens, classes = map(np.concatenate, zip(*buffer))
        codes, distinct_tokens = pd.factorize(tokens, size_hint=1 << 16)
        distinct_classes = np.empty(len(distinct_tokens), np.int32)
        distinct_classes[codes] = classes
        return {
            "token": distinct_tokens,
            "class": distinct_classes,
            "count": np.bincount(codes),
        }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(_tokenize(batch["text"], n_classes)[:2])
            if sum(len(tokens) for tokens, _ in buffer) >= TOKEN_COUNT_BATCH_SIZE:
                yield aggregate_buffer(buffer)
                buffer = []
        if buffer:
            yield aggregate_buffer(buffer)

    partial_counts = map_slices(
        texts, count_partition, "token bigint, class int, count bigint"
    )
    return partial_counts.groupBy("token").agg(
        F.min("class").alias("class"), F.sum("count").alias("count")
    )


def _train(
    documents: DataFrame, network: LogBilinear, vocabulary: Vocabulary, n_tokens: int
) -> LogBilinear:
    """Train for one epoch over the documents and return the updated network."""
    n_phases = network.settings.averagings
    n_shards = n_phases * max(
        1, math.ceil(n_tokens / (n_phases * network.settings.shard_tokens))
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        _, _, symbols, offsets = vocabulary.read(batch["text"])
        return {
            "symbols": [
                sequence.tobytes()
                for sequence in np.split(
                    symbols.astype(vocabulary.symbol_type), offsets[1:-1]
                )
            ]
        }

    encoded = with_computed_columns(
        documents.select(document_key().alias("key"), "text"),
        ["text"],
        encode_batch,
        "symbols binary",
    )
    sharded = (
        encoded.drop("text").distinct().withColumn("shard", pmod("key", lit(n_shards)))
    )
    with working_tables(documents.sparkSession) as keep:
        shards = keep(sharded.withColumn("phase", col("shard") % n_phases))
        for phase in range(n_phases):
            network = _train_and_average_replicas(
                shards.where(col("phase") == phase), network, vocabulary.symbol_type
            )
    return network


def _train_and_average_replicas(
    shards: DataFrame, network: LogBilinear, symbol_type: np.dtype
) -> LogBilinear:
    """Train one replica per shard and average their parameters row by row in Spark, weighted by token count."""
    param_cols = [f"p{index}" for index in range(network.parameters.shape[1])]

    def train_replica(shard: pa.Table) -> pa.Table:
        symbols = np.frombuffer(
            b"".join(shard.sort_by("key")["symbols"].to_pylist()), symbol_type
        ).astype(np.int64)
        replica = LogBilinear(network.parameters, network.unigram, network.settings)
        replica.train(
            symbols,
            np.random.default_rng([network.settings.seed, shard["shard"][0].as_py()]),
        )
        rows = np.arange(len(replica.parameters))
        return pa.table(
            {
                "row": rows,
                "seen": np.full(len(rows), len(symbols)),
                **dict(zip(param_cols, replica.parameters.T)),
            }
        )

    schema = ", ".join(
        ["row bigint", "seen bigint", *(f"{name} float" for name in param_cols)]
    )
    replicas = shards.groupBy("shard").applyInArrow(train_replica, schema)
    weighted_means = (
        (F.sum(col(name).cast("double") * col("seen")) / F.sum("seen")).alias(name)
        for name in param_cols
    )
    averaged = (
        replicas.groupBy("row")
        .agg(*weighted_means)
        .toArrow()
        .sort_by("row")
        .select(param_cols)
        .to_pandas()
        .to_numpy()
    )
    return (
        LogBilinear(np.ascontiguousarray(averaged), network.unigram, network.settings)
        if len(averaged)
        else network
    )


def _compute_log_normalisers(spark: SparkSession, network: LogBilinear) -> np.ndarray:
    """Compute the log normaliser of every context. The model settings bound the number of contexts."""

    def append_log_normalisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "value", pa.array(network.log_normalisers(batch["id"].to_numpy()))
            )

    table = (
        spark.range(network.n_contexts)
        .mapInArrow(append_log_normalisers, "id bigint, value float")
        .toArrow()
    )
    return table.sort_by("id")["value"].to_numpy()
