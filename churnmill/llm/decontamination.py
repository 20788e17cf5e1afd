"""Detect exact and fuzzy matches of benchmark items in training documents.

1. Score each item's n-grams by the corpus frequency of their words, and select the rare ones as seeds.
2. Extract candidate passages around seed hits in the documents, using a Bloom filter of bounded size.
3. Join passages to items on the seeds, so the benchmark can be of any size.
4. Align each candidate pair word by word with Smith-Waterman, which tolerates substitutions, insertions and deletions.

Rarity is estimated from word frequencies rather than the frequency of the n-gram itself. Otherwise, an item that has
leaked a million times would lose its seeds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    count,
    inline,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    size,
    struct,
    xxhash64,
)

from churnmill.llm import words as W
from churnmill.llm.alignment import GAP, MATCH, align
from churnmill.llm.batches import (
    Columns,
    list_array,
    map_slices,
    unpack_lists,
    with_computed_columns,
)
from churnmill.llm.bloom import build_filter, may_contain
from churnmill.llm.tables import (
    Store,
    broadcast_if_small,
    document_key,
    store,
    working_tables,
)
from churnmill.operators.joins import lookup_join
from churnmill.sources.scratch import unique_name

# Sentinel key for the corpus total in the per-word counts.
TOTAL_WORDS_KEY = 0


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for alignment and seed selection.

    An alignment scores +2 per matching word and -1 per mismatch or gap. It counts as a match if it reaches
    `min_similarity` of the item's maximum score, or the score of `enough_words` matching words. It must also reach the
    score of `min_words` matching words, or match a shorter item in full. Items shorter than `min_item_words` never
    match, because their matches are indistinguishable from chance.

    A seed is an n-gram of `seed_words` words that is expected by chance at most `max_seed_rate` times per corpus word
    and is shared by at most `max_seed_items` items. The rarest `min_seed_share` of an item's n-grams are always seeds.
    The rate threshold is independent of corpus size.
    """

    min_similarity: float = 0.5
    enough_words: int = 30
    min_words: int = 8
    min_item_words: int = 5
    seed_words: int = 3
    max_seed_rate: float = 1e-4
    max_seed_items: int = 16
    min_seed_share: float = 1 / 3

    def min_score(self, item_length: int) -> int:
        required_words = max(
            min(self.min_similarity * item_length, self.enough_words),
            min(self.min_words, item_length),
        )
        return math.ceil(MATCH * required_words)

    def reach(self, item_length: int) -> int:
        """Return the maximum number of passage words that a match with an item of this length can span."""
        return item_length + (MATCH * item_length - self.min_score(item_length)) // -GAP


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return the best alignment for each matching pair of document and benchmark item.

    The columns are `document_key`, `item_id`, `similarity` (0 to 1), `start_word` and `end_word` (exclusive).
    Matching ignores case and ASCII punctuation. Items with the same words are deduplicated, keeping the smallest id.
    Null and empty texts on either side never match.
    """
    with working_tables(documents.sparkSession) as materialize:
        items = materialize(_distinct_items(benchmark, settings))
        seeds = materialize(_select_rare_seeds(items, documents, settings, materialize))
        max_item_length = items.agg(F.max(size("words"))).first()[0] or 0
        passages = _passages(
            documents,
            build_filter(seeds, "seed"),
            settings.seed_words,
            settings.reach(max_item_length),
        )
        passages = materialize(
            passages.withColumn("passage", monotonically_increasing_id())
        )

        hits = passages.select(
            "passage", inline(arrays_zip(col("seeds").alias("seed"), "places"))
        )
        pairs = lookup_join(hits, seeds, ["seed"], "inner").groupBy("passage", "item")
        pairs = materialize(
            pairs.agg(
                F.min("places").alias("first_hit"), F.max("places").alias("last_hit")
            )
        )
        candidates = lookup_join(
            pairs,
            items.select("item", "item_id", col("words").alias("item_words")),
            ["item"],
        )
        alignments = _align(
            candidates.join(passages.drop("seeds", "places"), "passage"), settings
        )

        best_match = max_by(
            struct("item_id", "similarity", "start_word", "end_word"), _match_sort_key()
        )
        best_matches = alignments.groupBy("document_key", "item").agg(
            best_match.alias("best")
        )
        return store(best_matches.select("document_key", "best.*"))


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best benchmark match for each row of `documents`.

    Clean documents have a `similarity` of 0 and nulls in the other match columns. Ids may be null or duplicated.
    """
    best_match = max_by(
        struct("item_id", "similarity", "start_word", "end_word"), _match_sort_key()
    )
    matches_by_document = find_benchmark_matches(
        documents, benchmark, settings
    ).groupBy("document_key")
    match_summary = store(
        matches_by_document.agg(count("*").alias("n_items"), best_match.alias("best"))
    )
    joined = lookup_join(
        documents.select("doc_id", document_key().alias("document_key")),
        match_summary,
        ["document_key"],
    )
    flagged = joined.select(
        "doc_id", col("n_items").isNotNull().alias("contaminated"), "n_items", "best.*"
    )
    return flagged.fillna(0, ["n_items", "similarity"])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns."""
    key_col = unique_name("key")
    keys = broadcast_if_small(
        find_benchmark_matches(documents, benchmark, settings).select(
            col("document_key").alias(key_col)
        )
    )
    return documents.join(keys, document_key() == col(key_col), "left_anti")


def _match_sort_key() -> Column:
    """Return a sort key that ranks matches by similarity, breaking ties by earliest position, then smallest item id."""
    return struct(
        "similarity", -col("start_word"), -col("end_word"), bitwise_not("item_id")
    )


def _distinct_items(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Deduplicate the benchmark and return each `item` with its hashed `words` and n-grams (`grams`)."""

    def tokenize(batch: pa.RecordBatch) -> Columns:
        words = W.split_normalised_words(batch["text"])
        ngrams, is_complete = words.windows(settings.seed_words)
        return {
            "words": list_array(words.hashes.view(np.int64), words.counts),
            "grams": list_array(
                ngrams[is_complete].view(np.int64),
                W.sum_runs(is_complete, words.offsets),
            ),
        }

    schema = "words array<bigint>, grams array<bigint>"
    items = with_computed_columns(
        benchmark.select("item_id", "text"), ["text"], tokenize, schema
    )
    eligible_items = items.filter(
        size("words") >= max(settings.min_item_words, settings.seed_words)
    )
    deduplicated = eligible_items.groupBy("words", "grams").agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    return deduplicated.withColumn("item", xxhash64("words"))


def _count_words(documents: DataFrame, bloom_filter: Broadcast) -> DataFrame:
    """Return the corpus `count` of each `word` that passes the Bloom filter, plus the total under `TOTAL_WORDS_KEY`."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            hashes = W.split_normalised_words(batch["text"]).hashes.view(np.int64)
            words, counts = (
                field.to_numpy() for field in pa.array(hashes).value_counts().flatten()
            )
            mask = may_contain(bloom_filter.value, words)
            yield {
                "word": np.append(words[mask], TOTAL_WORDS_KEY),
                "count": np.append(counts[mask], len(hashes)),
            }

    partial_counts = map_slices(
        documents.select("text"), count_per_batch, "word bigint, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _select_rare_seeds(
    items: DataFrame, documents: DataFrame, settings: MatchSettings, keep: Store
) -> DataFrame:
    """Select each item's rare n-grams as seeds, returning one row per `item` and `seed`."""
    tokens = items.select("item", posexplode(arrays_zip("words", "grams")))
    tokens = tokens.select(
        "item", "pos", col("col.words").alias("word"), col("col.grams").alias("seed")
    )
    word_counts = keep(_count_words(documents, build_filter(tokens, "word")))
    total_words = (
        word_counts.filter(col("word") == TOTAL_WORDS_KEY)
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )

    # Clamp the corpus size to at least 1 / max_seed_rate, or every word in a tiny corpus would look common.
    log_rate = log(
        (coalesce("count", lit(0)) + 1)
        / max(total_words + 1, 1 / settings.max_seed_rate)
    )
    item_window = Window.partitionBy("item")
    ngram_log_rate = F.sum(log_rate).over(
        item_window.orderBy("pos").rowsBetween(0, settings.seed_words - 1)
    )
    ngrams = lookup_join(tokens, word_counts, ["word"]).select(
        "item", "seed", ngram_log_rate.alias("log_rate")
    )
    ngrams = keep(ngrams.filter("seed IS NOT NULL").distinct())
    common_ngrams = keep(
        ngrams.groupBy("seed").count().filter(col("count") > settings.max_seed_items)
    )

    is_common = col("count").isNotNull()
    is_rare = ~is_common & (col("log_rate") <= math.log(settings.max_seed_rate))
    among_rarest = (
        percent_rank().over(item_window.orderBy(is_common, "log_rate", "seed"))
        <= settings.min_seed_share
    )
    flagged = lookup_join(ngrams, common_ngrams, ["seed"]).withColumn(
        "chosen", is_rare | among_rarest
    )
    return flagged.filter("chosen").select("item", "seed")


def _passages(
    documents: DataFrame, seeds: Broadcast, seed_words: int, reach: int
) -> DataFrame:
    """Extract candidate passages within `reach` words of a hit in the seed Bloom filter.

    Each row holds the passage's `words`, its probable `seeds` and their positions (`places`). A document with many
    hits, such as a dump of the benchmark, yields many overlapping passages of at most `3 * reach` words.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = W.split_normalised_words(batch["text"])
            ngrams, is_complete = words.windows(seed_words)
            hits = np.flatnonzero(is_complete & may_contain(seeds.value, ngrams))
            if not len(hits):
                continue
            rows = words.offsets.searchsorted(hits, side="right") - 1
            window_starts = np.maximum(hits - reach, words.offsets[rows])
            window_ends = np.minimum(hits + reach, words.offsets[rows + 1])
            buckets = (hits - words.offsets[rows]) // reach
            first_hits = np.flatnonzero(
                np.append(True, (np.diff(rows) != 0) | (np.diff(buckets) != 0))
            )
            n_hits = np.diff(first_hits, append=len(hits))
            starts = window_starts[first_hits]
            lengths = window_ends[first_hits + n_hits - 1] - window_starts[first_hits]
            word_indices = np.repeat(starts, lengths) + W.positions_in_runs(lengths)
            yield {
                "document_key": batch["document_key"].take(rows[first_hits]),
                "offset": starts - words.offsets[rows[first_hits]],
                "words": list_array(words.hashes[word_indices].view(np.int64), lengths),
                "seeds": list_array(ngrams[hits].view(np.int64), n_hits),
                "places": list_array(hits - np.repeat(starts, n_hits), n_hits),
            }

    schema = "document_key bigint, offset bigint, words array<bigint>, seeds array<bigint>, places array<bigint>"
    return map_slices(
        documents.select(document_key().alias("document_key"), "text"),
        extract_passages,
        schema,
    )


def _align(pairs: DataFrame, settings: MatchSettings) -> DataFrame:
    """Align candidate passage-item pairs and return those that reach the minimum score."""
    passthrough_cols = ["document_key", "item", "item_id"]

    def align_pair(
        item: np.ndarray,
        passage: np.ndarray,
        offset: int,
        first_hit: int,
        last_hit: int,
    ) -> tuple:
        max_span = settings.reach(len(item))
        min_score = settings.min_score(len(item))
        slice_start = max(first_hit - max_span, 0)
        result = align(item, passage[slice_start : last_hit + max_span], min_score)
        if result is None:
            return 0.0, 0, 0
        return (
            result.score / (MATCH * len(item)),
            offset + slice_start + result.start,
            offset + slice_start + result.end,
        )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = (unpack_lists(batch[name]) for name in ("item_words", "words"))
            positions = (
                batch[name].to_pylist() for name in ("offset", "first_hit", "last_hit")
            )
            results = [
                pa.array(column)
                for column in zip(*map(align_pair, *sequences, *positions))
            ]
            names = [*passthrough_cols, "similarity", "start_word", "end_word"]
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *results], names=names
            )

    schema = "document_key bigint, item bigint, item_id bigint, similarity double, start_word bigint, end_word bigint"
    return pairs.mapInArrow(align_batches, schema).filter("similarity > 0")
