"""Quality rules: remove per-host boilerplate lines and reject documents left with too little content."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, xxhash64

from churnmill.llm import words as W
from churnmill.llm.batches import Columns, map_slices, with_computed_columns
from churnmill.llm.tables import join_stored, store, with_hash_arrays, working_tables
from churnmill.sources.scratch import unique_name

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
# Line comparison ignores case, spacing, punctuation and digit values.
NORMALISATION_TABLE = W.build_translation_table(
    lower=True, separators=string.punctuation, fold_digits=True
)
# The hash of a line without words.
BLANK_LINE_HASH = 0

METRICS_DDL = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_removed_lines bigint, n_removed_words bigint, clean_text string"
)
LINE_USAGE_DDL = "host string, content bigint, line bigint, is_first boolean, line_words bigint, used_words bigint, n_words bigint"


@dataclass(frozen=True)
class LineFrequencyLimits:
    """Thresholds for removing lines of at least `words` words that occur in more than `documents` of a host's documents.

    Two kinds of lines must also occur in more than `share` of the host's documents: shorter lines, which recur by
    chance, and text shared by near duplicates. A line counts as the latter unless more than `documents`, or at least
    half, of the documents containing it would retain enough content after removing all their repeated lines.

    A document has too little content if more than `removed_share` of its words are removed or under `MIN_WORDS` remain.
    """

    documents: int = 5
    share: float = 0.01
    removed_share: float = 0.5
    words: int = 2

    def depletes(self, n_words: Column, n_removed: Column) -> Column:
        return (n_words - n_removed < MIN_WORDS) | (
            n_removed > self.removed_share * n_words
        )


def apply_quality_rules(
    documents: DataFrame,
    host: Column | str = "source",
    limits: LineFrequencyLimits = LineFrequencyLimits(),
) -> DataFrame:
    """Add the following columns to every row, replacing any of the same name:

    - `n_words`: number of words, split on ASCII whitespace; `word_chars`: their total length in code points.
    - `n_symbols`: number of characters in ``#*$%&|<>``.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line of the text.
    - `n_repeat_words`: number of words covered by an eight-word window that occurs more than once in the text.
    - `base_failed`: the text has under 20 words, or over 30% of them are repeated.
    - `clean_text`, `n_removed_lines`, `n_removed_words`: the text without its host's frequent lines, and removal counts.
    - `kept`: `base_failed` is false and enough content remains after line removal.

    A null text counts as empty, stays null and is rejected. Rows without a host are grouped as one host. Ids are
    ignored, so duplicate rows get identical results. The texts are scanned twice, and are shuffled only if the table
    of frequent lines is too large to broadcast.
    """
    lines_column = unique_name("lines")
    frequent_lines = find_frequent_lines(documents, host, limits)
    with_lines = with_hash_arrays(
        documents, _content_hash(host), frequent_lines, {lines_column: col("line")}
    )
    with_metrics = with_computed_columns(
        with_lines,
        ["text", col(lines_column).alias("frequent")],
        _compute_quality_metrics,
        METRICS_DDL,
    )

    n_words = col("n_words")
    n_removed = col("n_removed_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~limits.depletes(n_words, n_removed),
    }
    return with_metrics.withColumns(flags).drop(lines_column)


def find_frequent_lines(
    documents: DataFrame,
    host: Column | str = "source",
    limits: LineFrequencyLimits = LineFrequencyLimits(),
) -> DataFrame:
    """Return the `host`, `line` hash and `n_documents` of each line to remove, keyed by the text's `content` hash.

    Documents with identical text count once, so duplicating a document does not turn it into boilerplate. The counts
    are joined to the texts on host and line, so a host may have any number of frequent lines.
    """
    texts = documents.select(
        _host_name(host).alias("host"), _content_hash(host).alias("content"), "text"
    )
    join_keys = ["host", "line"]
    n_documents = col("n_documents")
    with working_tables(documents.sparkSession) as keep:
        line_usage = keep(
            map_slices(texts, _compute_line_usage, LINE_USAGE_DDL).distinct()
        )
        host_sizes = (
            line_usage.where("is_first")
            .groupBy("host")
            .agg(count("*").alias("host_documents"))
        )
        host_sizes = keep(host_sizes.where(col("host_documents") > limits.documents))
        line_counts = (
            line_usage.where(col("line") != BLANK_LINE_HASH)
            .groupBy(*join_keys)
            .agg(count("*").alias("n_documents"))
        )
        repeated_lines = keep(
            join_stored(
                line_usage,
                keep(line_counts.where(n_documents > limits.documents)),
                join_keys,
            )
        )

        has_enough_content = ~limits.depletes(F.max("n_words"), F.sum("used_words"))
        content_flags = keep(
            repeated_lines.groupBy("content").agg(
                has_enough_content.alias("stands_alone")
            )
        )
        line_stats = join_stored(repeated_lines, content_flags, ["content"]).groupBy(
            *join_keys, "line_words", "n_documents"
        )
        line_stats = join_stored(
            line_stats.agg(count_if("stands_alone").alias("n_alone")),
            host_sizes,
            ["host"],
        )
        in_dissimilar_docs = (col("n_alone") > limits.documents) | (
            2 * col("n_alone") >= n_documents
        )
        is_host_wide = n_documents > limits.share * col("host_documents")
        frequent_lines = keep(
            line_stats.where(
                is_host_wide
                | (in_dissimilar_docs & (col("line_words") >= limits.words))
            ).select(join_keys)
        )
        return store(
            join_stored(repeated_lines, frequent_lines, join_keys).select(
                "content", *join_keys, "n_documents"
            )
        )


def _host_name(host: Column | str) -> Column:
    return concat_ws("", host)


def _content_hash(host: Column | str) -> Column:
    return xxhash64(_host_name(host), "text")


def _compute_line_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each text's distinct normalised lines. A line's occurrences total `used_words` of the text's `n_words`."""
    for batch in batches:
        hashes, line_words = _hash_normalised_lines(batch["text"])
        raw, text_offsets = W.concatenate_texts(batch["text"])
        line_offsets, first_lines = _line_ranges(
            np.frombuffer(raw, np.uint8), text_offsets
        )
        words = W.split_words(batch["text"], W.CASE_SENSITIVE_TABLE)
        words_per_line = np.diff(np.searchsorted(words.starts, line_offsets))
        salted_hashes = W.salt_hashes_by_run(hashes, np.diff(first_lines))
        _, first_indices, codes = np.unique(
            salted_hashes, return_index=True, return_inverse=True
        )
        row_indices = first_lines.searchsorted(first_indices, side="right") - 1
        yield {
            "host": batch["host"].take(row_indices),
            "content": batch["content"].take(row_indices),
            "line": hashes[first_indices],
            "is_first": first_indices == first_lines[row_indices],
            "line_words": line_words[first_indices],
            "used_words": np.bincount(codes, words_per_line).astype(np.int64),
            "n_words": words.counts[row_indices],
        }


def _line_ranges(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of all lines in the concatenated texts, and the index of each text's first line."""
    line_offsets = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    return line_offsets, np.searchsorted(line_offsets, text_offsets)


def _hash_normalised_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word count of every normalised line."""
    lowercased = pc.utf8_lower(texts)
    raw, text_offsets = W.concatenate_texts(lowercased)
    line_offsets, _ = _line_ranges(np.frombuffer(raw, np.uint8), text_offsets)
    words = W.split_words(lowercased, NORMALISATION_TABLE)
    words_per_line = np.diff(np.searchsorted(words.starts, line_offsets))
    return W.hash_runs(words.hashes, words_per_line).view(np.int64), words_per_line


def _flag_repeated_words(words: W.Words) -> np.ndarray:
    windows, is_complete = words.windows(REPEAT_WINDOW)
    is_repeated = np.zeros(len(windows), bool)
    is_repeated[is_complete] = pd.Index(
        W.salt_hashes_by_run(windows, words.counts)[is_complete]
    ).duplicated(keep=False)
    return W.window_coverage_mask(is_repeated, REPEAT_WINDOW)


def _compute_quality_metrics(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"]
    raw, text_offsets = W.concatenate_texts(texts)
    padded = np.frombuffer(raw + b" " * 8, np.uint8)
    data = padded[: len(raw)]
    words = W.split_words(texts, W.CASE_SENSITIVE_TABLE)
    line_offsets, first_lines = _line_ranges(data, text_offsets)
    lines_per_text = np.diff(first_lines)
    words_per_line = np.diff(np.searchsorted(words.starts, line_offsets))

    exact_hashes = W.hash_ranges(padded, line_offsets[:-1], line_offsets[1:])
    is_duplicate = pd.Index(
        W.salt_hashes_by_run(exact_hashes, lines_per_text)
    ).duplicated() & (words_per_line > 0)
    is_removed = W.is_in_run_list(
        _hash_normalised_lines(texts)[0], lines_per_text, batch["frequent"]
    )
    n_removed = W.sum_runs(is_removed, first_lines)

    clean_texts = texts.cast(pa.binary()).to_pylist()
    for row in np.flatnonzero(n_removed):
        keep_mask = ~is_removed[first_lines[row] : first_lines[row + 1]]
        clean_texts[row] = b"\n".join(
            compress(clean_texts[row].split(b"\n"), keep_mask)
        )

    is_symbol = np.frombuffer(
        raw.translate(bytes(byte in SYMBOLS for byte in range(256))), bool
    )
    continuation_bytes = W.sum_runs(data & 0xC0 == 0x80, text_offsets)
    return {
        "n_words": words.counts,
        "word_chars": W.sum_runs(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": W.sum_runs(is_symbol, text_offsets),
        "n_dup_lines": W.sum_runs(is_duplicate, first_lines),
        "n_repeat_words": W.sum_runs(_flag_repeated_words(words), words.offsets),
        "n_removed_lines": n_removed,
        "n_removed_words": W.sum_runs(words_per_line * is_removed, first_lines),
        "clean_text": pa.array(clean_texts, pa.binary()).view(pa.string()),
    }
