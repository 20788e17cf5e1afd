"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Each task processes one window of texts at a time and splits them into words (see `pretokenizer`). Distinct words are
inserted into a trie so that shared prefixes are encoded once (see `merges`). No shuffle is required.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from churnmill.llm.batches import (
    Columns,
    binary_array,
    list_array,
    lengths_to_offsets,
    windows,
    with_streamed_columns,
)
from churnmill.llm.merges import MergeTable
from churnmill.llm.pretokenizer import (
    ADDED_TOKEN_PREFIX,
    BYTE_TO_CHAR,
    Pretokenizer,
    split_at_whitespace,
    token_to_bytes,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Larger windows deduplicate more words. A task needs about five times this much memory.
WINDOW_BYTES = 48 << 20
# Each window's trie is built and traversed this many words at a time, to limit the number of nodes in memory.
WORDS_PER_BRANCH = 4_096
TOKEN_LISTS = pa.list_(pa.int32())


def encode(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace the `ids` column with the token IDs of each row's full `text`.

    Null text is treated as empty and produces no tokens. Special tokens are not added, but are recognised if present
    in the text. The tokenizer's truncation and padding settings are ignored. The tokenizer file is read only on the
    driver and defaults to `DEFAULT_TOKENIZER` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    codec = Codec(tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return ({"ids": ids} for ids in codec.encode_batches(batches))

    return with_streamed_columns(
        documents, ["text"], encode_partition, "ids array<int>"
    )


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null lists decode to an empty string; null and unknown IDs are skipped."""
    codec = Codec(tokenizer_path)
    decode_udf = arrow_udf(lambda ids: codec.decode(ids), "string")
    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode in one pass. Also add `packed_ids`, the token IDs as little-endian 32-bit integers."""
    codec = Codec(tokenizer_path)

    def round_trip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for ids in codec.encode_batches(batches):
            packed_ids = binary_array(
                ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
            )
            yield {"ids": ids, "packed_ids": packed_ids, "decoded": codec.decode(ids)}

    return with_streamed_columns(
        documents,
        ["text"],
        round_trip_partition,
        "ids array<int>, packed_ids binary, decoded string",
    )


class Codec:
    """Encodes and decodes Arrow arrays. Tasks receive only the tokenizer JSON and build their own lookup tables."""

    def __init__(self, tokenizer_path: str | None = None) -> None:
        path = Path(
            tokenizer_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
        )
        self._description = path.read_text(encoding="utf-8")
        _check_supported(json.loads(self._description))

    @cached_property
    def vocabulary(self) -> "_Vocabulary":
        return _Vocabulary(json.loads(self._description))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return next(self._encode_together([split_at_whitespace(texts)]))

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.ListArray]:
        """Yield the token IDs for each batch's `text` column."""
        for window in windows(
            (split_at_whitespace(batch["text"]) for batch in batches), WINDOW_BYTES
        ):
            yield from self._encode_together(window)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        token_bytes = self.vocabulary.spellings
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(token_bytes))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        tokens = list_array(
            token_bytes.take(flat_ids[in_vocab]),
            np.diff(lengths_to_offsets(in_vocab)[offsets]),
        )
        if not self.vocabulary.decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(tokens, b"").to_pylist()
            ],
            pa.string(),
        )

    def _encode_together(
        self, columns: Sequence[pa.ListArray]
    ) -> Iterator[pa.ListArray]:
        """Yield the token IDs for each column of chunked text, deduplicating chunks across columns."""
        chunks = pa.concat_arrays(
            [column.values.dictionary for column in columns]
        ).dictionary_encode()
        pa.default_memory_pool().release_unused()
        encoded_chunks = self.vocabulary.encode_chunks(chunks.dictionary)
        chunk_indices = chunks.indices
        for column in columns:
            yield _concat_lists(
                encoded_chunks.take(chunk_indices.take(column.values.indices)),
                column.offsets,
            )
            chunk_indices = chunk_indices[len(column.values.dictionary) :]


class _Vocabulary:
    """Lookup tables built from a tokenizer file."""

    def __init__(self, description: dict) -> None:
        model = description["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        added_tokens = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (ids | added_tokens).items()
        }
        self._merges = MergeTable(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            len(id_to_token),
        )
        self._pretokenizer = Pretokenizer(description)
        self._added_words = pa.array(
            [ADDED_TOKEN_PREFIX + token.encode() for token in added_tokens], pa.binary()
        )
        self._added_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], TOKEN_LISTS
        )
        # Initial token ID for each byte value, in non-final and word-final position.
        self._inner = np.array([ids[char] for char in BYTE_TO_CHAR], np.int32)
        self._final = np.array([ids[char + suffix] for char in BYTE_TO_CHAR], np.int32)

        # If no decoder is configured, decoding joins the token strings with spaces.
        self.decodes_bytes = description["decoder"] is not None
        tokens = [id_to_token[token_id] for token_id in range(len(id_to_token))]
        if self.decodes_bytes:
            tokens = [
                token if token in added_tokens else token_to_bytes(token)
                for token in tokens
            ]
        self.spellings = pa.array(tokens, pa.binary())

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Return each chunk's token IDs. Distinct words are sorted to group shared prefixes and encoded once each."""
        chunk_words = self._pretokenizer.split(chunks)
        n_added = len(self._added_words)
        # Prepend the added tokens so that they get the lowest dictionary indices.
        indexed_words = pa.concat_arrays(
            [self._added_words, chunk_words.values]
        ).dictionary_encode()
        words = indexed_words.dictionary[n_added:]
        order = pc.sort_indices(words).to_numpy()
        word_batches = (
            words.take(order[i : i + WORDS_PER_BRANCH])
            for i in range(0, len(words), WORDS_PER_BRANCH)
        )
        encoded = pa.concat_arrays(
            [
                self._added_ids,
                *map(self._merges.encode, map(self._symbols, word_batches)),
            ]
        )
        positions = np.arange(len(encoded), dtype=np.int32)
        positions[n_added + order] = positions[n_added:].copy()
        return _concat_lists(
            encoded.take(positions[indexed_words.indices[n_added:].to_numpy()]),
            chunk_words.offsets,
        )

    def _symbols(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(
            pc.binary_join(list_array(words, [len(words)]), b"")[0].as_py(), np.uint8
        )
        symbols = self._inner[data]
        last_byte_indices = np.cumsum(lengths)[lengths > 0] - 1
        symbols[last_byte_indices] = self._final[data[last_byte_indices]]
        return list_array(symbols, lengths)


def _check_supported(description: dict) -> None:
    """Reject tokenizers that cannot encode chunks independently or do not use plain byte-level BPE."""
    model = description["model"]
    pretokenizer = description["pre_tokenizer"] or {}
    *splits, last = pretokenizer.get("pretokenizers", [pretokenizer])
    context_flags = ("single_word", "lstrip", "rstrip")
    checks = {
        "is no plain BPE model": model.get("type") != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "does not work on bytes, or adds a space": last.get("type") != "ByteLevel"
        or last.get("add_prefix_space"),
        "may not split at white space": any(
            split.get("behavior") != "Removed" for split in splits
        )
        or not (splits or last.get("use_regex")),
        "has an unknown decoder": (description["decoder"] or last).get("type")
        != "ByteLevel",
        "has added tokens that depend on their context": any(
            any(token[flag] for flag in context_flags)
            or re.search(r"\s", token["content"])
            or (token["normalized"] and description["normalizer"])
            for token in description["added_tokens"]
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"The tokenizer {' and '.join(errors)}")
    Pretokenizer(description).check()


def _concat_lists(lists: pa.ListArray, group_offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `group_offsets` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
