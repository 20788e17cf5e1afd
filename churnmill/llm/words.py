"""Vectorized tokenization of text batches into hashed words.

Words and n-grams are identified by 64-bit hashes, so any two collide with a probability of about 1 in 2**64.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnmill.llm.batches import lengths_to_offsets

SPACE = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def build_translation_table(
    *, lower: bool = False, separators: str = "", fold_digits: bool = False
) -> bytes:
    """Build a translation table for UTF-8 bytes that maps ASCII whitespace and `separators` to spaces."""
    replacements = dict.fromkeys(string.whitespace + separators, " ")
    if lower:
        replacements.update(zip(string.ascii_uppercase, string.ascii_lowercase))
    if fold_digits:
        replacements.update(dict.fromkeys(string.digits, "0"))
    return bytes.maketrans(
        "".join(replacements).encode(), "".join(replacements.values()).encode()
    )


CASE_SENSITIVE_TABLE = build_translation_table()
LOWERCASE_TABLE = build_translation_table(lower=True)
NO_PUNCTUATION_TABLE = build_translation_table(
    lower=True, separators=string.punctuation
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text i spans the words from `offsets[i]` up to `offsets[i + 1]`."""

    hashes: np.ndarray
    offsets: np.ndarray
    # The translated bytes of all texts, as laid out by `concatenate_texts`, and each word's byte range.
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the `width`-word n-gram starting at each word, and a mask of those within one text."""
        is_complete = np.arange(len(self.hashes)) + width <= np.repeat(
            self.offsets[1:], self.counts
        )
        return hash_windows(self.hashes, width), is_complete

    def beginnings(self, size: int) -> np.ndarray:
        """Hash each word's prefix of `size` bytes. `size` must be at most eight."""
        return mix64(
            _read_bytes(
                self.data, self.starts, np.minimum(self.ends - self.starts, size)
            )
        )

    def endings(self, size: int) -> np.ndarray:
        """Hash each word's suffix of `size` bytes. `size` must be at most eight."""
        lengths = np.minimum(self.ends - self.starts, size)
        return mix64(_read_bytes(self.data, self.ends - lengths, lengths))


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Apply a table from `build_translation_table` to the texts and split on spaces. Null texts have no words."""
    raw, text_offsets = concatenate_texts(texts)
    data = np.frombuffer(raw.translate(translation_table) + b" " * 8, np.uint8)
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        hash_ranges(data, starts, ends),
        np.searchsorted(starts, text_offsets),
        data,
        starts,
        ends,
    )


def split_normalised_words(texts: pa.Array) -> Words:
    """Apply Unicode lowercasing and split the texts on ASCII whitespace and punctuation."""
    return split_words(pc.utf8_lower(texts), NO_PUNCTUATION_TABLE)


def concatenate_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each terminated by a newline, and return the bytes and the text offsets."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range in eight-byte chunks. `data` needs eight bytes of padding after the last range."""
    lengths = ends - starts
    hashes = (
        mix64(_read_bytes(data, starts, np.minimum(lengths, 8)))
        + lengths.astype(np.uint64) * HASH_MULTIPLIER
    )
    long_indices = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_indices] - 1) // 8
    offsets = np.repeat(starts[long_indices], chunk_counts) + 8 * (
        positions_in_runs(chunk_counts) + 1
    )
    tail_chunks = _read_bytes(
        data,
        offsets,
        np.minimum(np.repeat(ends[long_indices], chunk_counts) - offsets, 8),
    )
    hashes[long_indices] += hash_runs(mix64(tail_chunks), chunk_counts)
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    windows = padded[: len(hashes)].copy()
    for shift in range(1, width):
        windows *= HASH_MULTIPLIER
        windows += padded[shift : shift + len(windows)]
    return mix64(windows)


def salt_hashes_by_run(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Salt each hash with its run index so that hashes only match within the same run."""
    return hashes.view(np.uint64) + np.repeat(
        mix64(np.arange(len(lengths), dtype=np.uint64)), lengths
    )


def is_in_run_list(
    hashes: np.ndarray, lengths: np.ndarray, lists: pa.ListArray
) -> np.ndarray:
    """Return a mask of the hashes that appear in their run's list. Null lists are treated as empty."""
    value_set = salt_hashes_by_run(
        lists.flatten().to_numpy(), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return pc.is_in(salt_hashes_by_run(hashes, lengths), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def hash_runs(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Combine each consecutive run of hashes into one order-sensitive hash. Empty runs hash to 0."""
    positions = (positions_in_runs(lengths) + 1).astype(np.uint64)
    return sum_runs(
        mix64(hashes + positions * HASH_MULTIPLIER), lengths_to_offsets(lengths)
    )


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets, treating booleans as 0 or 1. `offsets` must end at `len(values)`."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty_runs = np.flatnonzero(np.diff(offsets))
    sums[non_empty_runs] = np.add.reduceat(
        values, offsets[non_empty_runs], dtype=sums.dtype
    )
    return sums


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def window_coverage_mask(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions covered by windows of `width`, given a mask of their start positions."""
    covered = start_mask.copy()
    for shift in range(1, width):
        covered[shift:] |= start_mask[:-shift]
    return covered


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers where each input bit affects all output bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _read_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64."""
    strided_view = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    return strided_view[starts] & BYTE_MASKS[lengths]
