"""Shingle sets, bottom-k sketches, and estimated and exact Jaccard similarity tests."""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, least, lit, when

from churnmill.llm import words as W
from churnmill.llm.batches import Columns, list_array, lengths_to_offsets, unpack_lists


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts are similar if the Jaccard index of their shingle sets is at least `percent` / 100.

    A sketch holds the `sketch_size` smallest hashes of a set. The sketch estimate has a false-negative rate of at most
    `miss_rate` for pairs at the threshold, and a far lower one for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-7

    @cached_property
    def least_shared(self) -> int:
        """The minimum number of values in a full union sketch that must be in both sets (a binomial quantile)."""
        size = self.sketch_size
        probability = self.percent / 100
        pmf = (
            math.comb(size, n) * probability**n * (1 - probability) ** (size - n)
            for n in range(size + 1)
        )
        return max(1, sum(tail <= self.miss_rate for tail in accumulate(pmf)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted distinct shingle hashes. The words of a text shorter than a shingle form one shingle."""
        words = W.split_words(texts, W.LOWERCASE_TABLE)
        windows = words.windows(self.shingle_words)[0].view(np.int64)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                sorted_hashes = np.sort(windows[start : end - self.shingle_words + 1])
                sets.append(
                    sorted_hashes[
                        np.concatenate(
                            [[True], sorted_hashes[1:] != sorted_hashes[:-1]]
                        )
                    ]
                )
            else:
                text_hash = W.hash_runs(
                    words.hashes[start:end], np.array([end - start])
                )
                sets.append(text_hash.view(np.int64)[: end - start])
        return sets

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Compute the size, 128-bit fingerprint and sketch of each text's shingle set."""
        sets = self.shingle_sets(batch["text"])
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [
                hashlib.sha256(shingles).digest()[:16] for shingles in sets
            ],
            "sketch": _to_list_array(
                [shingles[: self.sketch_size] for shingles in sets]
            ),
        }

    def full_sets(self, batch: pa.RecordBatch) -> Columns:
        return {"shingles": _to_list_array(self.shingle_sets(batch["text"]))}

    def overlap_needed(self, n_shingles: Column) -> Column:
        """Return the minimum overlap between a set's sketch and that of any similar set that passes the estimate."""
        union_fits = 100 * n_shingles <= self.percent * self.sketch_size
        estimated_overlap = (
            least(n_shingles, lit(self.sketch_size))
            * self.least_shared
            / self.sketch_size
        )
        return ceil(
            when(union_fits, n_shingles * self.percent / 100).otherwise(
                estimated_overlap
            )
        ).cast("int")

    def holds(
        self, n_shared: Column | int, size: Column | int, other_size: Column | int
    ) -> Column | bool:
        """Check the Jaccard threshold exactly, given the sizes of two sets and of their intersection."""
        return (100 + self.percent) * n_shared >= self.percent * (size + other_size)

    def largest_partner(self, n_shared: Column, size: Column) -> Column:
        """Return the maximum size of a set similar to one of `size`, given an overlap of at most `n_shared`."""
        return floor((100 + self.percent) * n_shared / self.percent) - size

    def likely_partners(
        self, shingles: np.ndarray, sketches: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the row indices of the right-padded `sketches` that pass the estimate against `shingles`, best first."""
        estimates = _estimate_jaccard(shingles[: self.sketch_size], sketches, sizes)
        return np.argsort(-estimates)[
            : np.count_nonzero(estimates >= self.least_shared / self.sketch_size)
        ]

    def link_block(self, rows: pa.Table) -> pa.Table:
        """Compare each probe row with the non-probe rows, and return enough edges to connect all similar components.

        The rows have `component`, `shingles` and `is_visitor`, which marks the probes. Pairs that are already
        connected are skipped, so a block of duplicates yields one edge per duplicate.
        """
        sets = unpack_lists(rows["shingles"])
        components = rows["component"].to_numpy().copy()
        is_probe = rows["is_visitor"].to_numpy()
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = np.full((len(sets), self.sketch_size), np.iinfo(np.int64).max)
        for row, shingles in enumerate(sets):
            sketches[row, : len(shingles)] = shingles[: self.sketch_size]
        (codes, distinct_shingles), offsets = pd.factorize(
            np.concatenate(sets)
        ), lengths_to_offsets(sizes)

        edges = []
        for probe in np.flatnonzero(is_probe):
            probe_component = components[probe]
            size = sizes[probe]
            passes_size_filter = self.holds(np.minimum(sizes, size), sizes, size)
            eligible = np.flatnonzero(
                ~is_probe & passes_size_filter & (components != probe_component)
            )
            candidates = eligible[
                self.likely_partners(sets[probe], sketches[eligible], sizes[eligible])
            ]
            if len(candidates):
                in_probe = np.zeros(len(distinct_shingles), np.int32)
                in_probe[codes[offsets[probe] : offsets[probe + 1]]] = 1
                n_shared = np.add.reduceat(in_probe.take(codes), offsets[:-1])[
                    candidates
                ]
                for matched_component in set(
                    components[
                        candidates[self.holds(n_shared, size, sizes[candidates])]
                    ]
                ):
                    edges.append((probe_component, matched_component))
                    components[components == matched_component] = probe_component
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other_id"]
        )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return list_array(np.concatenate(arrays), [len(array) for array in arrays])


def _estimate_jaccard(
    sketch: np.ndarray, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard index of `sketch` with each right-padded row as the shared fraction of their union sketch."""
    sketch_size = other_sketches.shape[1]
    n_smaller = sketch.searchsorted(other_sketches)
    is_shared = sketch.take(n_smaller, mode="clip") == other_sketches
    rank_in_union = (
        n_smaller + np.arange(sketch_size) - (np.cumsum(is_shared, axis=1) - is_shared)
    )
    union_sizes = np.minimum(
        sketch_size,
        len(sketch) + np.minimum(other_sizes, sketch_size) - is_shared.sum(axis=1),
    )
    return (is_shared & (rank_in_union < sketch_size)).sum(axis=1) / union_sizes
