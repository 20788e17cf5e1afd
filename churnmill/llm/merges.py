"""Byte-pair encoding (BPE) of a batch of words in a single trie traversal.

Removing the last token from an encoding gives the encoding of the remaining prefix. The encoder therefore only needs
to track the last token of each prefix, and words with a common prefix share that state.
"""

import math
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from churnmill.llm.batches import list_array, lengths_to_offsets
from churnmill.llm.words import positions_in_runs, sum_runs


class Trie(NamedTuple):
    """A trie stored as the `symbols` of its nodes in depth-first order.

    For each word, `forks` holds the length of its common prefix with the previous word, and `own_nodes` holds the
    number of new nodes after that prefix.
    """

    symbols: list[int]
    forks: list[int]
    own_nodes: list[int]

    @classmethod
    def of(cls, words: pa.ListArray) -> "Trie":
        """Build a trie from sorted words, adding a node per symbol after the prefix shared with the previous word."""
        symbols = words.flatten().to_numpy()
        lengths = words.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        depths = positions_in_runs(lengths)
        prev_word_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        prev_word_symbols = symbols[np.arange(len(symbols)) - prev_word_lengths]
        cumulative_mismatches = lengths_to_offsets(
            (depths >= prev_word_lengths) | (symbols != prev_word_symbols)
        )
        is_new = cumulative_mismatches[1:] > np.repeat(
            cumulative_mismatches[offsets[:-1]], lengths
        )
        n_new_nodes = sum_runs(is_new, offsets)
        return cls(
            symbols[is_new].tolist(),
            (lengths - n_new_nodes).tolist(),
            n_new_nodes.tolist(),
        )


class MergeTable:
    """BPE merge rules, built from (left, right, merged) token ids in rank order."""

    def __init__(
        self, merges: Sequence[tuple[int, int, int]], vocabulary_size: int
    ) -> None:
        self._lengths = [1] * vocabulary_size
        # Merge lookup indexed by right token: left token -> (rank, merged token).
        self._partners: list[dict[int, tuple[int, int]]] = [
            {} for _ in range(vocabulary_size)
        ]
        # The right spine of each token's merge tree, as (suffix token, rank of the merge that consumed it).
        self._right_ends = [((token, math.inf),) for token in range(vocabulary_size)]
        seen_tokens: set[int] = set()
        for rank, (left, right, merged) in enumerate(merges):
            if merged in seen_tokens:
                raise ValueError(
                    f"Merge {rank} makes a token that an earlier merge makes or uses"
                )
            seen_tokens.update((left, right, merged))
            self._lengths[merged] = self._lengths[left] + self._lengths[right]
            self._partners[right][left] = rank, merged
            self._right_ends[merged] = (
                *self._right_ends[right][:-1],
                (right, rank),
                (merged, math.inf),
            )

    def encode(self, words: pa.ListArray) -> pa.ListArray:
        """Encode each word from symbol ids to token ids. Sorted input maximises the reuse of common prefixes."""
        trie = Trie.of(words)
        token_lengths = self._lengths
        nodes = iter(trie.symbols)
        reversed_tokens = []
        offsets = [0]
        # The last token of each prefix on the path from the root to the current node.
        last_tokens: list[int] = []
        for prefix_length, n_new_nodes in zip(trie.forks, trie.own_nodes):
            del last_tokens[prefix_length:]
            for symbol in islice(nodes, n_new_nodes):
                last_tokens.append(self._last_token(last_tokens, symbol))
            depth = prefix_length + n_new_nodes
            while depth:
                reversed_tokens.append(token := last_tokens[depth - 1])
                depth -= token_lengths[token]
            offsets.append(len(reversed_tokens))
        counts = np.diff(offsets)
        forward_indices = np.repeat(np.cumsum(counts) - 1, counts) - positions_in_runs(
            counts
        )
        return list_array(np.array(reversed_tokens, np.int32)[forward_indices], counts)

    def _last_token(self, last_tokens: list[int], symbol: int) -> int:
        """Return the last token of the encoding after appending `symbol`.

        The token is repeatedly merged leftwards. Each step picks the first suffix token of the preceding text whose
        merge with it ranks before the merge that would consume that suffix from the left.
        """
        token, prefix_length = symbol, len(last_tokens)
        while prefix_length and (merges_by_left := self._partners[token]):
            for left, consumed_rank in self._right_ends[last_tokens[prefix_length - 1]]:
                if left in merges_by_left and merges_by_left[left][0] < consumed_rank:
                    token = merges_by_left[left][1]
                    prefix_length -= self._lengths[left]
                    break
            else:
                break
        return token
