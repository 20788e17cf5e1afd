"""Find substrings shared across pages using a suffix array over their concatenated tokens."""

import numpy as np
import pandas as pd


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and a mask of entries that share their first `depth` tokens with the previous entry.

    Tokens must be non-negative. Prefix doubling stops once the suffixes are sorted by their first `depth` tokens,
    with ties ordered by position. Longer repeats are chains of repeats of that length, so they are still fully covered.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (ranks.max(initial=0) + 1)
        keys[: max(len(ranks) - step, 0)] += ranks[step:]
        prefix_length += step
        suffixes = np.argsort(keys, kind="stable" if prefix_length == depth else None)
        is_repeat = np.diff(keys[suffixes], prepend=0) == 0
        if prefix_length == depth:
            return suffixes, is_repeat
        ranks[suffixes] = np.cumsum(~is_repeat)


def count_pages_per_ngram(
    tokens: np.ndarray, page_lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first offset and the page count of each distinct n-gram in the concatenated pages.

    A unique sentinel token terminates each page so that repeats cannot cross page boundaries.
    """
    codes, vocabulary = pd.factorize(tokens)
    page_ids = np.arange(len(page_lengths))
    page_ends = np.cumsum(page_lengths)
    suffixes, is_repeat = build_suffix_array(
        np.insert(codes, page_ends, len(vocabulary) + page_ids), n
    )
    suffix_pages = np.repeat(page_ids, page_lengths + 1)[suffixes]
    is_first_in_page = ~is_repeat | (np.diff(suffix_pages, prepend=-1) != 0)
    page_counts = np.bincount((np.cumsum(~is_repeat) - 1)[is_first_in_page])
    starts = (suffixes - suffix_pages)[~is_repeat]
    is_complete = starts + n <= page_ends[suffix_pages[~is_repeat]]
    return starts[is_complete], page_counts[is_complete]
