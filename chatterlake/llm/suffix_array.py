"""A suffix array over word IDs, built and searched with vectorized NumPy operations."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chatterlake.llm.arrays import run_start_mask

# Marks the end of a text or a word that cannot match. Matches never span a separator.
SEPARATOR_ID = 0
# After this many words, a query suffix is pruned if all its matches are contained in those of an earlier suffix.
INNER_WORDS = 16


class Matches(NamedTuple):
    """The query suffixes at `starts` match the first `length` words of the suffixes with ranks in [`low`, `high`)."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_suffix_array(word_ids: np.ndarray) -> np.ndarray:
    """Return the positions of all non-separator words in suffix order. `word_ids` must end with a separator.

    Uses prefix doubling, sorting only the suffixes that are still tied (Larsson and Sadakane, 2007). Each
    separator has a unique rank below that of every word.
    """
    suffixes = np.flatnonzero(word_ids != SEPARATOR_ID)
    ranks = np.arange(len(word_ids)) - len(word_ids)
    tied = np.arange(len(suffixes))
    keys = word_ids[suffixes]
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        positions = suffixes[tied[order]]
        is_run_start = run_start_mask(keys[order])
        suffixes[tied] = positions
        ranks[positions] = np.maximum.accumulate(tied * is_run_start)
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = ranks[positions] * 2 * len(word_ids) + ranks[positions + prefix_length]
        prefix_length *= 2
    return suffixes


def search_suffix_array(
    word_ids: np.ndarray, suffixes: np.ndarray, queries: np.ndarray
) -> Iterator[Matches]:
    """Binary-search every suffix of `queries`, extending one word at a time. `queries` must end with a separator.

    Yields the query suffixes that still match at each length, starting from 1. Beyond `INNER_WORDS`, a suffix is
    pruned if each of its matches is the tail of a longer match from the preceding suffix. A copied passage is
    therefore traversed to its end only once, rather than once per word.
    """

    def find_upper_bound(
        low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active_ranges := np.flatnonzero(low < high)):
            middle = (low[active_ranges] + high[active_ranges]) // 2
            is_greater = word_ids[suffixes[middle] + depth] > targets[active_ranges]
            high[active_ranges[is_greater]] = middle[is_greater]
            low[active_ranges[~is_greater]] = middle[~is_greater] + 1
        return low

    starts = np.flatnonzero(queries != SEPARATOR_ID)
    low, high, depth = np.zeros_like(starts), np.full_like(starts, len(suffixes)), 0
    while True:
        target_ids = queries[starts + depth]
        occurrences = high - low
        low = find_upper_bound(low, high, depth, target_ids - 1)
        high = find_upper_bound(low, high, depth, target_ids)
        matching = (low < high) & (target_ids != SEPARATOR_ID)
        if depth == INNER_WORDS:
            follows_match = matching[:-1] & (np.diff(starts) == 1)
            matching[1:] &= ~(follows_match & (occurrences[1:] == (high - low)[:-1]))
        if not matching.any():
            return
        starts, low, high, depth = (
            starts[matching],
            low[matching],
            high[matching],
            depth + 1,
        )
        yield Matches(depth, starts, low, high)
