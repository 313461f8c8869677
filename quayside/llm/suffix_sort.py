"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). The full suffix array is never
materialized: splitters partition it into buckets, which are sorted one at a time. Ranks are precomputed only for
suffixes that start on the cover. For any two positions, some shift smaller than the period puts both on the cover, so
suffixes that match for a full period can be ordered by comparing two ranks, regardless of the repeat length.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.batches import run_start_mask

# A minimum difference cover modulo 64: every remainder is the difference of two of these values.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_SPLITTER_SAMPLE = 63
_SUFFIXES_PER_BUCKET = 1 << 15


class SuffixSorter:
    """Sorts the suffixes of `text` as if it were zero-padded. On a tie, the shorter suffix comes first."""

    def __init__(self, text: np.ndarray):
        padded = np.concatenate([text, np.zeros(3 * PERIOD, np.uint8)])
        n_positions = len(padded) - PERIOD
        # Strided views of each suffix's prefix: its first PERIOD bytes, and its first eight bytes as an integer.
        self._heads = np.ndarray(n_positions, f"S{PERIOD}", padded, strides=1)
        self._keys = np.ndarray(n_positions, ">u8", padded, strides=1)

        remainders = np.arange(PERIOD)
        on_cover = np.isin(
            (remainders[:, None] + remainders) % PERIOD, DIFFERENCE_COVER
        )
        self._steps_to_cover = (on_cover[:, None, :] & on_cover[None, :, :]).argmax(
            axis=2
        )
        self._column = np.searchsorted(DIFFERENCE_COVER, remainders)
        self._ranks = self._rank_cover(len(text) // PERIOD + 2)

    def _rank_cover(self, n_periods: int) -> np.ndarray:
        """Rank the cover's suffixes by their first PERIOD bytes, then apply prefix doubling until no ties remain."""
        prefixes = self._heads[
            (np.arange(n_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        ]
        count = len(prefixes)
        shift = len(DIFFERENCE_COVER)
        ranks = np.zeros(count, np.int64)
        tied = np.argsort(prefixes, kind="stable")
        slots = np.arange(count)
        is_run_start = run_start_mask(prefixes[tied])
        while len(tied):
            ranks[tied] = np.maximum.accumulate(slots * is_run_start)
            is_tied = _non_singleton_mask(is_run_start)
            tied, slots = tied[is_tied], slots[is_tied]
            shifted = tied + shift
            keys = ranks[tied] * 2 * count + np.where(
                shifted < count, count + ranks[shifted % count], count - 1 - tied
            )
            order = np.argsort(keys)
            tied = tied[order]
            is_run_start = run_start_mask(keys[order])
            shift = 2 * shift
        return ranks

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int = _SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield `positions` in ascending suffix order, in buckets of at most `bucket_size`."""
        if len(positions) <= bucket_size:
            yield self._sort(positions)
            return
        sample = self._sort(
            np.random.default_rng(0).choice(
                positions, min(_SPLITTER_SAMPLE, len(positions)), False
            )
        )
        below_splitter = self._precedes(
            positions, np.broadcast_to(sample[len(sample) // 2], len(positions))
        )
        yield from self.sorted_buckets(positions[below_splitter], bucket_size)
        yield from self.sorted_buckets(positions[~below_splitter], bucket_size)

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        prefixes = self._heads[positions]
        order = np.argsort(prefixes, kind="stable")
        sorted_positions = positions[order]
        is_run_start = run_start_mask(prefixes[order])
        # The ranks that break a tie depend on the pair, so there is no sort key. Quicksort all tied groups at once.
        slots = np.arange(len(sorted_positions))
        rng = np.random.default_rng(0)
        while (is_tied := _non_singleton_mask(is_run_start)).any():
            slots = slots[is_tied]
            is_run_start = is_run_start[is_tied]
            tied = sorted_positions[slots]
            run_starts = np.flatnonzero(is_run_start)
            run_ids = np.cumsum(is_run_start) - 1
            pivots = tied[
                rng.integers(run_starts, np.append(run_starts[1:], len(tied)))
            ]
            partition_keys = 3 * run_ids + np.sign(
                self._rank_gap(tied, pivots[run_ids])
            )
            order = np.argsort(partition_keys, kind="stable")
            sorted_positions[slots], is_run_start = tied[order], run_start_mask(
                partition_keys[order]
            )
        return sorted_positions

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lhs, rhs = self._keys[left], self._keys[right]
        precedes = lhs < rhs
        tied = np.flatnonzero(lhs == rhs)
        for chunk in np.array_split(tied, len(tied) // _SUFFIXES_PER_BUCKET + 1):
            lhs = self._heads[left[chunk]]
            rhs = self._heads[right[chunk]]
            precedes[chunk] = np.where(
                lhs == rhs, self._rank_gap(left[chunk], right[chunk]) < 0, lhs < rhs
            )
        return precedes

    def _rank_gap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first PERIOD bytes match. The result is negative where `left` sorts first."""
        steps = self._steps_to_cover[left % PERIOD, right % PERIOD]
        return self._rank(left + steps) - self._rank(right + steps)

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self._column[positions % PERIOD]
        ]


def _non_singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given a mask of run starts, return a mask of the items in runs longer than one."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def repeated_windows(
    text: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return, in ascending order, the `positions` whose `length`-byte window also occurs at another of `positions`.

    Suffixes with a common prefix are adjacent in the suffix array, so only adjacent entries are compared.
    """
    windows = sliding_window_view(text, length).view(f"S{length}")[:, 0]
    is_repeated = np.zeros(len(text), bool)
    previous_tail = positions[:0]
    for bucket in SuffixSorter(text).sorted_buckets(positions):
        sorted_positions = np.concatenate([previous_tail, bucket])
        is_repeated[
            sorted_positions[
                _non_singleton_mask(run_start_mask(windows[sorted_positions]))
            ]
        ] = True
        previous_tail = sorted_positions[-1:]
    return np.flatnonzero(is_repeated)
