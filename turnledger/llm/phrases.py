"""Split text into phrases using content-defined chunking, so repeated content gets the same boundaries.

Each position has an *anchor* (minimizer): the minimum-hash gram among the ``min_bytes // 3`` grams starting
there. Anchors are the cut points. A window of ``min_bytes`` determines the anchors of all minimizer windows
inside it, so the phrases from its first anchor to its last (its *core*) are the same wherever it occurs.
"""

import numpy as np

from turnledger.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    hash_spans,
    sliding_argmin,
)

_CHUNK_SIZE = 2**18


class Phrases:
    """Content-defined phrases of a text of at least ``min_bytes``. Each includes the gram at the next cut point."""

    def __init__(self, text: bytes, min_bytes: int):
        data = np.frombuffer(text, np.uint8)
        self._min_bytes = min_bytes
        self._n_windows = len(data) - min_bytes + 1
        self._gram = min(8, min_bytes // 3)
        width = min_bytes // 3
        anchor_window_bytes = self._gram + width - 1
        self._last_stretch = min_bytes - anchor_window_bytes

        cuts, run_starts, last_cut = [], [], -1
        for start in range(0, len(data) - anchor_window_bytes + 1, _CHUNK_SIZE):
            chunk = data[start : start + _CHUNK_SIZE + anchor_window_bytes - 1]
            grams = sliding_uint64(chunk)[: len(chunk) - self._gram + 1] & (
                256**self._gram - 1
            )
            anchors = sliding_argmin(grams * GOLDEN_GAMMA, width)
            changes = np.flatnonzero(
                np.append(start + anchors[0] != last_cut, anchors[1:] != anchors[:-1])
            )
            cuts.append(start + anchors[changes])
            run_starts.append(start + changes)
            last_cut = start + anchors[-1]
        self.cuts = np.concatenate(cuts)
        self._anchor_since = np.concatenate(run_starts)
        self.symbols = hash_spans(
            data, self.cuts[:-1], self.cuts[1:] + self._gram
        ).view(np.int64)

    @staticmethod
    def shortest_core(min_bytes: int) -> int:
        """Return the minimum distance between a window's first and last cut points."""
        return min_bytes - min(8, min_bytes // 3) - 2 * (min_bytes // 3 - 1)

    def repeated_spans(self, match_lengths: np.ndarray) -> np.ndarray:
        """Return the byte spans confirmed as repeats by whole-phrase matches.

        ``match_lengths[i]`` is the length of the phrase sequence starting at phrase i that also occurs elsewhere.
        """
        starts = self.cuts[:-1]
        ends = self.cuts[np.arange(len(match_lengths)) + match_lengths] + self._gram
        meets_min_length = ends - starts >= self._min_bytes
        return merge_spans(starts[meets_min_length], ends[meets_min_length])

    def possible_repeats(
        self, match_lengths: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the half-open ranges of window starts whose core also occurs elsewhere, and each core's hash.

        ``match_lengths`` is capped at ``depth``, so a longer core counts as repeated if its first ``depth`` phrases do.
        """
        starts = np.union1d(self._anchor_since, self._anchor_since - self._last_stretch)
        starts = starts[(starts >= 0) & (starts < self._n_windows)]
        ends = np.append(starts[1:], self._n_windows)
        core_starts, core_ends = (
            np.searchsorted(
                self._anchor_since, [starts, starts + self._last_stretch], "right"
            )
            - 1
        )
        is_candidate = match_lengths[core_starts] >= np.minimum(
            core_ends - core_starts, depth
        )
        prefix_sums = np.append(0, self.symbols.cumsum())
        return (
            starts[is_candidate],
            ends[is_candidate],
            (prefix_sums[core_ends] - prefix_sums[core_starts])[is_candidate],
        )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent half-open spans into rows of (start, end)."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_break = np.ones(len(starts) + 1, bool)
    is_break[1:-1] = starts[1:] > ends[:-1]
    return np.column_stack([starts[is_break[:-1]], ends[is_break[1:]]]).astype(np.int64)


def is_within_spans(
    spans: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the half-open ranges contained in one of ``spans``, as produced by ``merge_spans``."""
    return (
        ends <= np.append(0, spans[:, 1])[np.searchsorted(spans[:, 0], starts, "right")]
    )
