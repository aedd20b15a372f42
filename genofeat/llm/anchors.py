"""Split texts by minimizer so that equal substrings get equal keys regardless of position (Roberts et al., 2004).

A *window* is any substring of the search length. Its *anchor* (minimizer) is the substring of a fixed,
shorter length with the smallest hash, and that hash is its key. Adjacent windows usually share an
anchor, and a *span* is the text covered by such a run of windows. Every window belongs to exactly one span.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from genofeat.llm.arrays import GOLDEN_RATIO, concat_ranges
from genofeat.llm.batches import Texts

WINDOWS_PER_BATCH = 2**15


class TextSpans(NamedTuple):
    """Spans of texts. A span can contain duplicate windows only if its anchor ``recurs`` within it."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    key: np.ndarray
    recurs: np.ndarray


class Anchoring:
    """A minimizer scheme with windows of ``window_size`` bytes and anchors of ``anchor_size`` bytes."""

    def __init__(self, window_size: int, anchor_size: int):
        self.window = window_size
        self.anchor = anchor_size

    @property
    def is_finest(self) -> bool:
        """Whether the anchor covers the whole window."""
        return self.anchor == self.window

    @cached_property
    def finer(self) -> "Anchoring":
        """A scheme with longer anchors, to distinguish windows that share a shorter one."""
        return Anchoring(self.window, self.window - (self.window - self.anchor) // 4)

    def cut(self, texts: Texts) -> TextSpans:
        """Split texts into spans, skipping texts shorter than one window."""
        run_starts, keys, repeats = self._runs(texts.data)
        text_ids = np.flatnonzero(texts.lengths >= self.window)
        starts = texts.offsets[text_ids]
        ends = texts.offsets[text_ids + 1] - self.window + 1
        first_run = np.searchsorted(run_starts, starts, "right") - 1
        n_runs = np.searchsorted(run_starts, ends) - first_run
        run_ids = concat_ranges(first_run, n_runs)
        text_ids = text_ids.repeat(n_runs)
        starts = np.maximum(run_starts[run_ids], starts.repeat(n_runs))
        ends = np.minimum(
            np.append(run_starts, len(texts.data))[run_ids + 1], ends.repeat(n_runs)
        )

        # Split long runs, since periodic text can keep the same key indefinitely.
        max_windows = self.window - self.anchor + 1
        n_spans = (ends - starts + max_windows - 1) // max_windows
        run_ids = run_ids.repeat(n_spans)
        text_ids = text_ids.repeat(n_spans)
        starts = starts.repeat(n_spans) + max_windows * concat_ranges(0, n_spans)
        ends = np.minimum(starts + max_windows, ends.repeat(n_spans))
        recurs = np.searchsorted(repeats, ends) > np.searchsorted(
            repeats, starts, "right"
        )
        return TextSpans(
            text_ids,
            starts - texts.offsets[text_ids],
            ends - starts + self.window - 1,
            keys[run_ids],
            recurs,
        )

    def _runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and key of each run of windows, and the windows where the current key recurs."""
        starts, keys, repeats = ([np.zeros(0, np.int64)] for _ in range(3))
        n_anchors = self.window - self.anchor + 1
        last_key = None
        for offset in range(0, len(data) - self.window + 1, WINDOWS_PER_BATCH):
            hashes = self._hashes(
                data[offset : offset + WINDOWS_PER_BATCH + self.window - 1]
            )
            minima, n_covered = hashes, 1
            while n_covered < n_anchors:
                step = min(n_covered, n_anchors - n_covered)
                minima = np.minimum(minima[:-step], minima[step:])
                n_covered = n_covered + step

            is_run_start = np.append(minima[0] != last_key, minima[1:] != minima[:-1])
            run_starts = np.flatnonzero(is_run_start)
            last_key = minima[-1]
            starts.append(offset + run_starts)
            keys.append(minima[run_starts])
            repeats.append(
                offset
                + np.flatnonzero((hashes[n_anchors - 1 :] == minima) & ~is_run_start)
            )
        return np.concatenate(starts), np.concatenate(keys), np.concatenate(repeats)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash per anchor. Collisions only send more spans to the same suffix array."""
        powers, inverse_powers = self._powers
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self.anchor :] - prefix_sums[: -self.anchor]
        hashes *= inverse_powers[: len(hashes)]
        return hashes.view(np.int64)

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        inverse = np.uint64(pow(int(GOLDEN_RATIO), -1, 2**64))
        n = WINDOWS_PER_BATCH + self.window
        return (
            np.full(n, GOLDEN_RATIO).cumprod() * GOLDEN_RATIO,
            np.full(n, inverse).cumprod(),
        )
