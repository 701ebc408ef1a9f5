"""Byte-pair encoding (BPE) of long unbroken symbol runs using overlapping windows.

Each round applies one merge per word, so encoding a run of n symbols as a single word would cost
O(n^2). Instead, the run is split into windows that are merged in the same rounds. The result is
exact: a piece sequence is the encoding of its text if and only if every adjacent pair is the
encoding of its own text, because the first merge across a boundary would also occur for that pair
in isolation. Adjacent pieces within a window already satisfy this condition, so it is enough that
each window starts at a piece of the previous window and begins with that same piece.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np

_STRIDE = 64

# Each window overlaps the next by half a stride.
WINDOW_SYMBOLS = _STRIDE + _STRIDE // 2

# Maps concatenated words and their lengths to each piece id at its start position, -1 elsewhere.
MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def merge_in_windows(
    runs: list[np.ndarray], merge_fn: MergeFunction, stride: int = _STRIDE
) -> list[np.ndarray]:
    """Compute the result of `merge_fn` for each run of 32-bit symbols in roughly linear time.

    Each pass deduplicates the windows requested by all runs and merges them in one batch. Varied
    text resynchronizes within a window and repetitive text has few distinct windows, so both
    need few passes.
    """
    cache: dict[bytes, np.ndarray] = {}
    cursors = [_WindowCursor(symbols, stride) for symbols in runs]
    while pending := list(
        {window for cursor in cursors for window in cursor.advance(cache)}
    ):
        windows = [np.frombuffer(window, np.int32) for window in pending]
        lengths = np.array(list(map(len, windows)))
        merged = merge_fn(np.concatenate(windows), lengths)
        cache.update(zip(pending, np.split(merged, np.cumsum(lengths)[:-1])))
    return [cursor.merged for cursor in cursors]


class _WindowCursor:
    """Cursor over one run. Each window starts at the first piece at or after a stride boundary."""

    def __init__(self, symbols: np.ndarray, stride: int):
        self.merged = np.full(len(symbols), -1, np.int32)
        self._symbols, self._stride = symbols, stride
        # (start, expected first piece) for each stitched window and for the next one.
        self._seams: list[tuple[int, int | None]] = [(0, None)]
        # Keyed by boundary: the next window's start, and how far the previous one extends past it.
        self._starts: dict[int, int] = {}
        self._reach: dict[int, int] = defaultdict(lambda: stride // 2)

    def advance(self, known: Mapping[bytes, np.ndarray]) -> Iterator[bytes]:
        """Stitch windows cached in `known` up to the first cache miss, and yield all misses.

        After the first miss, window starts are estimates from earlier passes.
        """
        start, _ = self._seams[-1]
        while start < len(self._symbols):
            boundary = self._cut_after(start)
            window = self._symbols[start : boundary + self._reach[boundary]].tobytes()
            if window in known:
                start = self._follow(start, known[window])
            else:
                yield window
                start = self._starts.get(boundary, boundary)

    def _follow(self, start: int, pieces: np.ndarray) -> int:
        """Stitch a window if it is next in sequence, and return the position to resume from."""
        boundary = self._cut_after(start)
        end = start + len(pieces)
        overlap_starts = np.flatnonzero(pieces[boundary - start :] >= 0)
        next_start = self._starts[boundary] = (
            boundary + int(overlap_starts[0]) if len(overlap_starts) else end
        )
        expected_start, expected_piece = self._seams[-1]
        if start != expected_start:
            return next_start
        if expected_piece not in (None, pieces[0]):
            # One of the two windows is too short to determine this piece, so widen both and retry.
            self._seams.pop()
            prev_start, _ = self._seams[-1]
            self._reach[self._cut_after(prev_start)] *= 2
            self._reach[boundary] *= 2
            return prev_start
        self.merged[start:end] = pieces
        self._seams.append(
            (next_start, pieces[next_start - start] if len(overlap_starts) else -1)
        )
        return next_start

    def _cut_after(self, position: int) -> int:
        return (position // self._stride + 1) * self._stride
