"""Picking the best few entries of each row of a score matrix inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# A chunk of this many scores stays in the processor's cache while it is searched.
SCORES_PER_CHUNK = 2**17
LANES_PER_PLACE = 24

NOTHING_BANNED = (np.empty(0, dtype=np.intp), np.empty(0, dtype=np.intp))

ScoreChunks = Iterable[tuple[int, np.ndarray]]


class Picks(NamedTuple):
    """Entries of a score matrix, as three arrays of equal length."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    @staticmethod
    def joined(parts: Iterable["Picks"]) -> "Picks":
        return Picks(*(np.concatenate(arrays) for arrays in zip(*parts)))

    def take(self, index: np.ndarray) -> "Picks":
        return Picks(*(array[index] for array in self))

    def places(self) -> np.ndarray:
        """Number the entries of each row from 1. They must be ordered by row."""
        sizes = np.bincount(self.rows)
        starts = np.repeat(sizes.cumsum() - sizes, sizes)
        return (np.arange(len(self.rows)) - starts + 1).astype(np.int32)

    def best(self, count: int, decimals: int | None = None) -> "Picks":
        """The first `count` entries of each row, by (rounded) score descending, then column."""
        scores = self.scores if decimals is None else self.scores.round(decimals)
        ordered = self.take(np.lexsort((self.columns, -scores, self.rows)))
        return ordered.take(ordered.places() <= count)


def score_chunks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first row, scores) pieces of `left @ right.T`. Each overwrites the one before."""
    step = 8 * max(1, SCORES_PER_CHUNK // (8 * len(right)))
    transposed = np.ascontiguousarray(right.T)
    buffer = np.empty((min(step, len(left)), len(right)))
    for start in range(0, len(left), step):
        piece = left[start : start + step]
        yield start, np.matmul(piece, transposed, out=buffer[: len(piece)])


def best_entries(
    chunks: ScoreChunks,
    count: int,
    banned: tuple[np.ndarray, np.ndarray],
    decimals: int | None = None,
) -> Picks:
    """The exact best `count` entries of each row, leaving out the `banned` (rows, columns).

    `banned` is ordered by row. With `decimals`, scores that round alike count as tied.
    """
    banned_rows, banned_columns = banned
    slack = 0.0 if decimals is None else 10.0**-decimals
    found = []
    for start, scores in chunks:
        inside = slice(*banned_rows.searchsorted((start, start + len(scores))))
        scores[banned_rows[inside] - start, banned_columns[inside]] = -np.inf
        flat = _contenders(scores, count, slack)
        rows, columns = np.divmod(flat, scores.shape[1])
        found.append(Picks(rows + start, columns, scores.take(flat)))
    picks = Picks.joined(found)
    return picks.take(picks.scores > -np.inf).best(count, decimals)


def _contenders(scores: np.ndarray, count: int, slack: float) -> np.ndarray:
    """The flat indices of a few entries per row, among which its best `count` must lie.

    Columns are dealt into lanes. If `count` lanes of a row reach some score, nothing below it
    can win, so only those lanes are searched.
    """
    height, width = scores.shape
    lanes = min(width, LANES_PER_PLACE * count)
    depth, rest = divmod(width, lanes)
    peaks = scores[:, : depth * lanes].reshape(height, depth, lanes).max(axis=1)
    np.maximum(peaks[:, :rest], scores[:, depth * lanes :], out=peaks[:, :rest])
    floor = np.sort(peaks, axis=1)[:, -min(count, lanes), None]
    rows, lane = np.divmod(np.flatnonzero(peaks >= floor - slack), lanes)
    if len(rows) > 2 * count * height:
        # Ties abound, as for an all-zero vector. Of those at the floor only the first can win.
        tied = scores == floor
        is_late = tied & (tied.cumsum(axis=1, dtype=np.int32) > count)
        return np.flatnonzero((scores >= floor - slack) & ~is_late)
    columns = lane[:, None] + np.arange(0, width, lanes)
    flat = rows[:, None] * width + columns
    return flat[
        (columns < width) & (scores.take(flat, mode="clip") >= floor[rows] - slack)
    ]
