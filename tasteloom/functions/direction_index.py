"""Finding nearly the highest scores in a block of vectors while scoring only a shortlist."""

from collections.abc import Iterator

import numpy as np

from tasteloom.functions.selection import Picks, best_entries, score_chunks

# The vectors' directions are halved this many times into cells.
HALVINGS = 7

# How far a query may lean away from its cell's axis, as a tangent.
LEAN = 0.5

# A shortlist grows by this factor if a winner comes from beyond this share of it.
GROWTH = 4
SAFE_SHARE = 0.75


class DirectionIndex:
    """Cells of directions, each of which ranks all vectors by what they could score within it.

    The cells are made from the block's vectors alone, whitened so that all directions count alike.
    """

    def __init__(self, matrix: np.ndarray):
        self._matrix = np.ascontiguousarray(matrix)
        white, scales, axes = np.linalg.svd(
            matrix - matrix.mean(axis=0), full_matrices=False
        )
        self._white = white * (scales > 1e-9 * scales[0])
        self._squared_lengths = np.square(self._white).sum(axis=1)
        self._axes = _unit(np.array(list(_cell_means(_unit(self._white), HALVINGS))))
        self._to_axes = (axes.T * scales) @ self._axes.T

    def best(
        self,
        queries: np.ndarray,
        count: int,
        banned: tuple[np.ndarray, np.ndarray],
        depth: int,
    ) -> Picks:
        """Nearly the best `count` entries of each query, leaving out the `banned` (rows, columns).

        A query scores the first `depth` vectors per place of its cell's ranking, and more as long
        as its list is short or reaches near their end. No query depends on any other.
        """
        home = (queries @ self._to_axes).astype(np.float32).argmax(axis=1)
        banned_home, found = home[banned[0]], []
        for cell in np.unique(home):
            turns = self._turns(cell)
            own_banned = tuple(side[banned_home == cell] for side in banned)
            rows = np.flatnonzero(home == cell)
            length = depth * count
            while len(rows):
                picks = self._best_among(
                    queries, rows, turns < length, count, *own_banned
                )
                early = picks.rows[turns[picks.columns] < SAFE_SHARE * length]
                is_done = np.bincount(early, minlength=len(rows)) == count
                is_done |= length >= len(turns)
                found.append(
                    picks._replace(rows=rows[picks.rows]).take(is_done[picks.rows])
                )
                rows, length = rows[~is_done], GROWTH * length
        picks = Picks.joined(found)
        return picks.take(picks.rows.argsort(kind="stable"))

    def _turns(self, cell: int) -> np.ndarray:
        """Each vector's place in a cell's ranking."""
        along = self._white @ self._axes[cell]
        across = np.sqrt((self._squared_lengths - along * along).clip(min=0))
        turns = np.empty(len(along), np.intp)
        turns[np.argsort(-along - LEAN * across)] = np.arange(len(along))
        return turns

    def _best_among(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        chosen: np.ndarray,
        count: int,
        banned_rows: np.ndarray,
        banned_columns: np.ndarray,
    ) -> Picks:
        """The exact best of the `chosen` vectors for some queries, whose rows count from 0."""
        columns = np.flatnonzero(chosen)
        here = chosen[banned_columns] & np.isin(banned_rows, rows)
        banned = rows.searchsorted(banned_rows[here]), columns.searchsorted(
            banned_columns[here]
        )
        picks = best_entries(
            score_chunks(queries[rows], self._matrix[columns]), count, banned
        )
        return picks._replace(columns=columns[picks.columns])


def _cell_means(points: np.ndarray, halvings: int) -> Iterator[np.ndarray]:
    """Halve points along their main axis again and again, and yield the mean of each part."""
    mean = points.mean(axis=0)
    if not halvings or len(points) == 1:
        yield mean
        return
    centred = points - mean
    main_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    for half in np.array_split(points[np.argsort(centred @ main_axis)], 2):
        yield from _cell_means(half, halvings - 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-300)
