"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(-1, width)


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_binary_array(array: np.ndarray, row_offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap the rows between consecutive offsets as binary values, without copying the data."""
    byte_offsets = (row_offsets * array[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(array.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that no batch is empty and no key spans batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_key_start := keys.searchsorted(keys[-1]):
            pending.append(batch[:last_key_start])
        if pending and pending[0][key][0].as_py() != keys[-1]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)
