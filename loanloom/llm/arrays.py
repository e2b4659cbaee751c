"""Task-side helpers for working with Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds about ``target_size`` text bytes or list elements, to bound memory."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        starts = np.flatnonzero(
            np.diff(np.cumsum(sizes.to_numpy()) // target_size, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:end]


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + (starts + lengths - lengths.cumsum()).repeat(
        lengths
    )


def to_struct_lists(parent_indices: np.ndarray, n_lists: int, **fields) -> pa.ListArray:
    """Build ``n_lists`` lists of structs from ``fields``. The sorted ``parent_indices`` map each struct to its list."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32),
        structs,
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
