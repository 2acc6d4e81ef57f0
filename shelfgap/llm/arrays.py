"""NumPy and Arrow helpers for vectorised, memory-bounded processing within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfgap.session import register_pickle_by_value

# Text is processed in slices of this size so that the working arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + HASH_MULTIPLIER
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_bounds(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges into two arrays: each element's range index and its value."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - sizes_to_bounds(sizes)[:-1])[range_idx],
    )


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Many times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[flag_run_starts(sorted_values)]


def find_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted ``table``, or -1 if it is missing."""
    if not len(table):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[indices] == values, indices, -1)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment. ``bounds`` must span all rows of ``values``."""
    is_non_empty = np.diff(bounds) > 0
    sums = np.zeros((len(is_non_empty), *values.shape[1:]), np.int64)
    sums[is_non_empty] = np.add.reduceat(
        values, bounds[:-1][is_non_empty], dtype=np.int64
    )
    return sums


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices that each total under ``target_size`` without their last item."""
    starts = np.flatnonzero(
        flag_run_starts(sizes_to_bounds(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``values``, using ``bounds`` as offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, with nulls as empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_BYTES`` without splitting any text."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, SLICE_BYTES
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` of ``text``."""
    return (
        batch[chunk] for batch in batches for chunk in iter_text_slices(batch["text"])
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that passes ``func`` slices of texts as bytes, then any other columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *other_columns = columns
        return pa.concat_arrays(
            func(
                to_utf8_bytes(texts[chunk]),
                *(column[chunk] for column in other_columns)
            )
            for chunk in iter_text_slices(texts)
        )

    register_pickle_by_value()
    return F.arrow_udf(apply, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` to about ``target_bytes`` per batch, never splitting a key."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        key_starts = np.flatnonzero(flag_run_starts(rows[key].to_numpy()))
        for chunk in chunk_by_size(
            np.diff(key_starts), max(1, target_bytes * len(rows) // rows.nbytes)
        ):
            yield rows[key_starts[chunk.start] : key_starts[chunk.stop]]
        pending = [rows[key_starts[-1] :]]
    yield from pending


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
