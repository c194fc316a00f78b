"""NumPy views of Arrow batches, for jobs that process a corpus at the byte level."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4000000"

# An odd multiplier for polynomial hashes modulo 2^64, and the two multipliers of the SplitMix64 finalizer.
_BASE = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default batch holds up to 64 MB of text, and both the JVM and the worker retain several times that
    in off-heap memory long after the task ends. The batch size does not affect results.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds about ``size`` bytes of a string or binary column."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in find_run_slices(np.cumsum(lengths, dtype=np.int64) // size):
            yield batch[row_slice]


def to_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and the n + 1 row offsets of a string or binary column, treating nulls as empty."""
    filled = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose row i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    offset_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [
        None,
        offset_buffer,
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges that begin at ``starts[i]`` and contain ``lengths[i]`` values, ``step`` apart."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_run_slices(*columns: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows that are equal in all columns."""
    starts = np.flatnonzero(run_start_mask(*columns)).tolist()
    return [
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(columns[0])])
    ]


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values by repeatedly doubling the window width."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * np.uint64(_BASE)
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    # Mix in the width, since overlapping halves would otherwise make a, b, c collide with a, b, b, c.
    hashes += np.uint64(width)
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(_MIX_FIRST)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(_MIX_SECOND)
    return hashes ^ (hashes >> np.uint64(31))
