"""Helpers for applying vectorised functions to a DataFrame in Arrow slices of about 1 MB."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Keep slices small: intermediate arrays are tens of times larger than the input slice.
SLICE_BYTES = 1024**2
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def map_slices(
    df: DataFrame,
    size_col: str,
    make_transform: Callable[[], BatchFunction],
    schema: StructType | str,
) -> DataFrame:
    """Apply a transform to each slice of rows. ``make_transform`` builds it once per task."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = None
        for batch in slice_batches(batches, size_col):
            transform = transform or make_transform()
            yield transform(batch)

    return map_batches(df, transform_batches, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows, releasing unused worker memory after each task.

    Spark holds several off-heap copies of each batch, which by default has up to 10,000 documents.
    To limit memory use, set the session's batch byte limit to SLICE_BYTES if it is unset.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use the same allocator as NumPy so each library can reuse memory freed by the other.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(run_and_release, schema)


def rename_by_position(df: DataFrame, but: str) -> DataFrame:
    """Rename all columns except ``but`` by position, as Spark can't pass some names to Python."""
    return df.toDF(
        *(name if name == but else f"_{i}" for i, name in enumerate(df.columns))
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], size_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each slice holds about SLICE_BYTES of ``size_col``."""
    for batch in batches:
        sizes = pc.binary_length(batch[size_col]).fill_null(0).to_numpy()
        slice_ids = lengths_to_offsets(sizes)[:-1] // SLICE_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(slice_ids)), len(slice_ids)]
        ):
            yield batch.slice(start, end - start)


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace nulls with "" and malformed UTF-8 with U+FFFD; Spark strings may hold any bytes."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], texts.type
        )
    return texts.fill_null("")


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values within each group delimited by ``group_offsets``."""
    data, offsets = to_flat_bytes(values)
    return from_flat_bytes(data, offsets[group_offsets]).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def window_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions, true within windows of ``length`` at ``starts``."""
    mask = np.zeros(size, bool)
    for offset in range(length):
        mask[starts + offset] = True
    return mask


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))
