"""Working on Arrow batches inside a task with numpy, in pieces of a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthstat.session import distribute_package

CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 2048

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``work`` on each partition's batches. It yields columns in the order of ``schema``, in any array form."""
    distribute_package(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Batches) -> Batches:
        for columns in work(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return rows.mapInArrow(run, struct)


def split_batches(batches: Batches, *columns: str) -> Batches:
    """The same rows in batches of about ``PIECE_BYTES`` of these columns. A longer value is never cut."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )
        ends = np.cumsum(np.maximum(sizes, CHUNK_BYTES // CHUNK_ROWS))
        for start, stop in pairwise(run_boundaries(ends // CHUNK_BYTES)):
            yield batch.slice(start, stop - start)


def coalesce_batches(batches: Batches, rows: int) -> Iterator[pa.Table]:
    """The same rows in tables that are closed once they have so many rows."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= rows:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup batches that are sorted by integer ``keys`` so that no group is cut, each with its group bounds."""
    unfinished = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if unfinished is not None:
            batch = (
                pa.Table.from_batches([unfinished, batch])
                .combine_chunks()
                .to_batches()[0]
            )
        bounds = run_boundaries(*(batch[key].to_numpy() for key in keys))
        unfinished = batch.slice(bounds[-2])
        if len(bounds) > 2:
            yield batch.slice(0, bounds[-2]), bounds[:-1]
    if unfinished is not None:
        yield unfinished, np.array([0, unfinished.num_rows])


def run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """The start of each run of equal keys, and the end of the last."""
    starts = np.ones(len(keys[0]) + 1, bool)
    starts[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(starts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unpack(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binary values as one flat array of ``dtype``, not copied, and each value's offset in it."""
    large = values.cast(pa.large_binary())
    _, offset_buffer, data = large.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large.offset : large.offset + len(large) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``unpack``: one binary value for each stretch of a flat array."""
    byte_offsets = pa.array(np.asarray(offsets) * flat.itemsize, pa.int32()).buffers()[
        1
    ]
    data = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    return pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(values: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    return unpack(values, dtype)[0].reshape(len(values), -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit words in which each bit depends on all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Pseudo-random 64-bit words that are the same under every version of numpy."""
    return splitmix64(
        splitmix64(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed % 2**64)
    )
