"""Helpers for running vectorized code over a task's Arrow batches in bounded-size chunks."""

import gc
import os
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 4096

Batches = Iterator[pa.RecordBatch]

# Spark's default 64 MB batch is held in several off-heap copies, in both the JVM and Python.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_SIZE = "2m"

_MAX_CACHED_KEY_LENGTH = 64

_held: dict[tuple, object] = {}


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices covering about ``size`` bytes of text each. A longer text gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = size + (ends[start - 1] if start else 0)
        stop = int(
            np.clip(
                np.searchsorted(ends, limit, "right"), start + 1, start + CHUNK_ROWS
            )
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str, size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func(texts, *others)``, which returns one value per text."""
    _prepare_session()

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(columns[0], size)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply, result_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Iterable]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield the columns of one output batch at a time."""
    _prepare_session()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        _release_free_memory()

    return df.mapInArrow(apply, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, for stateful processing."""

    def apply(batches: Batches) -> Iterator[Iterable]:
        return rows_to_columns(func(_batches_to_rows(batches)))

    return map_batches(df, apply, schema)


def rebatch_by_text_size(batches: Batches, size: int = CHUNK_BYTES) -> Batches:
    """Split batches so that each ``text`` column holds about ``size`` bytes."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], size):
            yield batch[chunk]


def rows_to_columns(
    rows: Iterator[tuple], batch_size: int = 1024
) -> Iterator[Iterable]:
    """Group rows into batches and transpose each batch into columns."""
    while batch := list(islice(rows, batch_size)):
        yield zip(*batch)


def to_python_list(array: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def held_by_worker(build: Callable, *arguments: Hashable):
    """Return ``build(*arguments)``, cached with its state for later tasks on this Python worker.

    Each worker caches one object at a time, so memory does not accumulate across pipeline stages.
    """
    key = (build, *arguments)
    if key not in _held:
        _held.clear()
        gc.collect()
        _held[key] = build(*arguments)
        _release_free_memory()
    return _held[key]


class BoundedCache(dict):
    """A bounded cache where ``cache[key]`` computes the value on a miss.

    When full, it evicts the newer half. Frequent keys appear early, so they tend to stay cached.
    Keys whose ``size`` exceeds 64 are not cached, which bounds memory as well as the entry count.
    """

    def __init__(
        self, compute: Callable, capacity: int, size: Callable | None = None
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._size = size

    def __missing__(self, key: Hashable):
        if self._size and self._size(key) > _MAX_CACHED_KEY_LENGTH:
            return self._compute(key)
        if len(self) >= self._capacity:
            for _ in range((len(self) + 1) // 2):
                self.popitem()
        value = self[key] = self._compute(key)
        return value


def _release_free_memory() -> None:
    """Release unused memory so the separate Arrow and NumPy allocators don't stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _batches_to_rows(batches: Batches, batch_size: int = 256) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            columns = batch[start : start + batch_size].columns
            yield from zip(
                *(c.to_pylist() if c.null_count else to_python_list(c) for c in columns)
            )


def _prepare_session() -> None:
    """Limit the Arrow batch size if unset, and let workers import from a source checkout."""
    spark = SparkSession.active()
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_SIZE)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
