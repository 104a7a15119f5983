"""Helpers for running NumPy code inside Spark tasks on size-bounded batches."""

from __future__ import annotations

import gc
import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payvigil.llm.arrays import HASH_MULTIPLIER, iter_weighted_slices, find_run_starts
from payvigil.llm.frames import unique_column_name
from payvigil.session import conf_set
from payvigil.workspace import materialize, create_scratch_folder

Columns = Sequence[ArrayLike]

# Sized so that the word arrays of one text batch fit in the CPU cache.
_PORTION_BYTES, _ROW_BYTES = 1 << 18, 64
_LEAST_TURN_ROWS = 1 << 18
_BATCH_BYTES, _LANE_BYTES = 1 << 22, 1 << 24
_ARCHIVE = "payvigil-modules.zip"
_SHIPPING = threading.Lock()


def annotate(
    documents: DataFrame, func: Callable[..., Columns], schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns that ``func`` computes from the texts, replacing any with the same names.

    ``func`` receives a list of UTF-8 texts (nulls become empty) and Arrow arrays of ``extra_cols``.
    """
    ship_package(documents.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    result_col = unique_column_name(documents, "found")

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                func(texts, *(column[rows] for column in columns[1:])), arrow_schema
            )
            for rows, texts in iter_text_batches(columns[0])
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic, or a filter on the result would evaluate it twice per text.
    udf = arrow_udf(annotate_batch, spark_schema).asNondeterministic()
    annotated = documents.withColumn(
        result_col, udf(col("text").cast("binary"), *extra_cols)
    )
    return annotated.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def iter_text_batches(
    texts: pa.Array, max_bytes: int = _PORTION_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Split a binary column into batches of whole texts, treating nulls as empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    for rows in iter_weighted_slices(sizes, max_bytes):
        yield rows, [text or b"" for text in texts[rows].to_pylist()]


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Map each partition's Arrow batches to the columns that ``func`` yields."""
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return rows.mapInArrow(apply, spark_schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str | StructType,
    order: Sequence[str] = ("node",),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, each sorted by ``order``, and their offsets.

    Unlike ``applyInArrow``, one call covers thousands of small groups. Group size must be bounded.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            key_changed = reduce(
                pc.or_, (pc.not_equal(batch[k][1:], batch[k][:-1]) for k in keys)
            )
            starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
            pending = [batch.slice(starts[-1])]
            if starts[-1]:
                yield from func(batch.slice(0, starts[-1]), starts)
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    grouped = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_partitions(grouped, apply_to_groups, schema)


def map_groups_in_passes(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str | StructType,
    rows_per_pass: int,
) -> DataFrame:
    """Run and materialize :func:`map_groups`, shuffling about ``rows_per_pass`` rows at a time.

    Each pass's shuffle files are deleted before the next begins, so replicating rows across many
    groups costs time but no extra disk space.
    """
    num_passes = max(math.ceil(rows.count() / max(rows_per_pass, _LEAST_TURN_ROWS)), 1)
    shards = (
        rows.where(pmod(xxhash64(*keys), num_passes) == i) for i in range(num_passes)
    )
    results = [materialize(map_groups(shard, keys, func, schema)) for shard in shards]
    return reduce(DataFrame.union, results)


def map_keyed_records(
    rows: DataFrame,
    extract_records: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    dtype: np.dtype,
    num_records: int,
    func: Callable[[np.ndarray], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Hash-partition small records by key and apply ``func`` to each partition's record array.

    ``extract_records`` converts a batch to 64-bit keys and their records. ``num_records`` is the
    estimated total, which sets the partition count and so bounds task memory. A batch's records for
    one partition are shuffled as a single row, since per-row overhead far exceeds the record size.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_records * dtype.itemsize / _LANE_BYTES), parallelism
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, records in map(extract_records, batches):
            partition_ids = (keys.view(np.uint64) * HASH_MULTIPLIER >> 32) * np.uint64(
                num_partitions
            ) >> 32
            partition_ids = partition_ids.astype(np.min_scalar_type(num_partitions))
            order = np.argsort(partition_ids, kind="stable")
            partition_ids = partition_ids.take(order)
            records = records.view(f"V{dtype.itemsize}").take(order)
            starts = find_run_starts(partition_ids)
            offsets = (np.append(starts, len(partition_ids)) * dtype.itemsize).astype(
                np.int32
            )
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(records.view(np.uint8)),
            ]
            packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
            yield partition_ids[starts].astype(np.int32), packed

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if chunks := [as_byte_matrix(batch["records"], 1) for batch in batches]:
            combined = chunks[0] if len(chunks) == 1 else np.concatenate(chunks)
            yield from func(combined.ravel().view(dtype))

    packed = map_partitions(rows, pack, "lane int, records binary")
    return map_partitions(
        packed.repartitionById(num_partitions, "lane"), unpack, schema
    )


def as_byte_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Return a zero-copy view of a binary column with ``width`` bytes per row."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data, np.uint8)[start:end].reshape(-1, width)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes for jobs that run inside this context.

    A Python worker makes several copies of each batch and retains that memory after the task ends.
    """
    return conf_set(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors where it is not installed."""
    with _SHIPPING:
        if not any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            path = create_scratch_folder(spark) / _ARCHIVE
            path.create_bytes(_zip_modules())
            spark.sparkContext.addPyFile(str(path))


def _zip_modules() -> bytes:
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


@cache
def _freeze_worker_gc() -> None:
    """Exclude imported libraries from the garbage collection that runs after every task."""
    gc.freeze()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=arrow_schema)
