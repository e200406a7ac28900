"""Run Python functions in Spark tasks on Arrow batches of a few megabytes."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfload.llm.corpus import to_utf8_bytes
from shelfload.sources.filesystem import FileSystem
from shelfload.sources.scratch import new_scratch_path

SLICE_BYTES = 2 << 20
# For operations that benefit from larger batches, such as map-side aggregation.
WIDE_SLICE_BYTES = 8 << 20

LIBRARY_ARCHIVE = "shelfload-for-tasks.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    with _SHIP_LIBRARY_LOCK:
        if any(path.endswith(LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("shelfload"), "shelfload"
            ):
                archive.writestr(name, source)
        path = f"{new_scratch_path(spark, 'library')}/{LIBRARY_ARCHIVE}"
        fs = FileSystem(spark, path)
        fs.create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.absolute(path))


def _iter_bounded_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield slices of a text or list array, each with a total length of at most ``max_size`` plus one value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // max_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def _release_memory() -> None:
    """Release unused Arrow memory. Python workers outlive their tasks and would otherwise retain it while idle."""
    pa.default_memory_pool().release_unused()


def with_batch_udf_columns(
    df: DataFrame,
    func: Callable[..., Iterable],
    output_ddl: str,
    *input_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` using an Arrow UDF. Only ``input_cols`` are sent to Python.

    ``func`` takes one Arrow array per input column and returns one sequence of values per output column.
    The first input must be a text or list column; its value lengths determine the number of rows per call.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _iter_bounded_slices(arrays[0], slice_bytes):
                columns = zip(
                    func(*[array[row_slice] for array in arrays]), fields, strict=True
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(values, field.type) for values, field in columns],
                    fields=fields,
                )
        _release_memory()

    udf = F.arrow_udf(evaluate, schema)
    # Wrap the UDF in a generator expression so a downstream filter does not evaluate it a second time.
    return df.select("*", F.inline(F.array(udf(*input_cols))))


def with_row_udf_columns(
    df: DataFrame, func: Callable[..., tuple], output_ddl: str, *input_cols: Column
) -> DataFrame:
    """Like ``with_batch_udf_columns``, but ``func`` takes one row's values and returns a tuple of outputs."""

    def apply_to_batch(*arrays: pa.Array) -> Iterable:
        return zip(*map(func, *[array.to_pylist() for array in arrays]))

    return with_batch_udf_columns(df, apply_to_batch, output_ddl, *input_cols)


def flat_map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable], output_ddl: str
) -> DataFrame:
    """Map each batch of a few megabytes of ``text`` to new rows. ``func`` returns the output columns."""
    ship_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_bounded_slices(batch["text"], WIDE_SLICE_BYTES):
                columns = zip(func(batch[row_slice]), schema, strict=True)
                yield pa.record_batch(
                    [pa.array(values, field.type) for values, field in columns],
                    schema=schema,
                )
        _release_memory()

    return df.withColumn("text", to_utf8_bytes("text")).mapInArrow(evaluate, output_ddl)


def iter_batch_rows(batch: pa.RecordBatch, *column_names: str) -> Iterator[tuple]:
    return zip(*[batch[name].to_pylist() for name in column_names])
