"""Partition rows by the value of each column in turn to compute metrics for all column pairs.

Each row is shuffled once per column instead of once per pair, carrying only that column and the ones after
it. Rows are grouped into blocks of bounded size, where Arrow counts value pairs exactly. Only partial
results that cannot be finalized within a block are shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfload.operators.frames import BYTES_PER_TASK, column, source_bytes

ROWS_PER_BLOCK = 100_000
# A value whose rows would fill more than this many blocks is hot and is salted across all blocks.
HOT_BLOCKS = 4
SAMPLED_ROWS_PER_BLOCK = 25
# A task flushes its buffered rows to blocks once the buffer reaches this size.
BYTES_PER_DEAL = 48 << 20

# Takes a block, the position of its partition column, and whether it contains all rows for its values.
BlockMeasureFn = Callable[
    [pa.Table, int, bool], Iterator[tuple[int, int | None, pa.Table]]
]


@dataclass(frozen=True)
class ValueBlocks:
    """Block partitioning plan for a table. ``names`` lists its columns in order; ``hot`` holds hashes of hot values.

    The plan affects only how work is distributed, never the resulting counts.
    """

    names: Sequence[str]
    n_blocks: int
    hot: Mapping[str, Sequence[int]]

    @classmethod
    def suiting(cls, rows: DataFrame) -> ValueBlocks:
        """Build a plan from a sample: detect hot values and put the largest columns first to minimize shuffle size."""
        n_rows = rows.count()
        n_blocks = 1 + max(
            n_rows // ROWS_PER_BLOCK, source_bytes(rows) // BYTES_PER_TASK
        )
        if n_rows < ROWS_PER_BLOCK:
            return cls(rows.columns, n_blocks, {})
        string_values = F.array(*[column(name).cast("string") for name in rows.columns])
        is_hot = F.col("count") > HOT_BLOCKS * SAMPLED_ROWS_PER_BLOCK
        column_stats = (
            rows.sample(SAMPLED_ROWS_PER_BLOCK / ROWS_PER_BLOCK, seed=0)
            .select(F.posexplode(string_values).alias("position", "value"))
            .groupBy("position", "value")
            .count()
            .groupBy("position")
            .agg(
                F.sum(F.octet_length("value")).alias("bulk"),
                F.collect_list(F.when(is_hot, F.xxhash64("value"))),
            )
            .collect()
        )
        column_bytes = {
            rows.columns[position]: size or 0 for position, size, _ in column_stats
        }
        hot_hashes = {
            rows.columns[position]: hashes for position, _, hashes in column_stats
        }
        return cls(
            sorted(rows.columns, key=lambda name: -column_bytes.get(name, 0)),
            n_blocks,
            hot_hashes,
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a block for the first column and for each later non-null column, returning (block, rows).

        Columns before the partition column are reduced to non-null flags. Rows are serialized as compressed
        Arrow batches because shuffling and sorting them individually costs more than counting them.
        """
        n_cols = len(self.names)
        aliases = [f"value_{position}" for position in range(n_cols)]
        string_df = rows.select(
            *[column(name).cast("string") for name in self.names]
        ).toDF(*aliases)
        # Salt with the partition ID to spread duplicate rows without depending on row order within a task.
        string_df = string_df.withColumn(
            "anywhere", F.xxhash64(F.spark_partition_id(), *aliases)
        )

        def compute_block_id(position: int) -> Column:
            value = F.col(aliases[position])
            is_salted = value.isNull() | F.xxhash64(value).isin(
                list(self.hot.get(self.names[position], []))
            )
            bucket = F.pmod(
                F.when(is_salted, F.col("anywhere")).otherwise(F.xxhash64(value)),
                F.lit(self.n_blocks),
            )
            return ((bucket * 2 + is_salted.cast("int")) * n_cols + position).alias(
                f"block_{position}"
            )

        def serialize(table: pa.Table) -> bytes:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table)
            return sink.getvalue().to_pybytes()

        def split_into_blocks(table: pa.Table, position: int) -> pa.RecordBatch:
            indices = np.argsort(table[n_cols + position].to_numpy(), kind="stable")
            if position:
                indices = indices[table[position].is_valid().to_numpy()[indices]]
            payload = [
                *map(pc.true_unless_null, table.columns[:position]),
                *table.columns[position:n_cols],
            ]
            sorted_table = pa.table(payload, aliases).take(indices)
            block_ids = table[n_cols + position].to_numpy()[indices]
            boundaries = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
            chunks = [
                serialize(sorted_table[start:end])
                for start, end in pairwise(boundaries)
            ]
            return pa.record_batch(
                {
                    "block": block_ids[boundaries[:-1]],
                    "rows": pa.array(chunks, pa.binary()),
                }
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                buffer, n_bytes = [batch], batch.nbytes
                while (
                    n_bytes < BYTES_PER_DEAL
                    and (next_batch := next(batches, None)) is not None
                ):
                    buffer.append(next_batch)
                    n_bytes += next_batch.nbytes
                table = pa.Table.from_batches(buffer).combine_chunks()
                yield from (
                    split_into_blocks(table, position) for position in range(n_cols)
                )

        return string_df.select(
            *aliases, *map(compute_block_id, range(n_cols))
        ).mapInArrow(process_partition, "block bigint, rows binary")

    def measured(self, rows: DataFrame, measure_fn: BlockMeasureFn) -> DataFrame:
        """Apply ``measure_fn`` to each block and return the results as (first, second, a, b, n_rows, n_distinct).

        ``measure_fn`` yields two column positions, which are mapped to column names, and a table with any of
        the other four output columns. The second position may be None.
        """
        ddl = "first string, second string, a string, b string, n_rows bigint, n_distinct bigint"
        names = list(self.names)
        schema = to_arrow_schema(StructType.fromDDL(ddl))

        def conform_to_schema(
            first: int, second: int | None, metrics: pa.Table
        ) -> pa.Table:
            pair = pa.array([names[first], None if second is None else names[second]])
            label_cols = [pa.repeat(name, len(metrics)) for name in pair]
            metric_cols = [
                (
                    metrics[name]
                    if name in metrics.column_names
                    else pa.nulls(len(metrics))
                )
                for name in schema.names[2:]
            ]
            return pa.table([*label_cols, *metric_cols], schema.names).cast(schema)

        def process_block(block: pa.Table) -> pa.Table:
            block_index, position = divmod(block["block"][0].as_py(), len(names))
            options = pa.ipc.IpcReadOptions(use_threads=False)
            chunks = [
                pa.ipc.open_stream(chunk.as_py(), options=options).read_all()
                for chunk in block["rows"]
            ]
            encoded_cols = [
                values.combine_chunks().dictionary_encode()
                for values in pa.concat_tables(chunks).columns
            ]
            results = measure_fn(
                pa.table(encoded_cols, chunks[0].column_names),
                position,
                block_index % 2 == 0,
            )
            return pa.concat_tables(
                [
                    schema.empty_table(),
                    *[conform_to_schema(*result) for result in results],
                ]
            ).combine_chunks()

        return self.deal(rows).groupBy("block").applyInArrow(process_block, ddl)
