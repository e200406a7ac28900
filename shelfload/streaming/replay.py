"""Replay stored tables through a streaming job in several deliveries to test it on historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfload.concurrency import map_concurrently
from shelfload.operators.frames import (
    estimated_bytes,
    get_shuffle_partitions,
    source_bytes,
)
from shelfload.sources.filesystem import FileSystem, literal_path
from shelfload.sources.namespace import Namespace
from shelfload.sources.scratch import PLAIN_ENCODING, new_scratch_path
from shelfload.streaming.batches import StreamTarget

N_DELIVERIES = 3
# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 1 << 40
# Each batch loads and commits every partition's state, which is not worth the overhead below this input size.
MIN_BYTES_PER_PARTITION = 512 << 10
# Above this input size, a partition's keys no longer fit in the caches and lookups slow down.
MAX_BYTES_PER_PARTITION = 8 << 20


def _choose_state_partition_count(tables: Sequence[DataFrame]) -> int:
    """Return the shuffle partition count, adjusted if the input tables are too small or too large for it."""
    max_useful = 1 + sum(map(estimated_bytes, tables)) // MIN_BYTES_PER_PARTITION
    min_required = sum(map(source_bytes, tables)) // MAX_BYTES_PER_PARTITION
    return max(
        min_required, min(max_useful, get_shuffle_partitions(tables[0].sparkSession))
    )


def read_parquet_stream(template_df: DataFrame, directory: str) -> DataFrame:
    """Recursively stream Parquet files from a directory, using the schema of ``template_df``."""
    reader = template_df.sparkSession.readStream.schema(template_df.schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(literal_path(directory), recursiveFileLookup=True)


def replay(
    tables: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    n_deliveries: int = N_DELIVERIES,
) -> Namespace:
    """Randomly split the tables into deliveries and run ``start_query(*streams, target=...)`` after each one.

    The job restarts from its checkpoint for each delivery, and related rows may arrive in any
    order. Returns the job's output namespace, newly created on scratch storage.
    """
    spark = tables[0].sparkSession
    root = new_scratch_path(spark, "replay")
    fs = FileSystem(spark, root)
    n_partitions = _choose_state_partition_count(tables)

    def split_table(table_index: int) -> None:
        split_df = tables[table_index].withColumn(
            "_delivery", F.floor(F.rand(seed=table_index) * n_deliveries)
        )
        split_df.write.options(**PLAIN_ENCODING).parquet(
            f"{root}/held/{table_index}", partitionBy="_delivery"
        )

    def stream_delivery(table_index: int, delivery_index: int) -> DataFrame:
        source_dir = f"{root}/held/{table_index}/_delivery={delivery_index}"
        landing_dir = f"{root}/landing/{table_index}"
        if fs.exists(source_dir):
            fs.move(source_dir, f"{landing_dir}/{delivery_index}")
        else:
            tables[table_index].limit(0).write.parquet(
                f"{landing_dir}/{delivery_index}"
            )
        return read_parquet_stream(tables[table_index], landing_dir)

    map_concurrently(spark, split_table, range(len(tables)))
    for delivery_index in range(n_deliveries):
        streams = [
            stream_delivery(table_index, delivery_index)
            for table_index in range(len(tables))
        ]
        target = StreamTarget(
            Namespace(spark, f"{root}/output"), state_partitions=n_partitions
        )
        start_query(*streams, target=target).awaitTermination()
    return Namespace(spark, f"{root}/output")
