"""Exactly-once writes from a stream to the tables of a namespace."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfload.operators.frames import column
from shelfload.sources.namespace import Namespace, TableVersion

# Duplicates can arrive arbitrarily late, so state is never evicted and must live on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Share one cache per executor so that memory usage does not grow with the partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # A batch is cached only while it is written, and dictionary-encoding its ids would cost time and save no space.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

_STARTING = Lock()

# Writes a micro-batch's changes and returns the new table versions without publishing them.
BatchWriter = Callable[[DataFrame], Sequence[TableVersion]]


def running_group_counts(
    stream: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute each group's running ``n_rows``, whether it ``is_new`` in this batch, and any extra ``agg_exprs``.

    The expressions may reference ``_seen``, a timestamp that increases with each batch.
    Unlike ``dropDuplicates`` and stream joins, this partially aggregates hot keys before the shuffle.
    A batch accesses only the state of its own groups, regardless of how long the stream has run.
    """
    # In a stream this is the batch timestamp. Spark checkpoints it, so a replayed batch gets the same value.
    grouped = stream.withColumn("_seen", F.current_timestamp()).groupBy(
        *map(column, group_cols)
    )
    return grouped.agg(
        F.count("*").alias("n_rows"),
        (F.min("_seen") == F.max("_seen")).alias("is_new"),
        *agg_exprs,
    )


@contextmanager
def _apply_state_settings(
    spark: SparkSession, n_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply the shuffle partition count and any unset ``STATE_SETTINGS`` for a starting query to copy."""
    with _STARTING:
        overrides = {
            name: value
            for name, value in STATE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        if n_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(n_partitions)
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit. Spark recomputes lost partitions."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class StreamTarget:
    """The output namespace and trigger interval of one stream. The first batch creates its tables.

    Without an ``interval`` such as "1 minute", the query processes the available data and then stops.
    The checkpoint is stored inside the namespace to keep it together with the tables.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first batch.
    """

    namespace: Namespace
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, stream: DataFrame, write_batch: BatchWriter, stateful: bool = False
    ) -> StreamingQuery:
        """Start or resume a query that publishes the result of ``write_batch`` exactly once per batch.

        The batch id is published with the tables, so a batch replayed after a restart is not written twice.
        If ``stateful`` is set, a replayed batch is still evaluated, because that is what commits its state.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if stateful else nullcontext():
                if not self._is_published(batch_id):
                    self.namespace.publish(
                        *[
                            replace(version, batch_id=batch_id)
                            for version in write_batch(batch_df)
                        ]
                    )

        writer = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.namespace.path}/_progress")
            .trigger(
                **(
                    {"processingTime": self.interval}
                    if self.interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(process_batch)
        )
        with _apply_state_settings(stream.sparkSession, self.state_partitions):
            return writer.start()

    def _is_published(self, batch_id: int) -> bool:
        published = [
            version.batch_id
            for version in self.namespace.versions().values()
            if version.batch_id is not None
        ]
        if any(published_id > batch_id for published_id in published):
            raise RuntimeError(
                f"the saved progress in {self.namespace.path} is behind its tables"
            )
        return batch_id in published
