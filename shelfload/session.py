"""Build a SparkSession tuned for these jobs. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keys compress so well that a partition at the default 1 MB minimum already holds 100,000 rows.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A load has more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single process)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when it is set by ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfload").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
