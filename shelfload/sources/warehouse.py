"""Output locations for each stage of the pipeline from CSV files to typed tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfload.sources.namespace import Namespace


class Warehouse:
    """The pipeline's five namespaces under one root folder.

    ``clean`` holds the cleaned CSV files and their key reports, ``raw`` the all-string tables, ``errors``
    each file's malformed records, ``reports`` the staging metrics and ``final`` the typed tables.
    With ``in_catalog``, ``raw`` and ``final`` are also registered as schemas in the Spark catalog.
    """

    def __init__(
        self, spark: SparkSession, path: str, in_catalog: bool = False
    ) -> None:
        self.spark = spark
        self.clean = Namespace(spark, f"{path}/clean")
        self.raw = Namespace(spark, f"{path}/raw", "raw" if in_catalog else None)
        self.errors = Namespace(spark, f"{path}/errors")
        self.reports = Namespace(spark, f"{path}/reports")
        self.final = Namespace(spark, f"{path}/final", "final" if in_catalog else None)
