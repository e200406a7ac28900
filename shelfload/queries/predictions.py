"""Jobs that train models on the staged tables to impute values, match records and flag anomalies."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfload.lending.tables import BOOKS, EMPLOYEES, LOANS, MEMBERS, RETURNS
from shelfload.models import (
    anomalies,
    category,
    column_matching,
    late_returns,
    linkage,
    price,
)
from shelfload.queries.inputs import MEMBERS_NEXT, REPORT_DAY, output, read_staged
from shelfload.sources.csv_archive import read_archive
from shelfload.sources.parquet import read_table, read_tables

log = logging.getLogger(__name__)


def _publish_with_metrics(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    target: str | None,
) -> DataFrame:
    """Publish the ``predictions`` and ``quality`` tables, log the holdout metrics and return the predictions."""
    store = output(predictions.sparkSession, target)
    draft = store.draft("predictions", predictions)
    store.publish(draft, store.draft("quality", evaluate(store.scan(draft))))
    log.info("Held-out quality: %s", store.read("quality").first().asDict())
    return store.read("predictions")


def impute_book_category(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each book's category from other books to impute missing values and flag suspect labels."""
    predictions = category.predict_categories(read_table(spark, data_dir, BOOKS.name))
    return _publish_with_metrics(predictions, category.category_accuracy, target)


def impute_rental_price(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each book's rental price from other books to impute missing or unparseable prices."""
    predictions = price.predict_prices(read_table(spark, data_dir, BOOKS.name))
    return _publish_with_metrics(predictions, price.price_errors, target)


def late_return_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    report_day: date = REPORT_DAY,
) -> DataFrame:
    """Predict the risk that each loan in the report year is not returned within 30 days, training on earlier years."""
    staged = read_staged(spark, data_dir, LOANS, RETURNS, BOOKS)
    predictions = late_returns.predict_late_returns(
        staged, date(report_day.year, 1, 1), report_day
    )
    return _publish_with_metrics(predictions, late_returns.ranking_quality, target)


def match_unknown_columns(
    spark: SparkSession, data_dir: str, file_path: str = "inbox/desk_log.csv"
) -> DataFrame:
    """Map a file with unrecognised headers to the loans schema based on its value patterns."""
    source_file = read_archive(spark, data_dir).where(F.col("file_path") == file_path)
    return column_matching.match_columns(
        read_table(spark, data_dir, LOANS.name), source_file
    ).drop("file_path")


def member_linkage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match probabilities for similar member records within and across the two exports."""
    return linkage.link_members(
        read_tables(spark, data_dir, [MEMBERS.name, MEMBERS_NEXT])
    )


def loan_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loans that pass all declared constraints by anomaly score, with the main reason for each score."""
    return anomalies.score_loans(
        read_staged(spark, data_dir, LOANS, MEMBERS, BOOKS, EMPLOYEES)
    )
