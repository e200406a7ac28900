"""Predict a book's rental price from its category, publisher and author.

Each feature's effect is the median residual on an asinh (roughly logarithmic) scale, which is robust
to a few 100x price outliers. Books are hashed into folds, and each fold is predicted by a model
trained on the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.functions.text import folded
from shelfload.lending.tables import BOOKS
from shelfload.models.effects import GroupEffects
from shelfload.operators.conform import get_unambiguous_rows
from shelfload.sources.scratch import materialize

FEATURES = ("category", "publisher", "author")
N_FOLDS = 5
# Pseudo-count, in books, that shrinks each group's effect towards zero.
SHRINKAGE = 3


def _median_residual() -> Column:
    """Return the exact median of residuals rounded to 0.001. Rounding caps distinct values per group at 80,000."""
    return F.median(F.rint((F.asinh("known_price") - F.col("score")) * 1000)) / 1000


def _leave_one_out_mean(books: DataFrame) -> Column:
    """Return the mean asinh price of all other books, the fallback when one fold holds every priced book.

    Values are summed as integer millionths, so subtracting a book's own price is exact and cannot leak it.
    """
    scaled_price = F.rint(F.asinh("known_price") * 1e6).cast("bigint")
    total, n_priced = books.agg(
        F.zeroifnull(F.sum(scaled_price)), F.count(scaled_price)
    ).first()
    return (
        F.try_divide(
            total - F.zeroifnull(scaled_price),
            n_priced - scaled_price.isNotNull().cast("int"),
        )
        / 1e6
    )


def predict_prices(books: DataFrame) -> DataFrame:
    """Return (isbn, known_price, predicted_price) per unambiguous book, predicted out of fold and rounded to cents."""
    books = materialize(
        get_unambiguous_rows(books, BOOKS).select(
            "isbn",
            F.col("rental_price").alias("known_price"),
            F.pmod(F.hash("isbn"), F.lit(N_FOLDS)).alias("fold"),
            *[folded(F.col(name)).alias(name) for name in FEATURES],
        )
    )
    other_folds = F.array_remove(F.lit(list(range(N_FOLDS))), F.col("fold"))
    train_df = books.dropna(subset=["known_price"]).withColumn(
        "fold", F.explode(other_folds)
    )
    shrunk_effect = _median_residual() * F.count("*") / (F.count("*") + SHRINKAGE)
    steps = [
        (["fold"], _median_residual()),
        *[(["fold", name], shrunk_effect) for name in FEATURES],
    ]
    model = GroupEffects.fit(train_df, steps)

    score = F.col("score")
    trained_folds = [row.fold for row in model.tables[0].collect()]
    if len(trained_folds) < N_FOLDS:
        score = F.when(F.col("fold").isin(trained_folds), score).otherwise(
            _leave_one_out_mean(books)
        )
    return model.score(books).select(
        "isbn", "known_price", F.round(F.sinh(score), 2).alias("predicted_price")
    )


def price_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the median absolute error on priced books for the model and a median-price baseline."""
    priced = predictions.dropna(subset=["known_price"])
    known_price = F.col("known_price").cast("double")
    median_price = priced.agg(F.percentile_approx(known_price, 0.5)).first()[0]
    return priced.agg(
        F.count("*").alias("n_priced"),
        F.percentile_approx(F.abs(known_price - F.col("predicted_price")), 0.5).alias(
            "median_error"
        ),
        F.percentile_approx(F.abs(known_price - F.lit(median_price)), 0.5).alias(
            "baseline_error"
        ),
    )
