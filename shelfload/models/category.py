"""Predict a book's category from its title, author and publisher with naive Bayes.

The model is a table of counts. Subtracting a book's own counts gives exactly the model trained on
all other books, so a single training pass yields leave-one-out predictions for every labelled book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.functions.text import folded, label, words
from shelfload.lending.tables import BOOKS
from shelfload.models.arithmetic import deterministic_sum
from shelfload.operators.conform import get_unambiguous_rows
from shelfload.operators.frames import spread
from shelfload.operators.joins import lookup
from shelfload.sources.scratch import materialize

# Pseudo-count, in books, that smooths each feature's category distribution towards the class priors.
SMOOTHING = 5.0


def _extract_features() -> Column:
    """Build a feature array from a book's title words, author and publisher."""
    prefixed_features = [
        F.concat(F.lit(f"{name}: "), folded(F.col(name)))
        for name in ("author", "publisher")
    ]
    return F.array_compact(
        F.concat(
            words(F.coalesce("book_title", F.lit(""))), F.array(*prefixed_features)
        )
    )


def _count_features_by_category(
    features: DataFrame, category_counts: DataFrame
) -> DataFrame:
    """Count books per observed (feature, category) pair as ``n``, alongside the category total ``n_category``."""
    pair_counts = (
        features.dropna()
        .groupBy("clue", F.col("known_category").alias("category"))
        .agg(F.count("*").alias("n"))
    )
    return materialize(lookup(materialize(pair_counts), category_counts, "category"))


def _leave_one_out_majority_class(category_counts: DataFrame) -> Column:
    """Return the majority class among the other books, the fallback for a book with no informative features.

    Excluding one book can only promote the runner-up, so the top two categories are sufficient.
    """
    top_categories = category_counts.orderBy(
        F.desc("n_category"), F.desc("category")
    ).take(2)
    counts = [
        (n - F.col("known_category").eqNullSafe(category).cast("int"), category)
        for category, n in top_categories
    ]
    candidates = F.array(
        *[F.when(n > 0, F.struct(n, F.lit(category))) for n, category in counts]
    )
    return F.array_max(candidates.cast("array<struct<n: bigint, category: string>>"))[
        "category"
    ]


def predict_categories(books: DataFrame) -> DataFrame:
    """Return a leave-one-out prediction (isbn, known_category, predicted_category) for each unambiguous book."""
    known_category = F.col("known_category")
    featurized = get_unambiguous_rows(books, BOOKS).withColumns(
        {"known_category": label(F.col("category")), "clues": _extract_features()}
    )
    books = materialize(featurized.select("isbn", known_category, "clues"))
    features = spread(books).select(
        "isbn", known_category, F.explode_outer("clues").alias("clue")
    )
    labelled = books.where(known_category.isNotNull())
    category_counts = labelled.groupBy(known_category.alias("category")).agg(
        F.count("*").alias("n_category")
    )

    is_labelled = known_category.isNotNull().cast("int")
    in_category = known_category.eqNullSafe(F.col("category")).cast("int")
    prior = (F.col("n_category") - in_category) / F.greatest(
        labelled.count() - is_labelled, F.lit(1)
    )
    support = F.col("n") - in_category
    feature_weight = F.when(support > 0, F.log1p(support / (prior * SMOOTHING)))
    best_category = F.max(
        F.when(F.col("score").isNotNull(), F.struct("score", "category"))
    )["category"]
    return (
        lookup(features, _count_features_by_category(features, category_counts), "clue")
        .groupBy("isbn", known_category, "category")
        .agg((F.log(F.max(prior)) + deterministic_sum(feature_weight)).alias("score"))
        .groupBy("isbn", known_category)
        .agg(
            F.coalesce(
                best_category, _leave_one_out_majority_class(category_counts)
            ).alias("predicted_category")
        )
    )


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy on labelled books and the majority-class baseline."""
    is_correct = F.col("predicted_category") == F.col("known_category")
    return (
        predictions.dropna(subset=["known_category"])
        .groupBy("known_category")
        .agg(F.count("*").alias("n"), F.count_if(is_correct).alias("n_right"))
        .agg(
            F.zeroifnull(F.sum("n")).alias("n_labelled"),
            (F.sum("n_right") / F.sum("n")).alias("accuracy"),
            (F.max("n") / F.sum("n")).alias("commonest_share"),
        )
    )
