"""Predict at checkout whether a loan will be returned within the loan period.

Uses a logistic model with category, member and book effects, each fitted with one penalised Newton
step. To avoid label leakage, it is trained only on loans whose outcomes were known before the first
scored loan was issued.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.functions.text import label
from shelfload.lending.circulation import LOAN_PERIOD_DAYS, with_return_dates
from shelfload.lending.tables import BOOKS, LOANS, RETURNS
from shelfload.models.arithmetic import logistic, deterministic_sum
from shelfload.models.effects import GroupEffects
from shelfload.operators.conform import get_unambiguous_rows
from shelfload.operators.frames import Tables
from shelfload.operators.joins import lookup
from shelfload.operators.ordering import with_preceding_sum
from shelfload.sources.scratch import materialize

# Ridge penalty for each grouping's effects, in fitting order. Member effects vary the most.
L2_PENALTIES = {
    "everyone": 1.0,
    "category": 5.0,
    "issued_member_id": 1.0,
    "issued_book_isbn": 30.0,
}


def _label_cutoff_date(as_of_date: date) -> date:
    """Return the latest issue date whose loan period ends before ``as_of_date``."""
    return as_of_date - timedelta(days=LOAN_PERIOD_DAYS + 1)


def _labelled_loans(staged: Tables, report_date: date) -> DataFrame:
    """Return unambiguous, dated loans with their features and ``is_late``, which is null until the loan period ends."""
    feature_columns = [
        "issued_id",
        "issued_date",
        "issued_member_id",
        "issued_book_isbn",
    ]
    is_on_time = F.datediff("return_date", "issued_date").between(0, LOAN_PERIOD_DAYS)
    is_label_known = F.col("issued_date") <= F.lit(_label_cutoff_date(report_date))
    loans = (
        with_return_dates(
            get_unambiguous_rows(staged[LOANS.name], LOANS).dropna(
                subset=["issued_date"]
            ),
            staged[RETURNS.name],
        )
        .groupBy(*feature_columns)
        .agg(F.when(is_label_known, F.count_if(is_on_time) == 0).alias("is_late"))
    )
    books = get_unambiguous_rows(staged[BOOKS.name], BOOKS).select(
        "isbn", label(F.col("category")).alias("category")
    )
    return lookup(
        loans, books, {"issued_book_isbn": "isbn"}, like=staged[LOANS.name]
    ).withColumn("everyone", F.lit(0))


def _newton_step(penalty: float) -> Column:
    risk = logistic(F.col("score"))
    return deterministic_sum(F.col("is_late").cast("int") - risk) / (
        deterministic_sum(risk * (1 - risk)) + penalty
    )


def predict_late_returns(
    staged: Tables, score_from: date, report_date: date
) -> DataFrame:
    """Return (issued_id, is_late, late_risk) for each loan issued on or after ``score_from``."""
    loans = materialize(_labelled_loans(staged, report_date))
    training_date = score_from - timedelta(days=1)
    train_df = loans.where(
        F.col("issued_date") <= F.lit(_label_cutoff_date(training_date))
    )
    model = GroupEffects.fit(
        train_df,
        [([name], _newton_step(penalty)) for name, penalty in L2_PENALTIES.items()],
    )
    scored = model.score(loans.where(F.col("issued_date") >= F.lit(score_from)))
    return scored.select(
        "issued_id", "is_late", F.round(logistic(F.col("score")), 6).alias("late_risk")
    )


def ranking_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with ``auc``: the probability that a late loan outscores an on-time one, counting ties as half."""
    n_late = F.col("n_late")
    n_punctual = F.col("n_punctual")
    counts_by_risk = predictions.groupBy("late_risk").agg(
        F.count_if("is_late").alias("n_late"),
        F.count_if(~F.col("is_late")).alias("n_punctual"),
    )
    risk_bucket = F.floor(F.col("late_risk") * 100)
    ranked = with_preceding_sum(
        counts_by_risk, "n_below", n_punctual, order_by="late_risk", band=risk_bucket
    )
    u_statistic = F.sum(n_late * (F.col("n_below") + n_punctual / 2))
    return ranked.agg(
        F.sum(n_late).alias("n_late"),
        F.sum(n_punctual).alias("n_punctual"),
        F.try_divide(
            u_statistic, F.sum(n_late).cast("double") * F.sum(n_punctual)
        ).alias("auc"),
    )
