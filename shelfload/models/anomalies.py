"""Rank loans that pass all declared constraints by anomaly score.

Each loan has a few features, such as its date format or its issue date relative to loans with
neighbouring ids. A feature's surprisal is the log ratio of the most common value's frequency to that
of the loan's value. The anomaly score is the sum of the loan's surprisals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.concurrency import map_concurrently
from shelfload.declarations import Table
from shelfload.functions.casts import try_date
from shelfload.functions.text import digit_form, folded
from shelfload.lending.tables import BOOKS, EMPLOYEES, LOANS, MEMBERS
from shelfload.models.arithmetic import deterministic_sum
from shelfload.operators.constraints import exceeds_max_length
from shelfload.operators.frames import (
    Tables,
    all_not_null,
    create_local_df,
    spread,
    union_all,
)
from shelfload.operators.joins import join_by_key, lookup, materialize_for_broadcast
from shelfload.operators.ordering import with_preceding_sum
from shelfload.sources.scratch import materialize

# Values at or above this frequency, relative to the most common value, add nothing to the score.
RARITY_THRESHOLD = 0.2

FEATURE_KEY = ("trait_no", "peers", "value")
NEIGHBOUR_DATE_FEATURE = "date_among_neighbouring_ids"


def _title_match_level() -> Column:
    loan_title = F.col("issued_book_name")
    catalogue_title = F.col("catalogue_title")
    return (
        F.when(
            catalogue_title.isNull() | (loan_title == catalogue_title), "as catalogued"
        )
        .when(folded(loan_title).isNull(), "missing")
        .when(folded(loan_title) == folded(catalogue_title), "other case or spacing")
        .otherwise("another title")
    )


def _get_valid_loans(staged: Tables) -> DataFrame:
    """Return (issued_id, issued_date, missing_keys, title, joined) for staged loans that pass key and length checks.

    Each column is dropped as soon as it has been validated, so the widest are shuffled only once.
    """
    loans = staged[LOANS.name]
    duplicate_ids = loans.groupBy("issued_id").count().where(F.col("count") > 1)
    valid_loans = spread(loans).where(
        F.col("issued_id").isNotNull() & ~exceeds_max_length(LOANS)
    )
    valid_loans = lookup(
        valid_loans,
        materialize_for_broadcast(duplicate_ids),
        "issued_id",
        "left_anti",
        like=loans,
    )

    def enforce_foreign_key(
        df: DataFrame, parent: Table, *parent_aggs: Column
    ) -> DataFrame:
        foreign_key = LOANS.key_to(parent)
        parent_rows = (
            staged[parent.name]
            .groupBy(*parent.primary_key)
            .agg(F.lit(True).alias("found"), *parent_aggs)
        )
        joined = lookup(df, parent_rows, foreign_key.on, like=loans)
        return joined.where(F.col("found") | ~all_not_null(foreign_key.columns)).drop(
            "found", *foreign_key.columns
        )

    missing_keys = F.concat_ws(
        ",",
        *[
            F.when(F.col(key.columns[0]).isNull(), key.columns[0])
            for key in LOANS.foreign_keys
        ],
    )
    valid_loans = enforce_foreign_key(
        valid_loans.withColumn("missing_keys", missing_keys), EMPLOYEES
    )
    valid_loans = enforce_foreign_key(
        valid_loans, BOOKS, F.min("book_title").alias("catalogue_title")
    )
    valid_loans = valid_loans.withColumn("title", _title_match_level()).drop(
        "issued_book_name", "catalogue_title"
    )
    return enforce_foreign_key(
        valid_loans, MEMBERS, F.min(try_date(F.col("reg_date"))).alias("joined")
    )


def _build_features() -> dict[str, tuple[Column, Column]]:
    """Map each feature name to its (peer group, value) expressions. The value is null where not applicable."""
    global_group = F.lit("")
    issue_date = F.col("day")
    id_prefix = F.left("issued_id", F.length("issued_id") - 2)
    return {
        "id_format": (global_group, digit_form(F.col("issued_id"))),
        "date_format": (
            global_group,
            F.concat_ws(
                "", digit_form(F.col("issued_date")), F.when(issue_date.isNull(), "?")
            ),
        ),
        "issue_year": (global_group, F.year(issue_date)),
        NEIGHBOUR_DATE_FEATURE: (id_prefix, F.trunc(issue_date, "quarter")),
        "issued_before_joining": (global_group, issue_date < F.col("joined")),
        "title": (global_group, F.col("title")),
        "missing_keys": (global_group, F.col("missing_keys")),
    }


def _hash_feature(feature_index: int, peer_group: Column, value: Column) -> Column:
    """Hash a feature's peer group and value to keep rows narrow. Both are only counted, so hashes are sufficient."""
    fields = F.lit(feature_index), F.xxhash64(peer_group), F.xxhash64(value)
    return F.when(
        value.isNotNull(),
        F.struct(*[field.alias(name) for field, name in zip(fields, FEATURE_KEY)]),
    )


def _score_rare_values(described: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Return (issued_id, trait_no, surprise) for each value of the given features that is rare in its peer group."""
    feature_values = described.select("issued_id", F.inline(F.array(*traits))).dropna()
    counts = materialize(feature_values.groupBy(*FEATURE_KEY).count())
    mode_counts = counts.groupBy("trait_no", "peers").agg(F.max("count").alias("usual"))
    rare_values = lookup(counts, mode_counts, ["trait_no", "peers"]).where(
        F.col("count") < F.col("usual") * RARITY_THRESHOLD
    )
    surprisals = materialize(
        rare_values.select(
            *FEATURE_KEY, F.log(F.col("usual") / F.col("count")).alias("surprise")
        )
    )
    return lookup(feature_values, surprisals, FEATURE_KEY, "inner").select(
        "issued_id", "trait_no", "surprise"
    )


def _with_rank(scored: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add ``rank_no`` from a histogram of the scores in ``anomalies``, which avoids sorting the loans."""
    zero_score = create_local_df(scored.sparkSession, [(0.0,)], "anomaly_score double")
    scores = anomalies.select("anomaly_score").union(zero_score)
    histogram = (
        scores.groupBy("anomaly_score")
        .count()
        .withColumn("order", -F.col("anomaly_score"))
    )
    cumulative_counts = with_preceding_sum(
        histogram, "n_higher", F.col("count"), order_by="order", band=F.floor("order")
    )
    ranks = materialize(
        cumulative_counts.select(
            "anomaly_score", (F.col("n_higher") + 1).alias("rank_no")
        )
    )
    return lookup(scored, ranks, "anomaly_score")


def score_loans(staged: Tables) -> DataFrame:
    """Return (issued_id, anomaly_score, rank_no, main_reason) for every valid loan.

    Rank 1 is the most anomalous, and ties share a rank. A loan with no rare values scores 0 and has a null reason.
    """
    loans = _get_valid_loans(staged).withColumn("day", try_date(F.col("issued_date")))
    features = _build_features()
    hashed_features = [
        _hash_feature(index, *feature)
        for index, feature in enumerate(features.values())
    ]
    loan_features = materialize(
        loans.select("issued_id", *hashed_features).toDF("issued_id", *features)
    )
    # Only the neighbour-date feature's rare values grow with the loan count. The others stay small enough to broadcast.
    feature_groups = [
        [NEIGHBOUR_DATE_FEATURE],
        [name for name in features if name != NEIGHBOUR_DATE_FEATURE],
    ]

    main_reason = F.lit(list(features))[
        F.max(F.struct("surprise", "trait_no"))["trait_no"]
    ]
    anomalies = materialize(
        union_all(
            map_concurrently(
                loans.sparkSession,
                partial(_score_rare_values, loan_features),
                feature_groups,
            )
        )
        .groupBy("issued_id")
        .agg(
            F.round(deterministic_sum(F.col("surprise")), 3).alias("anomaly_score"),
            main_reason.alias("main_reason"),
        )
    )
    scored = join_by_key(
        loan_features.select("issued_id"), anomalies, "issued_id", "left"
    ).fillna(0.0)
    return _with_rank(scored, anomalies).select(
        "issued_id", "anomaly_score", "rank_no", "main_reason"
    )
