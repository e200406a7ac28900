"""Additive models with one effect per group, such as per category, per publisher and per author.

Groupings are fitted sequentially, each on the residuals of the previous ones.
Effects are stored as DataFrames, so a grouping can scale to billions of groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.operators.joins import lookup
from shelfload.sources.scratch import materialize


@dataclass(frozen=True)
class GroupEffects:
    """An additive model stored as one table per grouping, each with its key columns and ``effect``."""

    tables: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls, train_df: DataFrame, steps: Sequence[tuple[Sequence[str], Column]]
    ) -> GroupEffects:
        """Fit each (group columns, effect expression) step in order.

        The expression aggregates a group's training rows and can use their ``score`` from the previous steps.
        """
        model = cls()
        for group_columns, effect_expr in steps:
            table = (
                model.score(train_df)
                .groupBy(*group_columns)
                .agg(effect_expr.alias("effect"))
            )
            model = cls((*model.tables, materialize(table)))
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the sum of each row's group effects. Null or unseen groups contribute zero."""
        scored = df.withColumn("score", F.lit(0.0))
        for table in self.tables:
            joined = lookup(scored, table, table.drop("effect").columns, like=df)
            scored = joined.withColumn(
                "score", F.col("score") + F.zeroifnull("effect")
            ).drop("effect")
        return scored
