"""Row count reconciliation to verify that a step neither dropped nor added rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfload.operators.frames import Tables, prepend_literal_columns, union_all


class ReconciliationError(RuntimeError):
    """Raised when a step that must preserve row counts changes them."""


def row_counts(tables: Tables) -> DataFrame:
    """Return each table's row count as (table_name, n_rows)."""
    return union_all(
        prepend_literal_columns(df.agg(F.count("*").alias("n_rows")), table_name=name)
        for name, df in tables.items()
    )


def reconcile(before: Tables, after: Tables) -> DataFrame:
    """Compare row counts as (table_name, n_before, n_after, ok). A table missing from either side fails the check."""
    before_counts = row_counts(before).withColumnRenamed("n_rows", "n_before")
    after_counts = row_counts(after).withColumnRenamed("n_rows", "n_after")
    return before_counts.join(after_counts, "table_name", "full").withColumn(
        "ok", F.col("n_before").eqNullSafe(F.col("n_after"))
    )


def require_equal_counts(
    before: Mapping[str, int], after: Mapping[str, int], step: str
) -> None:
    """Raise ``ReconciliationError`` unless every table has the same row count before and after ``step``."""
    counts = {
        name: (before.get(name), after.get(name)) for name in sorted({*before, *after})
    }
    if mismatches := [
        f"{name} from {old} to {new}"
        for name, (old, new) in counts.items()
        if old != new
    ]:
        raise ReconciliationError(
            f"{step} changed the row count of {', '.join(mismatches)}"
        )
