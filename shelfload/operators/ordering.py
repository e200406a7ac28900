"""Order-dependent operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfload.operators.joins import join_by_key, lookup, materialize_for_broadcast
from shelfload.sources.scratch import materialize


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return the first ``n`` rows. The result is nondeterministic without ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in the column ``rank``.

    For ``k`` up to 1,000, Spark applies the limit in each input task before the shuffle, so even a very
    large group shuffles only ``k`` rows per task.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    return ranked.where(F.col(rank) <= k)


def nth_smallest(df: DataFrame, group: str, value_col: str, n: int) -> DataFrame:
    """Return each group's ``n``-th smallest distinct value as (group, nth), omitting groups with fewer values.

    Values are hashed into 4n buckets. The n-th smallest bucket minimum is an upper bound: at least n values
    are at or below it, and on average only 15 percent more, so only those candidates need sorting.
    """

    def select_nth(candidates: DataFrame) -> DataFrame:
        ranked = top_per_group(candidates, [group], [value_col], n)
        return ranked.where(F.col("rank_no") == n).select(
            group, F.col(value_col).alias("nth")
        )

    values = df.select(group, value_col)
    bucket = F.pmod(F.xxhash64(value_col), F.lit(4 * n))
    upper_bounds = select_nth(
        values.groupBy(group, bucket).agg(F.min(value_col).alias(value_col))
    )
    is_candidate = F.col("nth").isNull() | (F.col(value_col) <= F.col("nth"))
    return select_nth(
        lookup(values, materialize_for_broadcast(upper_bounds), group)
        .where(is_candidate)
        .select(group, value_col)
    )


def _with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    order_by: str,
    band: Column,
    group: Sequence[str],
) -> DataFrame:
    """Aggregate the preceding rows within each band, then combine that with the aggregate of all preceding bands."""
    banded = df.withColumn("_band", F.struct(*group, band.alias("no")))
    group_window = Window.partitionBy(*[f"_band.{key}" for key in group]).orderBy(
        "_band.no"
    )
    band_window = Window.partitionBy("_band").orderBy(order_by)
    preceding_frame = (Window.unboundedPreceding, -1)
    band_offsets = (
        banded.groupBy("_band")
        .agg(aggregate(value).alias("_total"))
        .select(
            "_band",
            aggregate(F.col("_total"))
            .over(group_window.rowsBetween(*preceding_frame))
            .alias("_carried"),
        )
    )
    within_band = aggregate(value).over(band_window.rowsBetween(*preceding_frame))
    joined = join_by_key(banded, band_offsets, "_band")
    return joined.withColumn(output_col, combine(F.col("_carried"), within_band)).drop(
        "_band", "_carried"
    )


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: str,
    band: Column,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of ``value`` over the group's preceding rows, or 0 for the first row.

    ``band`` splits a group into ranges and must be non-decreasing in ``order_by``, e.g. the year of a date.
    Each band is sorted by one task, and only one row per band is sorted across the group.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    return _with_preceding_aggregate(
        df, output_col, value, F.sum, null_safe_add, order_by, band, group
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: str,
    band: Column,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows. See ``with_preceding_sum`` for ``band``."""
    return _with_preceding_aggregate(
        df, output_col, value, F.max, F.greatest, order_by, band, group
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a global 1-based row number. Each task sorts one range, identified by the high bits of its monotonic IDs."""
    sorted_df = materialize(
        df.sort(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    numbered = with_preceding_sum(
        sorted_df, output_col, F.lit(1), "_place", band=F.shiftright("_place", 33)
    )
    return numbered.withColumn(output_col, F.col(output_col) + 1).drop("_place")
