"""Compare table snapshots, and build SCD Type 2 history and as-of joins from a change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfload.declarations import Field, Table
from shelfload.functions.casts import try_convert
from shelfload.functions.text import shape
from shelfload.operators.cells import UnpivotedTables
from shelfload.operators.frames import column
from shelfload.operators.joins import join_by_key, lookup
from shelfload.operators.rows import resolve_keys


def snapshot_diff(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    """Return the keys that were added, removed or changed between two staged snapshots, or conflict in either.

    Values are compared after applying the same casts as the load, so a date that differs only in
    format does not count as a change.
    """
    key = list(table.primary_key)

    def prepare_snapshot(df: DataFrame, side: str) -> DataFrame:
        return resolve_keys(df, key).withColumnsRenamed(
            {"_row": side, "_conflict": f"{side}_conflict"}
        )

    def get_name_if_changed(field: Field) -> Column:
        old_value, new_value = (
            try_convert(F.col(side)[field.name], field.data_type)
            for side in ("old", "new")
        )
        return F.when(~old_value.eqNullSafe(new_value), field.name)

    changed_columns = F.concat_ws(
        ",",
        *[
            get_name_if_changed(field)
            for field in table.fields
            if field.name not in key
        ],
    )
    change_type = (
        F.when(F.col("old_conflict") | F.col("new_conflict"), "conflict")
        .when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(changed_columns != "", "changed")
    )
    return (
        prepare_snapshot(old_df, "old")
        .join(prepare_snapshot(new_df, "new"), key, "full")
        .withColumn("change_type", change_type)
        .where(F.col("change_type").isNotNull())
        .select(
            *key,
            "change_type",
            F.when(F.col("change_type") == "changed", changed_columns).alias(
                "changed_columns"
            ),
        )
    )


def column_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare each column's null rate, distinct count and value shape distribution between two snapshots.

    ``shape_distance`` is the total variation distance between the two shape distributions, from 0 to 1.
    """
    sides = ("old", "new")
    n_columns = len(old_df.columns)
    unpivoted = UnpivotedTables(
        {"old": old_df, "new": new_df.select(*map(column, old_df.columns))}
    )
    side_filters = {
        "old": F.col("column_id") < n_columns,
        "new": F.col("column_id") >= n_columns,
    }
    row_counts = {"old": old_df.count(), "new": new_df.count()}

    def compute_row_fraction(side: str) -> Column:
        return F.try_divide(f"{side}_rows", F.lit(row_counts[side]))

    is_null = F.col("shape").isNull()
    drift_df = (
        unpivoted.value_counts(with_nulls=True)
        .groupBy(
            (F.col("column_id") % n_columns).alias("position"),
            shape(F.col("cell_text")).alias("shape"),
        )
        .agg(
            *[
                F.sum(F.when(side_filters[side], F.col("n_rows")).otherwise(0)).alias(
                    f"{side}_rows"
                )
                for side in sides
            ],
            *[
                F.count(F.when(side_filters[side], F.col("cell_text"))).alias(
                    f"{side}_distinct"
                )
                for side in sides
            ],
        )
        .groupBy(F.col("position").alias("column_id"))
        .agg(
            *[
                F.sum(compute_row_fraction(side) * is_null.cast("int")).alias(
                    f"{side}_null_share"
                )
                for side in sides
            ],
            *[F.sum(f"{side}_distinct").alias(f"{side}_distinct") for side in sides],
            (
                F.sum(F.abs(compute_row_fraction("old") - compute_row_fraction("new")))
                / 2
            ).alias("shape_distance"),
        )
    )
    report_df = (
        unpivoted.columns()
        .where(side_filters["old"])
        .join(drift_df, "column_id", "left")
    )
    return report_df.drop("column_id", "table_name").fillna(
        0, [f"{side}_distinct" for side in sides]
    )


def _compute_hourly_runs(
    updates_df: DataFrame, key: str, value: str, time: str, sequence: str
) -> DataFrame:
    """Collapse consecutive equal values per key and ``hour`` into runs with start ``time``, ``run_no`` and ``run_end``."""
    hour_window = Window.partitionBy(key, "hour").orderBy(time)
    return (
        updates_df.where(F.col(key).isNotNull())
        .groupBy(key, time)
        .agg(F.max_by(value, sequence).alias(value))
        .withColumn("hour", F.unix_date(F.to_date(time)) * 24 + F.hour(time))
        .withColumn(
            "differs",
            ~F.struct(value).eqNullSafe(F.lag(F.struct(value)).over(hour_window)),
        )
        .where("differs")
        .withColumns(
            {
                "run_no": F.row_number().over(hour_window),
                "run_end": F.lead(time).over(hour_window),
            }
        )
    )


def _link_hourly_runs(runs_df: DataFrame, key: str, value: str, time: str) -> DataFrame:
    """Summarize each key and hour so that runs can be merged across hour boundaries.

    Returns whether the hour's first run continues the previous version, the version number offset,
    and the start of the first version in a later hour.
    """
    key_window = Window.partitionBy(key).orderBy("hour")
    later_hours_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_versions = F.col("n_runs") - F.col("continues").cast("int")
    first_version_start = F.when(F.col("continues"), F.col("second_run")).otherwise(
        F.col("first_run")
    )
    return (
        runs_df.groupBy(key, "hour")
        .agg(
            F.count("*").alias("n_runs"),
            F.min(time).alias("first_run"),
            F.min("run_end").alias("second_run"),
            F.struct(F.min_by(value, time).alias(value)).alias("first_value"),
            F.struct(F.max_by(value, time).alias(value)).alias("last_value"),
        )
        .withColumn(
            "continues",
            F.col("first_value").eqNullSafe(F.lag("last_value").over(key_window)),
        )
        .select(
            key,
            "hour",
            "continues",
            (F.sum(n_versions).over(key_window) - F.col("n_runs")).alias(
                "version_offset"
            ),
            F.min(first_version_start).over(later_hours_window).alias("next_start"),
        )
    )


def build_scd2_history(
    updates_df: DataFrame, key: str, value: str, time: str, sequence: str
) -> DataFrame:
    """Build the SCD Type 2 history of each key as (key, version_no, value, valid_from, valid_to).

    ``time`` is a timestamp without time zone. Ties on ``time`` are broken by the highest ``sequence``.
    To mitigate skew, updates are sorted within each key and hour, and only the hourly summaries are
    sorted across the whole key. This spreads a frequently updated key over many tasks.
    """
    runs_df = _compute_hourly_runs(updates_df, key, value, time, sequence)
    return (
        join_by_key(
            runs_df, _link_hourly_runs(runs_df, key, value, time), [key, "hour"]
        )
        .where((F.col("run_no") > 1) | ~F.col("continues"))
        .select(
            key,
            (F.col("version_offset") + F.col("run_no")).cast("int").alias("version_no"),
            value,
            F.col(time).alias("valid_from"),
            F.coalesce("run_end", "next_start").alias("valid_to"),
        )
    )


def join_as_of_day(
    df: DataFrame,
    updates_df: DataFrame,
    key: str,
    day: str,
    time: str,
    sequence: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest update for its key at or before the start of its ``day``.

    Ties on ``time`` are broken by the highest ``sequence``. Both sides are first reduced to one row per
    key and day, so even a hot key's window partition is bounded by the number of days.
    """
    payload_columns = [
        time,
        sequence,
        *[name for name in updates_df.columns if name not in (key, time, sequence)],
    ]
    update_date = F.to_date(time)
    is_midnight = F.col(time) == update_date.cast(updates_df.schema[time].dataType)
    effective_date = F.when(is_midnight, update_date).otherwise(
        F.date_add(update_date, 1)
    )
    events_df = updates_df.select(
        key, effective_date.alias(day), F.struct(*payload_columns).alias("update")
    ).unionByName(df.select(key, day), allowMissingColumns=True)
    cumulative_window = (
        Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_updates_df = (
        events_df.dropna(subset=[key, day])
        .groupBy(key, day)
        .agg(
            F.max("update").alias("update"),
            F.bool_or(F.col("update").isNull()).alias("asked"),
        )
        .withColumn(
            "update", F.last("update", ignorenulls=True).over(cumulative_window)
        )
        .where(F.col("asked") & F.col("update").isNotNull())
        .select(key, day, "update.*")
    )
    return lookup(df, effective_updates_df, [key, day], like=like)
