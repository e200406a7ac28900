"""Validate primary key, foreign key and length constraints for any set of declared tables.

Values are compared as provided: as strings in staged tables, and by data type in loaded tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.declarations import ForeignKey, Table, relations
from shelfload.functions.text import loose_key, stored_length
from shelfload.operators.frames import (
    Tables,
    all_not_null,
    any_of,
    column,
    repartition_if_large,
    is_large,
    prepend_literal_columns,
    union_all,
)
from shelfload.operators.joins import (
    KeySample,
    collapse_hot_duplicates,
    fits_broadcast,
    flag_matched,
    keep_matched,
    find_missing_keys,
    lookup,
    materialize_for_broadcast,
)
from shelfload.operators.key_counts import count_foreign_keys, count_primary_keys
from shelfload.sources.scratch import materialize


def _count_violations(is_violation: Column) -> Column:
    return F.sum(F.when(is_violation, F.col("n_rows"))).alias("n_violations")


def _violates_primary_key() -> Column:
    return ~F.col("complete") | (F.col("n_rows") > 1)


def _violates_foreign_key() -> Column:
    return F.col("complete") & (F.col("n_parent_rows") == 0)


def exceeds_max_length(table: Table) -> Column:
    """Check whether any string in a row exceeds its declared maximum length."""
    is_too_long = any_of(
        stored_length(column(field.name)) > field.max_length
        for field in table.limited_fields
    )
    return F.coalesce(is_too_long, F.lit(False))


def needs_parent(key: ForeignKey) -> Column:
    """Check whether a row must match a parent. Null keys are exempt unless the orphan policy is ``drop``."""
    return F.lit(True) if key.on_orphan == "drop" else all_not_null(key.columns)


def parent_key_column_name(key: ForeignKey) -> str:
    """Return the name of the column where ``flag_orphans`` stores the resolved parent key of a loose foreign key."""
    return f"_spelling_of_{key.columns[0]}"


def _flag_parent_exists(
    df: DataFrame, parent_df: DataFrame, key: ForeignKey, like: DataFrame
) -> DataFrame:
    """Add a ``_found`` column indicating whether each row has a parent.

    A large parent is compared with only the child's keys, which avoids shuffling full rows if few keys are missing.
    """
    parent_keys_df = parent_df.select(
        *[column(parent_name).alias(name) for name, parent_name in key.on.items()]
    )
    if like is df or fits_broadcast(parent_keys_df):
        return flag_matched(df, parent_df, key.on, "_found", like=like)
    all_keys_df = prepend_literal_columns(
        like.select(*map(column, key.columns)), _found=False
    ).union(prepend_literal_columns(parent_keys_df, _found=True))
    key_matches_df = all_keys_df.groupBy(*map(column, key.columns)).agg(
        F.bool_or("_found").alias("_found")
    )
    missing_keys_df = materialize(key_matches_df.where(~F.col("_found")))
    flagged_df = lookup(df, missing_keys_df, key.columns, like=like)
    return flagged_df.withColumn(
        "_found", F.coalesce("_found", all_not_null(key.columns))
    )


def _values_by_column(df: DataFrame, column_names: Sequence[str]) -> Tables:
    """Map each string column to a DataFrame containing its values. Multiple columns are materialized in one scan."""
    if len(column_names) < 2:
        return dict.fromkeys(column_names, df)
    unpivoted_df = df.select(
        F.posexplode(F.array(*map(column, column_names))).alias("column_no", "value")
    )
    distinct_df = materialize(unpivoted_df.distinct(), partition_by="column_no")
    return {
        name: distinct_df.where(F.col("column_no") == index).select("value").toDF(name)
        for index, name in enumerate(column_names)
    }


def flag_orphans(
    df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    parents: Tables,
    flag_column: str,
    like: DataFrame | None = None,
    sample: KeySample | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row violates any of ``foreign_keys``.

    ``like`` is an optional, cheaper DataFrame containing all key values of ``df``.
    ``sample`` is an optional sample of its loose keys.
    """
    like = df if like is None else like
    loose_columns = sorted({key.columns[0] for key in foreign_keys if key.loose})
    values_by_column = _values_by_column(like, loose_columns)
    sample = sample or KeySample(like, loose_columns)
    df = df.withColumn(flag_column, F.lit(False))
    for key in foreign_keys:
        parent_df = parents[key.parent.name]
        if key.loose:
            df = with_resolved_parent_key(
                df,
                parent_df,
                key,
                parent_key_column_name(key),
                values_by_column[key.columns[0]],
                sample,
            )
            df = df.withColumn(
                "_found", column(parent_key_column_name(key)).isNotNull()
            )
        else:
            df = _flag_parent_exists(df, parent_df, key, like)
        df = df.withColumn(
            flag_column, F.col(flag_column) | (needs_parent(key) & ~F.col("_found"))
        ).drop("_found")
    return df


def _violation_aggregates(key_text: Column) -> list[Column]:
    aggregates = {
        "n_violations": F.sum("n_rows"),
        "n_values": F.count(key_text),
        "first_value": F.min(key_text),
    }
    return [expr.alias(name) for name, expr in aggregates.items()]


def summarize_primary_key_violations(
    data: Tables, tables: Sequence[Table]
) -> DataFrame:
    """Summarize each table with null or duplicate primary keys.

    Returns (table_name, key_column, n_violations, n_values, first_value).
    """
    key_counts = count_primary_keys(data, tables)
    violations_df = key_counts.rows.where(_violates_primary_key())
    return violations_df.groupBy(*key_counts.label("table_name", "key_column")).agg(
        *_violation_aggregates(key_counts.key_text)
    )


def summarize_foreign_key_violations(
    data: Tables, tables: Sequence[Table]
) -> DataFrame:
    """Summarize each foreign key with values missing from its parent.

    Returns (child_table, child_column, parent_table, n_violations, n_values, first_value).
    """
    key_counts = count_foreign_keys(data, tables)
    grouped_violations = key_counts.rows.where(_violates_foreign_key()).groupBy(
        *key_counts.label("child_table", "child_column", "parent_table")
    )
    return grouped_violations.agg(*_violation_aggregates(key_counts.key_text))


def summarize_length_violations(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Summarize each column with values exceeding its maximum length.

    Returns (table_name, column_name, n_violations, n_values, first_value).
    """

    def find_oversized_values(table: Table) -> DataFrame:
        cell_structs = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                column(f.name).alias("value"),
                F.lit(f.max_length).alias("n"),
            )
            for f in table.limited_fields
        ]
        unpivoted_df = (
            data[table.name]
            .where(exceeds_max_length(table))
            .select(F.inline(F.array(*cell_structs)))
        )
        return prepend_literal_columns(
            unpivoted_df.where(stored_length(F.col("value")) > F.col("n")),
            table_name=table.name,
        )

    value_counts_df = (
        union_all(map(find_oversized_values, tables))
        .groupBy("table_name", "column_name", "value")
        .count()
    )
    return value_counts_df.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("n_violations"),
        F.count("*").alias("n_values"),
        F.min("value").alias("first_value"),
    )


def count_orphans_by_table(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return (table_name, n_orphan) for tables with rows that violate a foreign key whose orphan policy is ``fail``.

    Missing keys are expected to be rare, so they are found first and joined back to the child rows.
    This avoids joining the child rows to their parent tables.
    """

    def find_orphans(table: Table) -> DataFrame:
        keys_by_flag = {
            f"_unknown{index}": key for index, key in enumerate(table.keys_that("fail"))
        }
        child_df = flagged_df = data[table.name].select(*map(column, table.key_columns))
        for flag_column, key in keys_by_flag.items():
            parent_keys_df = (
                data[key.parent.name]
                .select(*map(column, key.parent.primary_key))
                .toDF(*key.columns)
            )
            missing_keys_df = materialize_for_broadcast(
                find_missing_keys(child_df, parent_keys_df, key.columns)
            )
            flagged_df = flag_matched(
                flagged_df, missing_keys_df, key.columns, flag_column, like=child_df
            )
        return flagged_df.where(any_of(map(F.col, keys_by_flag))).select(
            F.lit(table.name).alias("table_name")
        )

    return (
        union_all(map(find_orphans, tables))
        .groupBy("table_name")
        .agg(F.count("*").alias("n_orphan"))
    )


def primary_key_stats(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return primary key statistics for each table.

    ``n_unique`` counts distinct non-null keys, ``n_rows`` all rows, and ``n_violations`` rows with a
    null or duplicate key.
    """
    return count_primary_keys(data, tables).totals(
        F.count_if("complete").alias("n_unique"),
        F.sum("n_rows").alias("n_rows"),
        _count_violations(_violates_primary_key()),
    )


def key_uniqueness(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Compare each table's count of distinct non-null primary keys with its row count."""
    is_unique = (F.col("n_unique") == F.col("n_rows")).alias("is_unique")
    return primary_key_stats(data, tables).select(
        "table_name", "key_column", "n_unique", "n_rows", is_unique
    )


def primary_key_violations(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return one row per duplicate primary key, plus one row for each table with null keys."""
    key_counts = count_primary_keys(data, tables)
    reason = F.when(F.col("key_value").isNull(), "null").otherwise("duplicate")
    return (
        key_counts.rows.where(_violates_primary_key())
        .groupBy(
            "check_no",
            F.when(F.col("complete"), F.struct(*key_counts.parts)),
            key_counts.key_text.alias("key_value"),
        )
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            *key_counts.label("table_name"),
            "key_value",
            reason.alias("reason"),
            "n_rows",
        )
    )


def foreign_key_violations(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return each non-null foreign key value that has no parent, with its row count."""
    key_counts = count_foreign_keys(data, tables)
    *child_labels, parent_label = key_counts.label(
        "child_table", "child_column", "parent_table"
    )
    return key_counts.rows.where(_violates_foreign_key()).select(
        *child_labels, key_counts.key_text.alias("key_value"), parent_label, "n_rows"
    )


def foreign_key_coverage(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Count matched and unmatched child rows per foreign key. A null key matches if the parent also has one."""
    key_counts = count_foreign_keys(data, tables)
    return (
        key_counts.rows.where(F.col("n_rows") > 0)
        .groupBy("check_no", (F.col("n_parent_rows") > 0).alias("matched"))
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(*key_counts.label("child_table", "child_column"), "matched", "n_rows")
    )


def foreign_key_fanout(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return the distribution of children per parent for each foreign key, with each group's smallest parent key."""
    key_counts = count_foreign_keys(data, tables)
    return (
        key_counts.rows.where(F.col("complete") & (F.col("n_parent_rows") > 0))
        .groupBy("check_no", F.col("n_rows").alias("n_children"))
        .agg(
            F.count("*").alias("n_parents"),
            F.min(key_counts.key_text).alias("first_parent"),
        )
        .select(
            *key_counts.label("child_table", "child_column"),
            "n_children",
            "n_parents",
            "first_parent",
        )
    )


def key_summary(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return one row per primary and foreign key, with its table's row count and its violation count."""
    count_columns = ["n_rows", "n_violations"]
    summary_df = primary_key_stats(data, tables).select(
        "table_name", F.lit("primary"), "key_column", *count_columns
    )
    if relations(tables):
        key_counts = count_foreign_keys(data, tables)
        fk_stats_df = key_counts.totals(
            F.sum("n_rows").alias("n_rows"), _count_violations(_violates_foreign_key())
        )
        summary_df = summary_df.union(
            fk_stats_df.select(
                "child_table", F.lit("foreign"), "child_column", *count_columns
            )
        )
    return summary_df.toDF("table_name", "kind", "key_columns", *count_columns)


def length_violations(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return the violation count and maximum observed length per length-limited column. Scans each table once."""

    def compute_length_stats(table: Table) -> DataFrame:
        aggregates = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.max_length).alias("max_allowed"),
                F.count_if(stored_length(column(field.name)) > field.max_length).alias(
                    "n_too_long"
                ),
                F.zeroifnull(F.max(stored_length(column(field.name)))).alias("max_len"),
            )
            for field in table.limited_fields
        ]
        return (
            data[table.name]
            .agg(F.array(*aggregates).alias("measures"))
            .select(F.inline("measures"))
        )

    return union_all(
        prepend_literal_columns(compute_length_stats(table), table_name=table.name)
        for table in tables
        if table.limited_fields
    )


def key_conflicts(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Find columns with conflicting values among rows that share a primary key. Null counts as a distinct value."""

    def unpivot_duplicate_key_rows(table: Table) -> DataFrame:
        df, key = data[table.name], table.primary_key
        duplicate_keys_df = (
            df.groupBy(*map(column, key))
            .agg((F.count("*") > 1).alias("_repeats"))
            .where("_repeats")
        )
        cell_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                column(name).cast("string").alias("value"),
            )
            for name in df.columns
            if name not in key
        ]
        return lookup(
            df, materialize_for_broadcast(duplicate_keys_df), key, "left_semi"
        ).select(
            F.array(*[column(name).cast("string") for name in key]).alias("key_value"),
            F.inline(
                F.array(*cell_structs).cast(
                    "array<struct<column_name: string, value: string>>"
                )
            ),
        )

    return (
        union_all(
            prepend_literal_columns(
                unpivot_duplicate_key_rows(table), table_name=table.name
            )
            for table in tables
        )
        .distinct()
        .groupBy("table_name", "key_value", "column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n_values") > 1)
        .withColumn("key_value", F.array_join("key_value", ","))
    )


def loose_key_collisions(data: Tables, tables: Sequence[Table]) -> DataFrame:
    """Find distinct primary keys that collide under a collation that ignores case and trailing spaces.

    For large tables, both aggregations share a single shuffle on the normalized key.
    """
    if not tables:
        raise ValueError("the tables declare no such key")
    key_parts = [
        f"part_{index}"
        for index in range(max(len(table.primary_key) for table in tables))
    ]
    normalized_parts = {f"loose_{part}": loose_key(F.col(part)) for part in key_parts}

    def select_primary_keys(table_index: int) -> DataFrame:
        key = tables[table_index].primary_key
        padded_key = [*map(column, key), *[F.lit(None)] * (len(key_parts) - len(key))]
        non_null_df = data[tables[table_index].name].where(all_not_null(key))
        return non_null_df.select(
            F.lit(table_index), *[value.cast("string") for value in padded_key]
        ).toDF("table_no", *key_parts)

    keys_df = union_all(map(select_primary_keys, range(len(tables))))
    group_columns = [*normalized_parts, "table_no"]
    keys_df = (
        collapse_hot_duplicates(keys_df, "n_rows")
        if is_large(keys_df)
        else keys_df.withColumn("n_rows", F.lit(1))
    )
    table_name = F.lit([table.name for table in tables])[F.col("table_no")]
    raw_key = F.concat_ws(",", *key_parts)
    aggregates = {
        "n_spellings": F.count("*"),
        "n_rows": F.sum("n_rows"),
        "first_spelling": F.min(raw_key),
    }
    return (
        repartition_if_large(keys_df.withColumns(normalized_parts), group_columns)
        .groupBy(*group_columns, *key_parts)
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy(*group_columns)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .where(F.col("n_spellings") > 1)
        .select(
            table_name.alias("table_name"),
            F.concat_ws(",", *normalized_parts).alias("loose_key"),
            *aggregates,
        )
    )


def with_resolved_parent_key(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: ForeignKey,
    output_column: str,
    like: DataFrame | None = None,
    sample: KeySample | None = None,
) -> DataFrame:
    """Add ``output_column`` with the parent key that matches each child row, ignoring case and trailing spaces.

    Uses the exact match if there is one, otherwise the smallest normalized match, otherwise null.
    ``like`` is an optional, cheaper DataFrame containing all of the child's key values. It is also used
    to estimate the child's hot keys unless ``sample`` is provided.
    """
    [(child_column, parent_column)], like = key.on.items(), (
        child_df if like is None else like
    )
    normalized_key = loose_key(column(child_column))
    parent_keys_df = parent_df.select(column(parent_column).alias(child_column))
    normalized_parent_df = parent_keys_df.withColumn("_loose", normalized_key)
    sample = sample or KeySample(like, [child_column])
    parent_sample = KeySample(normalized_parent_df, normalized_parent_df.columns)
    missing_keys_df = find_missing_keys(
        like, parent_keys_df, [child_column], like=sample, other_like=parent_sample
    )
    normalized_missing_df = materialize(missing_keys_df).withColumn(
        "_loose", normalized_key
    )
    candidates_df = keep_matched(
        normalized_parent_df, normalized_missing_df, "_loose", like=parent_sample
    )
    min_candidates_df = candidates_df.groupBy("_loose").agg(
        F.min(column(child_column)).alias("_smallest")
    )
    # Join only the few keys without an exact match to the child rows, each with its replacement or null.
    replacements_df = materialize_for_broadcast(
        lookup(normalized_missing_df, min_candidates_df, "_loose")
    )
    resolved_key = F.when(F.col("_loose").isNull(), column(child_column)).otherwise(
        F.col("_smallest")
    )
    return (
        lookup(child_df, replacements_df, child_column, like=sample)
        .withColumn(output_column, resolved_key)
        .drop("_loose", "_smallest")
    )
