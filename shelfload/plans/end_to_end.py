"""Clean, stage and load a folder of raw CSV files into validated, typed tables in one call."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType

from shelfload.declarations import Table
from shelfload.operators.conform import missing_columns
from shelfload.operators.frames import (
    Tables,
    column,
    prepend_literal_columns,
    union_all,
)
from shelfload.operators.reconcile import ReconciliationError, require_equal_counts
from shelfload.plans.clean import CleaningResult, CleaningRules, clean
from shelfload.plans.refresh import (
    build_candidates,
    create_missing_tables,
    publish_if_valid,
    write_violations,
)
from shelfload.plans.stage import (
    ERROR_BUDGET,
    StagingResult,
    draft_staging,
    publish_staging,
)
from shelfload.sources.csv_folder import ANY_FORMAT, FolderFormat, read_folder
from shelfload.sources.csv_sink import ContentFingerprint
from shelfload.sources.delivery import Delivery
from shelfload.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _build_cleaning_rules(delivery: Delivery, tables: Sequence[Table]) -> CleaningRules:
    """Build rules from the declared schemas, since inference would strip leading zeros from IDs such as 007."""
    declared_date_columns = {
        table.name: table.columns_of_type(DateType) for table in tables
    }
    source_date_columns = {
        (file.stem, header_name)
        for file in delivery.csv_files()
        for header_name, name in zip(file.header, file.columns)
        if name in declared_date_columns[file.stem]
    }
    return CleaningRules(date_columns=frozenset(source_date_columns), infer_types=False)


def _find_file_errors(
    cleaning_result: CleaningResult, tables: Sequence[Table]
) -> list[str]:
    """Return file-level errors, without checking key or length constraints."""
    errors = list(cleaning_result.objections)
    for table in tables:
        if table.name not in cleaning_result.texts:
            errors.append(f"{table.name}.csv is missing")
        elif missing := missing_columns(
            cleaning_result.texts[table.name].columns, table
        ):
            errors.append(f"{table.name}.csv lacks {missing}")
        elif cleaning_result.n_malformed[table.name] > ERROR_BUDGET:
            errors.append(
                f"{table.name}.csv has {cleaning_result.n_malformed[table.name]} malformed records"
            )
    return errors


def _fill_missing_columns(
    spark: SparkSession, staged: Tables, table: Table
) -> DataFrame:
    """Return the staged table with missing columns added as nulls. A missing table is treated as empty."""
    df = staged[table.name] if table.name in staged else spark.range(0).select()
    return df.select(
        "*",
        *[
            F.lit(None).cast("string").alias(name)
            for name in missing_columns(df.columns, table)
        ],
    )


def control_totals(df: DataFrame, table: Table) -> DataFrame:
    """Compute one row of control totals for reconciling a typed table with its source."""
    zero = F.lit(0).cast("bigint")
    decimal_sums = [
        F.sum(column(name)).cast("decimal(20,2)")
        for name in table.columns_of_type(DecimalType)
    ]
    amount_sum = F.when(
        F.coalesce(*decimal_sums, F.lit(None)).isNotNull(),
        sum(map(F.zeroifnull, decimal_sums), zero),
    )
    max_dates = F.array(
        *[F.max(column(name)) for name in table.columns_of_type(DateType)]
    ).cast("array<date>")
    char_counts = [
        F.zeroifnull(F.sum(F.length(column(name))))
        for name in table.columns_of_type(StringType)
    ]
    return df.agg(
        F.count("*").alias("n_final"),
        sum((F.count_if(column(name).isNull()) for name in table.columns), zero).alias(
            "n_null"
        ),
        sum(char_counts, zero).alias("n_chars"),
        amount_sum.cast("decimal(20,2)").alias("amount_sum"),
        F.array_max(max_dates).alias("last_date"),
    )


def _clean_and_stage(
    delivery: Delivery, tables: Sequence[Table], warehouse: Warehouse
) -> tuple[CleaningResult, Tables]:
    """Return the cleaning result and staged tables. Staging doubles as read-back verification of the cleaned files."""
    staging_results: list[StagingResult] = []

    def read_back(cleaned: Delivery) -> dict[str, ContentFingerprint]:
        staging_results.append(staging_result := draft_staging(cleaned, warehouse))
        if staging_result.failed:
            raise ReconciliationError(
                f"cleaned files could not be staged: {[failure.reason for failure in staging_result.failed]}"
            )
        return {
            result.file.file_path: result.content for result in staging_result.loaded
        }

    cleaning_result = clean(
        delivery, _build_cleaning_rules(delivery, tables), warehouse.clean, read_back
    )
    if not cleaning_result.written:
        return cleaning_result, cleaning_result.texts
    [staging_result] = staging_results
    require_equal_counts(
        cleaning_result.n_rows,
        {result.file.stem: result.content.n_rows for result in staging_result.loaded},
        "staging",
    )
    publish_staging(staging_result, warehouse)
    return cleaning_result, {
        result.file.stem: warehouse.raw.read(result.file.table_name)
        for result in staging_result.loaded
    }


def load_folder(
    folder: str,
    tables: Sequence[Table],
    warehouse: Warehouse,
    folder_format: FolderFormat = ANY_FORMAT,
) -> DataFrame:
    """Load a folder's ``<table>.csv`` files into typed tables and publish them atomically.

    Row counts must reconcile between steps. Returns each table's ``control_totals``, which are
    computed even if the delivery is rejected.
    """
    spark, final = warehouse.spark, warehouse.final
    create_missing_tables(tables, final)

    is_table_file = F.col("file_path").isin([f"{table.name}.csv" for table in tables])
    cleaning_result, staged = _clean_and_stage(
        read_folder(spark, folder, folder_format).where(is_table_file),
        tables,
        warehouse,
    )

    candidates = build_candidates(
        {table.name: _fill_missing_columns(spark, staged, table) for table in tables},
        tables,
        final,
    )
    n_read = {table.name: cleaning_result.n_rows.get(table.name, 0) for table in tables}
    require_equal_counts(
        n_read, {c.version.name: c.audit.n_staged for c in candidates}, "loading"
    )

    if errors := _find_file_errors(cleaning_result, tables):
        log.warning("Nothing was published: %s", "; ".join(errors))
    published = not errors and publish_if_valid(candidates, final)
    write_violations(candidates, warehouse.reports)

    totals_df = union_all(
        prepend_literal_columns(
            control_totals(final.scan(candidate.version), table),
            table_name=table.name,
            n_read=n_read[table.name],
        )
        for table, candidate in zip(tables, candidates)
    )
    return totals_df.withColumns(
        {"n_read": F.col("n_read").cast("bigint"), "published": F.lit(published)}
    )
