"""Export gold tables to named Parquet folders for engines other than Spark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lotline.gold.star import (
    DIMENSIONS,
    FACTS,
    GOLD_TABLES,
    SUMMARIES,
    SUMMARY_MONTH_COLUMNS,
    sort_fact_by_date,
)
from lotline.governance.policies import (
    REDACTED,
    RESTRICTIONS,
    Mask,
    RowFilter,
    ViewerTables,
)
from lotline.operators.dedup import first_per_key_in_place
from lotline.operators.frames import count_columns, null_cells, compute_table_totals
from lotline.plans.tables import Source, open_tables
from lotline.session import run_concurrently, make_folder
from lotline.streaming.runner import INCREMENT_COLUMN
from lotline.warehouse import Warehouse


class ExportFailed(RuntimeError):
    """Raised when a table cannot be written. The previous export remains intact and is still served."""


def export_gold(
    spark: SparkSession, source: Source, export_root: str, export_schema: str
) -> Warehouse | None:
    """Copy each gold table to ``<export_root>/<table>`` and register it as an external table.

    The previous export is served until all eleven tables have been staged. The registered tables are then
    switched to the staged data, which serves reads while the final folders are overwritten. A failure before the
    switch raises ``ExportFailed``, and the call can be retried without cleanup.

    The previous data and schema are replaced. No column masks or row filters are applied. If ``export_root``
    is empty, this is a no-op and returns None.
    """
    if not export_root:
        return None
    return _copy_gold(
        source,
        _open_export(spark, source, export_root, export_schema),
        for_viewers=False,
    )


def export_for_viewers(
    spark: SparkSession, source: Source, export_root: str, export_schema: str
) -> Warehouse | None:
    """Export gold tables with non-admin masks and row filters, and create a ``serving_<table>`` view over each.

    Reading exported files directly bypasses the governed views, so the policies are applied to the files themselves.
    """
    if not export_root:
        return None
    return _copy_gold(
        source,
        _open_export(spark, source, export_root, export_schema),
        for_viewers=True,
    )


def compute_control_totals(export: Warehouse) -> DataFrame:
    """Count the rows, columns and nulls of each exported table, reading it through the catalog."""
    exported_tables = {table: export[table] for table in GOLD_TABLES}
    totals = compute_table_totals(exported_tables, null_cells=null_cells).join(
        count_columns(exported_tables), "table_name"
    )
    return totals.select("table_name", "row_count", "column_count", "null_cells")


def export_report(spark: SparkSession, source: Source) -> DataFrame:
    """Export gold tables to a scratch warehouse and return the export's control totals."""
    return compute_control_totals(
        _copy_gold(source, Warehouse.scratch(spark), for_viewers=False)
    )


def viewer_export_report(spark: SparkSession, source: Source) -> DataFrame:
    """Export gold tables for non-admins to a scratch warehouse, and count filtered-out rows and masked values."""
    export = _copy_gold(source, Warehouse.scratch(spark), for_viewers=True)
    export_totals = compute_table_totals(
        {table: export[table] for table in GOLD_TABLES},
        masked_values=_count_masked_cells,
    )
    tables = open_tables(spark, source)
    tables_with_row_filters = {
        rule.table: tables[rule.table]
        for rule in RESTRICTIONS
        if isinstance(rule, RowFilter)
    }
    source_totals = compute_table_totals(tables_with_row_filters).withColumnRenamed(
        "row_count", "all_rows"
    )
    withheld_count = coalesce("all_rows", "row_count") - col("row_count")
    return export_totals.join(source_totals, "table_name", "left").select(
        "table_name",
        "row_count",
        withheld_count.alias("rows_withheld"),
        "masked_values",
    )


def _open_export(
    spark: SparkSession, source: Source, export_root: str, export_schema: str
) -> Warehouse:
    if isinstance(source, Warehouse):
        catalog = spark.catalog
        same_schema = catalog.databaseExists(export_schema) and (
            catalog.getDatabase(export_schema).locationUri
            == catalog.getDatabase(source.schema).locationUri
        )
        if same_schema or make_folder(spark, export_root) == make_folder(
            spark, source.root
        ):
            raise ValueError(
                "The export needs a root and a schema of its own, or it would replace the gold tables."
            )
    return Warehouse.open(spark, export_schema, export_root)


def _copy_gold(source: Source, export: Warehouse, for_viewers: bool) -> Warehouse:
    spark = export.spark
    tables = open_tables(spark, source, first_per_key_in_place)
    visible_tables = ViewerTables(tables) if for_viewers else tables
    staged = {}

    def stage_table(table: str) -> None:
        df = _restore_column_order(table, visible_tables[table])
        staged[table] = export.stage(
            table, sort_fact_by_date(table, df) if isinstance(source, str) else df
        )

    def publish_table(table: str) -> None:
        export.switch(table, staged[table], {"comment": GOLD_TABLES[table].comment})
        if for_viewers:
            view = export.name(f"serving_{table}")
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {export.name(table)}"
            )

    def publish_to_final_path(table: str) -> None:
        if staged[table].folder != export.path(table):
            staged[table] = export.stage(table, export[table])
            publish_table(table)

    try:
        run_concurrently(spark, stage_table, [*FACTS, *DIMENSIONS])
        if isinstance(source, str):
            # Summaries are not computed yet. Reuse the unrestricted staged facts to avoid cleaning the feeds again.
            restricted_tables = (
                {rule.table for rule in RESTRICTIONS} if for_viewers else set()
            )
            tables.update(
                {
                    fact: staged[fact].read(spark)
                    for fact in FACTS.keys() - restricted_tables
                }
            )
        run_concurrently(spark, stage_table, SUMMARIES)
    except Exception as error:
        raise ExportFailed(
            f"Only {len(staged)} of {len(GOLD_TABLES)} tables were written; none is served."
        ) from error
    run_concurrently(spark, publish_table, GOLD_TABLES)
    run_concurrently(spark, publish_to_final_path, GOLD_TABLES)
    return export


def _restore_column_order(table: str, rows: DataFrame) -> DataFrame:
    """Undo partitioning's column changes: move a summary's month back to second position, or drop the increment column."""
    if (month_column := SUMMARY_MONTH_COLUMNS.get(table)) in rows.columns:
        first_column, *other_columns = rows.drop(month_column).columns
        return rows.select(first_column, month_column, *other_columns)
    return rows.drop(INCREMENT_COLUMN)


def _count_masked_cells(rows: DataFrame) -> Column:
    masked_columns = [
        rule.column
        for rule in RESTRICTIONS
        if isinstance(rule, Mask) and rule.column in rows.columns
    ]
    return sum(
        (col(column).eqNullSafe(REDACTED).cast("int") for column in masked_columns),
        lit(0),
    )
