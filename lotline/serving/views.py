"""The 14 persistent SQL views that analysts query. They read landed and exported files in place."""

from pyspark.sql import DataFrame, SparkSession

from lotline.erp import extract, legacy
from lotline.feeds import BATCHES, to_ddl
from lotline.gold.star import GOLD_TABLES
from lotline.operators.frames import count_columns, compute_table_totals
from lotline.registry import landing
from lotline.session import run_concurrently, make_folder
from lotline.sources.files import CSV_READ_OPTIONS
from lotline.warehouse import Warehouse, sql_text

VIEWS = ("batch_master_source", "batch_master", "clinical_registry_raw", *GOLD_TABLES)

# Skip the header and read each line as one column. No line contains a carriage return, so nothing is split or quoted.
_WHOLE_LINE_READ_OPTIONS = {
    "header": "true",
    "sep": "\r",
    "quote": "\r",
    "pathGlobFilter": f"*{legacy.EXTENSION}",
}
_DATED_LINE_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def publish_views(serving: Warehouse, landing_root: str, export: Warehouse) -> None:
    """Create or replace the views in the schema of ``serving``, making them available to any session.

    Three read the auxiliary feeds under ``landing_root``. Eleven read the tables of ``export`` and pick up later
    data and schema changes without being recreated. Pass a viewer export to serve non-admins.
    """
    spark = serving.spark
    columns = ", ".join(BATCHES.columns)

    def register_external_table(
        folder: str, schema_ddl: str, file_format: str, options: dict[str, str]
    ) -> str:
        table = serving.name(f"files_of_{folder}")
        options_sql = ", ".join(
            f"{key} {sql_text(value)}" for key, value in options.items()
        )
        location = sql_text(make_folder(spark, f"{landing_root}/{folder}"))
        storage_clause = (
            f"USING {file_format} OPTIONS ({options_sql}) LOCATION {location}"
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) {storage_clause}")
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        return table

    seed_table = register_external_table(
        legacy.SEED_FOLDER, "line_text string", "csv", _WHOLE_LINE_READ_OPTIONS
    )
    extract_table = register_external_table(
        extract.LANDING_FOLDER, to_ddl(BATCHES.columns), "csv", CSV_READ_OPTIONS
    )
    registry_table = register_external_table(
        landing.LANDING_FOLDER, "doc string", "text", _DATED_LINE_READ_OPTIONS
    )
    view_queries = {
        "batch_master_source": f"SELECT {columns} FROM ({legacy.build_parse_query(seed_table)}) WHERE problem IS NULL",
        "batch_master": f"SELECT * FROM {extract_table}",
        "clinical_registry_raw": f"SELECT * FROM {registry_table}",
        **{table: f"SELECT * FROM {export.name(table)}" for table in GOLD_TABLES},
    }

    def create_view(view: str) -> None:
        spark.sql(
            f"CREATE OR REPLACE VIEW {serving.name(view)} WITH SCHEMA EVOLUTION AS {view_queries[view]}"
        )

    run_concurrently(spark, create_view, VIEWS)


def query_views(spark: SparkSession, schema: str) -> dict[str, DataFrame]:
    """Query each serving view in ``schema`` by its qualified name, as a fresh session would."""
    return {view: spark.sql(f"SELECT * FROM {schema}.{view}") for view in VIEWS}


def verify_views(spark: SparkSession, schema: str) -> DataFrame:
    """Query each view in SQL and return one row per view with its row and column counts."""
    view_dfs = query_views(spark, schema)
    counts = compute_table_totals(view_dfs).join(count_columns(view_dfs), "table_name")
    return counts.withColumnRenamed("table_name", "view_name")
