"""Landed tables: each feed's full history, stored at ``<folder>/<name>.parquet`` with one row per landed line.

A table is a single Parquet file or a folder of Parquet files. Source columns come first, then the landing columns.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lotline.feeds import BATCHES, FEEDS, LANDING_COLUMNS, Feed, to_ddl
from lotline.session import limit_shuffle_partition_size, limit_split_size
from lotline.sources.files import file_stream_reader

SOURCE_COLUMNS = {
    **{feed.name: feed.text_columns for feed in FEEDS},
    "erp_batch_master": BATCHES.columns,
    "erp_legacy_lines": {"line_text": "string"},
    "clinical_registry": {"doc": "string"},
}

# Default cutoff for jobs that replay history as two loads.
LAST_DELIVERY_START = datetime(2026, 11, 1, tzinfo=UTC)


def landed_schema(name: str) -> str:
    return to_ddl({**SOURCE_COLUMNS[name], **LANDING_COLUMNS})


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_split_size(spark)
    limit_shuffle_partition_size(spark, f"{folder}/{name}.parquet")
    return spark.read.schema(landed_schema(name)).parquet(f"{folder}/{name}.parquet")


def stream_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream new files from a landed table."""
    limit_split_size(spark)
    limit_shuffle_partition_size(spark, f"{folder}/{name}.parquet")
    # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
    return (
        file_stream_reader(spark)
        .schema(landed_schema(name))
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def landing_columns(bronze_df: DataFrame) -> dict[str, Column]:
    """Return the landing columns of bronze rows, falling back to ingestion time, source file and line number."""
    fallbacks = {
        "landed_ts": "_ingested_ts",
        "source_file": "_source_file",
        "line_no": "_line_no",
    }
    return {
        name: coalesce(_column_or_null(bronze_df, name, dtype), fallbacks[name])
        for name, dtype in LANDING_COLUMNS.items()
    }


def to_landed_schema(
    bronze_df: DataFrame, feed: Feed, *extra_columns: str
) -> DataFrame:
    """Project a batch or streaming bronze DataFrame onto the landed table schema."""
    columns = {
        name: _column_or_null(bronze_df, name, "string") for name in feed.columns
    } | landing_columns(bronze_df)
    return bronze_df.select(
        *(column.alias(name) for name, column in columns.items()), *extra_columns
    )


def split_into_deliveries(
    landed_df: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into consecutive deliveries by ``landed_ts``. Each cutoff is the inclusive start of the next one."""
    deliveries = []
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        delivery_df = (
            landed_df if start is None else landed_df.filter(col("landed_ts") >= start)
        )
        deliveries.append(
            delivery_df if end is None else delivery_df.filter(col("landed_ts") < end)
        )
    return deliveries


def _column_or_null(bronze_df: DataFrame, name: str, dtype: str) -> Column:
    return (col(name) if name in bronze_df.columns else lit(None)).try_cast(dtype)
