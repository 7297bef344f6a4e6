"""Bronze, silver and gold tables as lazy DataFrames over landed tables, with no intermediate materialization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotline.feeds import FEEDS, Feed
from lotline.gold.star import GOLD_TABLES, Tables
from lotline.operators.dedup import Dedup, first_per_key
from lotline.silver.cleaning import clean
from lotline.sources.landed import to_landed_schema, read_landed

Source = str | Tables

BRONZE_FEEDS = {feed.bronze_table: feed for feed in FEEDS}
SILVER_FEEDS = {feed.silver_table: feed for feed in FEEDS}


class DerivedTables(dict[str, DataFrame]):
    """Lakehouse tables by name, each defined on first access. Queries read only the columns they need."""

    def __init__(self, spark: SparkSession, folder: str, dedup: Dedup = first_per_key):
        super().__init__()
        self.spark = spark
        self.folder = folder
        self.dedup = dedup

    def __missing__(self, table: str) -> DataFrame:
        if table in BRONZE_FEEDS:
            landed_df = read_landed(self.spark, self.folder, BRONZE_FEEDS[table].name)
            df = landed_df.withColumns(
                {"_ingested_ts": col("landed_ts"), "_source_file": col("source_file")}
            )
        elif table in SILVER_FEEDS:
            feed = SILVER_FEEDS[table]
            df = clean(
                read_landed(self.spark, self.folder, feed.name), feed, self.dedup
            )
        else:
            df = GOLD_TABLES[table].build(self.spark, self)
        return self.setdefault(table, df)


def open_tables(
    spark: SparkSession, source: Source, dedup: Dedup = first_per_key
) -> Tables:
    """Derive tables from a landing folder, or return existing tables, such as a warehouse, unchanged."""
    return DerivedTables(spark, source, dedup) if isinstance(source, str) else source


def read_landed_lines(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Read all of a feed's raw rows as strings, with landing metadata, from a landing folder or a bronze table."""
    if isinstance(source, str):
        return read_landed(spark, source, feed.name)
    return to_landed_schema(source[feed.bronze_table], feed)
