"""Full refresh of the gold tables.

The single-table functions write to a scratch warehouse if no warehouse is provided.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from lotline.functions.dates import Calendar
from lotline.gold.star import (
    DIMENSIONS,
    FACT_DATE_COLUMNS,
    FACTS,
    GOLD_TABLES,
    SUMMARIES,
    fixed_calendar,
)
from lotline.operators.dedup import first_per_key_in_place
from lotline.plans.tables import Source, open_tables
from lotline.session import run_concurrently
from lotline.warehouse import Warehouse


def publish(
    spark: SparkSession, source: Source, table: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite one gold table from ``source`` and return the written table.

    Each fact table file holds one year sorted by date, so date filters can skip files regardless of arrival order.
    """
    table_def = GOLD_TABLES[table]
    warehouse = warehouse or Warehouse.scratch(spark)
    df = table_def.build(spark, open_tables(spark, source, first_per_key_in_place))
    if date_column := FACT_DATE_COLUMNS.get(table):
        sorted_df = df.withColumn("_year", year(date_column)).sortWithinPartitions(
            "_year", date_column
        )
        staged = warehouse.stage_in_files(table, sorted_df, "_year")
    else:
        staged = warehouse.stage(table, df)
    warehouse.switch(table, staged, {"quality": "gold", "comment": table_def.comment})
    return warehouse[table]


def publish_calendar(warehouse: Warehouse, calendar: Calendar) -> DataFrame:
    """Overwrite ``dim_date`` with the calendar's date range and return the written table."""
    if calendar.first_day > calendar.last_day:
        raise ValueError("The calendar ends before it begins.")
    dates = fixed_calendar(warehouse.spark, *calendar)
    return warehouse.overwrite(
        "dim_date", dates, DIMENSIONS["dim_date"].comment, {"quality": "gold"}
    )


def publish_all(
    warehouse: Warehouse,
    source: Source,
    tables: Iterable[str],
    calendar: Calendar = Calendar(),
) -> None:
    """Overwrite several gold tables concurrently."""

    def publish_table(table: str) -> DataFrame:
        if table == "dim_date":
            return publish_calendar(warehouse, calendar)
        return publish(warehouse.spark, source, table, warehouse)

    run_concurrently(warehouse.spark, publish_table, tables)


def rebuild_gold(
    warehouse: Warehouse, source: Source, calendar: Calendar = Calendar()
) -> None:
    """Overwrite all gold tables. Summaries read the materialized facts to avoid cleaning a feed twice."""
    publish_all(warehouse, source, [*FACTS, *DIMENSIONS], calendar)
    publish_all(warehouse, warehouse, SUMMARIES)


def dim_site(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the trial site dimension. The investigator's name is stored unmasked and masked at query time."""
    return publish(spark, source, "dim_site", warehouse)


def dim_product(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the product dimension, including inactive and unreferenced products."""
    return publish(spark, source, "dim_product", warehouse)


def dim_distribution_center(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the distribution center dimension, including unreferenced centers."""
    return publish(spark, source, "dim_distribution_center", warehouse)


def fact_batch_release(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the batch fact table, with release flags and days from manufacture to release."""
    return publish(spark, source, "fact_batch_release", warehouse)


def fact_shipment(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the shipment fact table, with transit days and a date key."""
    return publish(spark, source, "fact_shipment", warehouse)


def fact_adverse_event(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the adverse event fact table, with a seriousness flag and a date key."""
    return publish(spark, source, "fact_adverse_event", warehouse)


def fact_inventory_snapshot(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the daily inventory fact table, with a below-reorder flag and a date key."""
    return publish(spark, source, "fact_inventory_snapshot", warehouse)


def batch_quality_summary(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish release rate and cycle time by product and manufacturing month."""
    return publish(spark, source, "gold_batch_quality_summary", warehouse)


def supply_chain_kpis(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish shipment count, transit time and excursion rate by distribution center and month."""
    return publish(spark, source, "gold_supply_chain_kpis", warehouse)


def safety_signal_summary(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the serious adverse event rate by product and month, mapping events to products by batch."""
    return publish(spark, source, "gold_safety_signal_summary", warehouse)
