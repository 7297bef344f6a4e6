"""Definitions, inputs and relationships of the eleven gold tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    explode,
    lit,
    month,
    quarter,
    sequence,
    year,
)

from lotline.feeds import CENTERS, PRODUCTS, SITES, Feed
from lotline.functions import business
from lotline.functions.dates import CALENDAR_END, CALENDAR_START, date_key, is_weekend
from lotline.gold import summaries


class Tables(Protocol):
    """A lookup of DataFrames by table name, such as a warehouse, derived tables or a plain dict."""

    def __getitem__(self, table: str, /) -> DataFrame: ...


def calendar(date_range: DataFrame) -> DataFrame:
    """Build one date dimension row per day from ``first_day`` to ``last_day`` of the single-row ``date_range``."""
    date_column = "calendar_date"
    return date_range.select(
        explode(sequence("first_day", "last_day")).alias(date_column)
    ).select(
        date_column,
        date_key(date_column).alias("date_key"),
        year(date_column).alias("year"),
        quarter(date_column).alias("quarter"),
        month(date_column).alias("month"),
        date_format(date_column, "MMMM").alias("month_name"),
        date_format(date_column, "EEEE").alias("day_of_week"),
        is_weekend(date_column).alias("is_weekend"),
    )


def fixed_calendar(
    spark: SparkSession, first: date = CALENDAR_START, last: date = CALENDAR_END
) -> DataFrame:
    date_range = spark.range(1, numPartitions=1).select(
        lit(first).alias("first_day"), lit(last).alias("last_day")
    )
    return calendar(date_range)


def batch_facts(batches: DataFrame, *more: str) -> DataFrame:
    status = col("qc_status")
    return batches.select(
        "batch_id",
        "product_id",
        "manufacture_date",
        "expiry_date",
        "batch_size_units",
        "qc_status",
        (status == "Released").alias("is_released"),
        (status == "Rejected").alias("is_rejected"),
        business.days_between("manufacture_date", "qc_release_date").alias(
            "days_to_release"
        ),
        *more,
    )


def shipment_facts(shipments: DataFrame, *more: str) -> DataFrame:
    return shipments.select(
        "shipment_id",
        "batch_id",
        "dc_id",
        "site_id",
        "ship_date",
        "received_date",
        date_key("ship_date").alias("ship_date_key"),
        "quantity_units",
        "carrier",
        "temperature_excursion_flag",
        business.days_between("ship_date", "received_date").alias("transit_days"),
        *more,
    )


def event_facts(events: DataFrame, *more: str) -> DataFrame:
    return events.select(
        "event_id",
        "batch_id",
        "site_id",
        "report_date",
        date_key("report_date").alias("report_date_key"),
        "severity",
        "event_type",
        "patient_age_band",
        "patient_sex",
        "reconciled_flag",
        business.is_serious(col("severity")).alias("is_serious"),
        *more,
    )


def inventory_facts(snapshots: DataFrame, *more: str) -> DataFrame:
    return snapshots.select(
        "snapshot_date",
        date_key("snapshot_date").alias("snapshot_date_key"),
        "dc_id",
        "product_id",
        "on_hand_qty",
        "reorder_point",
        business.is_below_reorder(col("on_hand_qty"), col("reorder_point")).alias(
            "is_below_reorder"
        ),
        *more,
    )


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition. ``transform`` takes the ``inputs`` in order, or the SparkSession if there are none."""

    comment: str
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()

    def build(self, spark: SparkSession, tables: Tables) -> DataFrame:
        return (
            self.transform(*(tables[name] for name in self.inputs))
            if self.inputs
            else self.transform(spark)
        )


def _define_dimension(comment: str, feed: Feed) -> GoldTable:
    return GoldTable(
        comment, lambda silver_df: silver_df.select(*feed.columns), (feed.silver_table,)
    )


DIMENSIONS = {
    "dim_date": GoldTable("One row per day of the reporting calendar.", fixed_calendar),
    "dim_site": _define_dimension("One row per trial site.", SITES),
    "dim_product": _define_dimension("One row per drug product.", PRODUCTS),
    "dim_distribution_center": _define_dimension(
        "One row per distribution center.", CENTERS
    ),
}

# Fact transforms are row-level projections. Extra arguments name silver columns to pass through.
FACTS = {
    "fact_batch_release": GoldTable(
        "Batches with their quality decision.", batch_facts, ("silver_batches",)
    ),
    "fact_shipment": GoldTable(
        "Shipments with their transit time.", shipment_facts, ("silver_shipments",)
    ),
    "fact_adverse_event": GoldTable(
        "Adverse events with their seriousness.",
        event_facts,
        ("silver_adverse_events",),
    ),
    "fact_inventory_snapshot": GoldTable(
        "Daily stock of each product at each center.",
        inventory_facts,
        ("silver_inventory_snapshots",),
    ),
}

SUMMARIES = {
    "gold_batch_quality_summary": GoldTable(
        "Release figures for each product and month of manufacture.",
        summaries.batch_quality,
        ("fact_batch_release",),
    ),
    "gold_supply_chain_kpis": GoldTable(
        "Transit and cold-chain figures for each center and month.",
        summaries.supply_chain,
        ("fact_shipment",),
    ),
    "gold_safety_signal_summary": GoldTable(
        "Serious-event figures for each product and month of report.",
        summaries.safety_signals,
        ("fact_adverse_event", "fact_batch_release"),
    ),
}

GOLD_TABLES = {**DIMENSIONS, **FACTS, **SUMMARIES}

# Each fact table's business date column, and the derived month column by which each summary groups its first input.
FACT_DATE_COLUMNS = {
    "fact_batch_release": "manufacture_date",
    "fact_shipment": "ship_date",
    "fact_adverse_event": "report_date",
    "fact_inventory_snapshot": "snapshot_date",
}
SUMMARY_MONTH_COLUMNS = {
    "gold_batch_quality_summary": "mfg_month",
    "gold_supply_chain_kpis": "ship_month",
    "gold_safety_signal_summary": "report_month",
}


def sort_fact_by_date(table: str, df: DataFrame) -> DataFrame:
    """Sort a fact table by date within partitions so that date filters can skip pages and files."""
    return (
        df.sortWithinPartitions(FACT_DATE_COLUMNS[table])
        if table in FACT_DATE_COLUMNS
        else df
    )


class Relationship(NamedTuple):
    """A many-to-one relationship: foreign key ``column`` in ``table`` references ``parent_key`` in ``parent``."""

    table: str
    column: str
    parent: str
    parent_key: str


# The star schema's one-to-many relationships. Filters propagate from parent to child only. This is also the join
# order: parents that grow with data volume are joined first, while the fact rows are still narrow.
RELATIONSHIPS = (
    Relationship("fact_batch_release", "product_id", "dim_product", "product_id"),
    Relationship("fact_shipment", "batch_id", "fact_batch_release", "batch_id"),
    Relationship("fact_shipment", "dc_id", "dim_distribution_center", "dc_id"),
    Relationship("fact_shipment", "site_id", "dim_site", "site_id"),
    Relationship("fact_shipment", "ship_date_key", "dim_date", "date_key"),
    Relationship("fact_adverse_event", "batch_id", "fact_batch_release", "batch_id"),
    Relationship("fact_adverse_event", "site_id", "dim_site", "site_id"),
    Relationship("fact_adverse_event", "report_date_key", "dim_date", "date_key"),
    Relationship(
        "fact_inventory_snapshot", "snapshot_date_key", "dim_date", "date_key"
    ),
    Relationship(
        "fact_inventory_snapshot", "dc_id", "dim_distribution_center", "dc_id"
    ),
    Relationship("fact_inventory_snapshot", "product_id", "dim_product", "product_id"),
)
