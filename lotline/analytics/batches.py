"""Batch analytics: recall tracing, accountability and expiry write-offs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lag,
    lit,
    when,
)

from lotline.functions.business import days_between, total
from lotline.functions.dates import CALENDAR_END
from lotline.operators.joins import join_lookup
from lotline.plans.tables import Source, open_tables


def recall_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sites that were shipped a suspect batch: one that is not released or has a serious adverse event.

    Shipments and events are each aggregated by batch and site before they are joined, to avoid fan-out.
    """
    tables = open_tables(spark, source)
    sae_by_site = (
        tables["fact_adverse_event"]
        .filter("is_serious")
        .groupBy("batch_id", "site_id")
        .agg(count("*").alias("site_sae_total"))
    )
    sae_by_batch = sae_by_site.groupBy("batch_id").agg(
        F.sum("site_sae_total").alias("batch_sae_total")
    )
    suspect_batches = (
        tables["fact_batch_release"]
        .join(sae_by_batch, "batch_id", "left")
        .filter("NOT is_released OR batch_sae_total > 0")
        .select("batch_id", "product_id", "qc_status", "batch_sae_total")
    )
    shipments_by_site = (
        join_lookup(tables["fact_shipment"], suspect_batches, "batch_id", "inner")
        .groupBy("site_id", *suspect_batches.columns)
        .agg(
            count("*").alias("shipments_total"),
            F.sum("quantity_units").alias("units_total"),
            F.max("ship_date").alias("last_ship_date"),
        )
    )
    shipments_with_sae = shipments_by_site.join(
        sae_by_site, ["batch_id", "site_id"], "left"
    ).fillna(0)
    return shipments_with_sae.select(
        "batch_id",
        "site_id",
        "product_id",
        "qc_status",
        "batch_sae_total",
        "site_sae_total",
        "shipments_total",
        "units_total",
        "last_ship_date",
    )


def accountability(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize units shipped and remaining, pre-release and post-expiry shipments, excursions and events per batch.

    Shipments are pre-aggregated by batch and day to limit join skew: even the largest batch has one row per day.
    """
    tables = open_tables(spark, source)
    daily_shipments = (
        tables["fact_shipment"]
        .groupBy("batch_id", "ship_date")
        .agg(
            count("*").alias("shipments"),
            F.sum("quantity_units").alias("units"),
            count_if("temperature_excursion_flag").alias("excursions"),
        )
    )
    event_counts = (
        tables["fact_adverse_event"]
        .groupBy("batch_id")
        .agg(
            count("*").alias("events_total"), count_if("is_serious").alias("sae_total")
        )
    )
    ship_date = col("ship_date")
    shipment_count = col("shipments")
    batch_totals = (
        tables["silver_batches"]
        .join(daily_shipments, "batch_id", "left")
        .groupBy("batch_id", "product_id", "qc_status", "batch_size_units")
        .agg(
            total(shipment_count).alias("shipments_total"),
            total("units").alias("units_shipped"),
            (col("batch_size_units") - total("units")).alias("units_remaining"),
            total(when(ship_date < col("qc_release_date"), shipment_count)).alias(
                "shipped_before_release"
            ),
            total(when(ship_date > col("expiry_date"), shipment_count)).alias(
                "shipped_after_expiry"
            ),
            total("excursions").alias("excursions_total"),
        )
    )
    return (
        batch_totals.drop("batch_size_units")
        .join(event_counts, "batch_id", "left")
        .fillna(0, ["events_total", "sae_total"])
    )


def expiry_write_offs(
    spark: SparkSession, source: Source, as_of: date = CALENDAR_END, period: int = 90
) -> DataFrame:
    """Return the released, unshipped units and projected write-offs for each product and future expiry date.

    Assumes stock ships first-expiry-first-out (FEFO) at the rate of the last ``period`` days. Cumulative write-offs
    then equal the running maximum of cumulative stock in excess of demand, so no daily simulation is needed.
    Each window partition has one row per expiry date.
    """
    tables = open_tables(spark, source)
    age_days = days_between("ship_date", lit(as_of))
    quantity = col("quantity_units")
    shipped_by_batch = (
        tables["fact_shipment"]
        .filter(age_days.isNull() | (age_days >= 0))
        .groupBy("batch_id")
        .agg(
            F.sum(quantity).alias("shipped"),
            F.sum(when(age_days < period, quantity)).alias("recent"),
        )
    )
    is_usable = (
        col("is_released")
        & (col("manufacture_date") <= as_of)
        & (col("expiry_date") > as_of)
    )
    unshipped_units = greatest(
        col("batch_size_units") - coalesce("shipped", lit(0)), lit(0)
    )
    product_window = Window.partitionBy("product_id")
    stock = (
        tables["fact_batch_release"]
        .dropna(subset=["product_id"])
        .join(shipped_by_batch, "batch_id", "left")
        .groupBy("product_id", "expiry_date")
        .agg(
            total(when(is_usable, unshipped_units)).alias("units_in_stock"),
            F.sum(total("recent")).over(product_window).alias("pace"),
        )
        .filter("units_in_stock > 0")
    )
    expiry_window = product_window.orderBy("expiry_date")
    days_to_expiry = days_between(lit(as_of), "expiry_date")
    demand = floor(col("pace").cast("double") * days_to_expiry / period)
    excess = greatest(F.sum("units_in_stock").over(expiry_window) - demand, lit(0))
    forecast = stock.withColumn("excess", excess).withColumn(
        "expired", F.max("excess").over(expiry_window)
    )
    written_off = col("expired") - lag("expired", default=0).over(expiry_window)
    return forecast.select(
        "product_id",
        "expiry_date",
        "units_in_stock",
        written_off.alias("units_written_off"),
    )
