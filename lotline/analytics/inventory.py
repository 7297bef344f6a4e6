"""Inventory analytics: shortages, days of cover and capacity utilization.

The inventory fact has one row per center, product and day. A window partitioned by center and product therefore
has at most one row per calendar day in each partition, regardless of table size.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lag,
    lead,
    lit,
    max_by,
    try_divide,
    when,
)

from lotline.functions.business import total
from lotline.gold.star import Tables
from lotline.gold.summaries import with_product_id
from lotline.plans.tables import Source, open_tables

POSITION_KEYS = ["dc_id", "product_id"]

_DEMAND_WINDOW_DAYS = 90


def get_valid_snapshots(tables: Tables) -> DataFrame:
    """Return inventory snapshots with a non-null date, center and product."""
    return tables["fact_inventory_snapshot"].dropna(
        subset=["snapshot_date", *POSITION_KEYS]
    )


def daily_position_window() -> WindowSpec:
    return Window.partitionBy(*POSITION_KEYS).orderBy("snapshot_date")


def shortage_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of consecutive snapshots below the reorder point, with recovery dates. Date gaps do not split a run."""
    snapshots = get_valid_snapshots(open_tables(spark, source)).dropna(
        subset=["reorder_point"]
    )
    snapshots_with_episode = snapshots.withColumns(
        {
            "episode": count_if(~col("is_below_reorder")).over(daily_position_window()),
            "next_date": lead("snapshot_date").over(daily_position_window()),
        }
    )
    return (
        snapshots_with_episode.filter("is_below_reorder")
        .groupBy(*POSITION_KEYS, "episode")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            count("*").alias("snapshots"),
            count_if(col("on_hand_qty") == 0).alias("stockout_snapshots"),
            F.min("on_hand_qty").alias("min_on_hand"),
            max_by("next_date", "snapshot_date").alias("recovered_date"),
        )
        .drop("episode")
    )


def days_of_cover(spark: SparkSession, source: Source) -> DataFrame:
    """Compute days of cover per center and product from the latest snapshot and its trailing 90 days of shipments.

    Shipments older than every demand window are filtered out before the joins. With years of history, that is most rows.
    """
    tables = open_tables(spark, source)
    latest_snapshots = (
        get_valid_snapshots(tables)
        .groupBy(*POSITION_KEYS)
        .agg(
            F.max("snapshot_date").alias("snapshot_date"),
            max_by("on_hand_qty", "snapshot_date").alias("on_hand_qty"),
        )
    )
    cutoff_date = latest_snapshots.agg(
        date_sub(F.min("snapshot_date"), _DEMAND_WINDOW_DAYS)
    ).scalar()
    batch_shipments = (
        tables["fact_shipment"]
        .filter(col("ship_date") > cutoff_date)
        .groupBy("batch_id", "dc_id", "ship_date")
        .agg(F.sum("quantity_units").alias("units"))
    )
    daily_shipments = (
        with_product_id(batch_shipments, tables["fact_batch_release"], "inner")
        .groupBy(*POSITION_KEYS, "ship_date")
        .agg(F.sum("units").alias("units"))
    )
    units_shipped = total(
        when(
            datediff("snapshot_date", "ship_date").between(0, _DEMAND_WINDOW_DAYS - 1),
            col("units"),
        )
    )
    cover_days = try_divide(
        col("on_hand_qty").cast("bigint") * _DEMAND_WINDOW_DAYS, units_shipped
    )
    return (
        latest_snapshots.join(daily_shipments, POSITION_KEYS, "left")
        .groupBy(*latest_snapshots.columns)
        .agg(
            units_shipped.alias("units_shipped_90d"), cover_days.alias("days_of_cover")
        )
    )


def capacity_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute capacity utilization per center and snapshot date, forward-filling products not counted that day.

    Stock on hand is the running sum of per-product deltas, which avoids building a dense product-by-date grid.
    """
    tables = open_tables(spark, source)
    previous_qty = lag("on_hand_qty").over(daily_position_window())
    changes = get_valid_snapshots(tables).withColumns(
        {
            "change": col("on_hand_qty") - coalesce(previous_qty, lit(0)),
            "is_first_count": previous_qty.isNull(),
        }
    )
    running_window = Window.partitionBy("dc_id").orderBy("snapshot_date")
    daily_stock = changes.groupBy("dc_id", "snapshot_date").agg(
        F.sum(F.sum("change")).over(running_window).alias("units_on_hand"),
        count("*").alias("products_counted"),
        (F.sum(count_if("is_first_count")).over(running_window) - count("*")).alias(
            "products_carried"
        ),
    )
    capacities = (
        tables["dim_distribution_center"]
        .select("dc_id", "capacity_units")
        .filter("capacity_units > 0")
    )
    utilization = col("units_on_hand") / col("capacity_units")
    return daily_stock.join(capacities, "dc_id", "left").select(
        *daily_stock.columns, utilization.alias("utilization")
    )
