"""Incremental tables built on silver: supply chain KPIs, stock positions and safety alerts.

Each ``update_*`` function reads only the silver rows added since its last run. The functions that take a
folder first stream its landed tables into silver, using a scratch warehouse unless one is provided.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    struct,
    trunc,
    unix_date,
    xxhash64,
    year,
)

from lotline.feeds import BATCHES, EVENTS, INVENTORY, SHIPMENTS, Feed, to_ddl
from lotline.functions.business import is_below_reorder, is_on_time, is_serious
from lotline.functions.dates import utc_date
from lotline.gold.star import shipment_facts
from lotline.gold.summaries import supply_chain, with_product_id
from lotline.operators.buckets import BucketedHistory
from lotline.operators.frames import union_by_name
from lotline.operators.upsert import upsert
from lotline.plans.tables import DerivedTables
from lotline.session import run_concurrently, materialize
from lotline.sources.landed import stream_landed
from lotline.streaming.runner import (
    INCREMENT_COLUMN,
    run_available_now,
    register_incremental_table,
)
from lotline.streaming.silver import stream_silver, update_silver
from lotline.warehouse import Warehouse

SUPPLY_CHAIN_KPIS = "live_supply_chain_kpis"
STOCK_POSITIONS = "live_stock_positions"
WEEKLY_COUNTS = "batch_weekly_event_counts"
WINDOW_ALERTS = "sae_window_alerts"
LATE_EVENTS = "late_adverse_events"
EXCURSION_WATCH = "excursion_sightings"
EXCURSION_MATCHES = "excursion_event_matches"

_PARTITION_COLUMN = "partition_no"


def update_supply_chain_kpis(warehouse: Warehouse) -> DataFrame:
    """Update the monthly KPIs per center, including on-time counts.

    There is no watermark because late shipments always count. State is bounded at one row per center and month.
    """
    on_time_count = count_if(is_on_time(col("transit_days"))).alias("on_time_shipments")
    kpis = supply_chain(
        shipment_facts(stream_silver(warehouse, SHIPMENTS)), on_time_count
    )
    comment = (
        "Supply chain figures for each center and month, updated as shipments arrive."
    )
    monitor_warehouse = _open_monitor_warehouse(
        warehouse, [SHIPMENTS], SUPPLY_CHAIN_KPIS
    )
    return _upsert_aggregates(
        monitor_warehouse,
        SUPPLY_CHAIN_KPIS,
        kpis,
        ["dc_id", "ship_month"],
        year("ship_month"),
        comment,
    )


def update_stock_positions(warehouse: Warehouse, partitions: int = 8) -> DataFrame:
    """Update the latest stock level per center and product, flagging those below their reorder point.

    State is one row per center and product. ``partitions`` must not change once the table exists.
    """
    key = ["dc_id", "product_id"]
    latest_snapshot = F.max(struct("snapshot_date", "on_hand_qty", "reorder_point"))
    below_reorder = is_below_reorder(
        col("latest.on_hand_qty"), col("latest.reorder_point")
    )
    positions = (
        stream_silver(warehouse, INVENTORY)
        .dropna(subset=list(INVENTORY.key))
        .groupBy(*key)
        .agg(latest_snapshot.alias("latest"))
        .select(
            *key, "latest.*", coalesce(below_reorder, lit(False)).alias("alert_open")
        )
    )
    partition_expr = pmod(xxhash64("dc_id"), lit(partitions))
    comment = "The latest stock of each product at each center."
    monitor_warehouse = _open_monitor_warehouse(warehouse, [INVENTORY], STOCK_POSITIONS)
    return _upsert_aggregates(
        monitor_warehouse, STOCK_POSITIONS, positions, key, partition_expr, comment
    )


def update_sae_windows(
    warehouse: Warehouse,
    batches: DataFrame,
    max_delay_days: int = 30,
    alert_at: int = 3,
) -> DataFrame:
    """Count events per product in sliding four-week windows, flagging those with ``alert_at`` or more serious events.

    Windows start every Monday. An event that landed more than ``max_delay_days`` after its report date goes
    to ``late_adverse_events`` and is not counted. Lateness is evaluated per row: a watermark would depend on
    micro-batch boundaries, and one future-dated report would make all others late. Each increment writes its
    partial counts per batch and week to its own partition, so replays do not double count. Products are
    joined at read time, so events that land before their batch are counted once the batch arrives.
    """
    monitor_warehouse = _open_monitor_warehouse(
        warehouse, [EVENTS], WEEKLY_COUNTS, LATE_EVENTS
    )
    counts_ddl = "batch_id string, monday date, events_total bigint, sae_total bigint"
    register_incremental_table(
        monitor_warehouse,
        WEEKLY_COUNTS,
        counts_ddl,
        "What each increment adds to the weekly event counts of batches.",
    )
    late_events_ddl = f"{to_ddl(EVENTS.columns)}, _valid_from timestamp"
    register_incremental_table(
        monitor_warehouse,
        LATE_EVENTS,
        late_events_ddl,
        "Events that landed too long after their report date.",
    )

    def process_batch(events: DataFrame, increment: int) -> None:
        is_late = datediff(utc_date("_valid_from"), "report_date") > max_delay_days
        monitor_warehouse.put_partition(
            LATE_EVENTS, events.filter(is_late), {INCREMENT_COLUMN: increment}
        )
        monitor_warehouse.put_partition(
            WEEKLY_COUNTS,
            _weekly_counts(events.filter(~is_late)),
            {INCREMENT_COLUMN: increment},
        )

    events = stream_silver(warehouse, EVENTS).select(*EVENTS.columns, "_valid_from")
    run_available_now(
        events.writeStream.foreachBatch(process_batch), monitor_warehouse, WEEKLY_COUNTS
    )
    windows = _window_counts(monitor_warehouse[WEEKLY_COUNTS], batches).withColumn(
        "is_alert", col("sae_total") >= alert_at
    )
    return warehouse.overwrite(
        WINDOW_ALERTS,
        windows,
        "Events of each product in four-week windows, with alerts.",
    )


def update_excursion_matches(warehouse: Warehouse, within_days: int = 60) -> DataFrame:
    """Match excursion shipments to events for the same batch and site reported up to ``within_days`` after receipt.

    Either side may arrive first and arbitrarily late, so join state can never be evicted. Both sides are therefore
    kept in a table instead of a state store, and each increment computes only the matches involving new rows.
    """
    history_ddl = "batch_id string, site_id string, day date, shipment_id string, event_id string, severity string"
    monitor_warehouse = _open_monitor_warehouse(
        warehouse, [SHIPMENTS, EVENTS], EXCURSION_WATCH, EXCURSION_MATCHES
    )
    comment = "Excursion receipts and events seen so far."
    history = BucketedHistory.open(
        monitor_warehouse,
        EXCURSION_WATCH,
        history_ddl,
        ["batch_id", "site_id"],
        comment,
    )
    ids_ddl = "event_id string, shipment_id string, batch_id string, site_id string"
    matches_ddl = f"{ids_ddl}, severity string, days_since_receipt int"
    register_incremental_table(
        monitor_warehouse,
        EXCURSION_MATCHES,
        matches_ddl,
        "Events reported soon after an excursion was received.",
    )

    def process_batch(batch_df: DataFrame, increment: int) -> None:
        # Use concurrent writers to avoid sorting rows by bucket. This only affects the stream's own session.
        batch_df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "4")
        history.put(batch_df, increment)
        new_df = monitor_warehouse[EXCURSION_WATCH].filter(
            col(INCREMENT_COLUMN) == increment
        )
        matches = [_join_events_to_receipts(new_df, new_df, within_days)]
        if increment > 0:
            history_df = materialize(history.meeting(new_df, increment))
            matches += [
                _join_events_to_receipts(new_df, history_df, within_days),
                _join_events_to_receipts(history_df, new_df, within_days),
            ]
        monitor_warehouse.put_partition(
            EXCURSION_MATCHES, union_by_name(matches), {INCREMENT_COLUMN: increment}
        )

    excursions = stream_silver(warehouse, SHIPMENTS).filter(
        "temperature_excursion_flag"
    )
    receipts = excursions.select(
        "batch_id", "site_id", col("received_date").alias("day"), "shipment_id"
    )
    reports = stream_silver(warehouse, EVENTS).select(
        "batch_id", "site_id", col("report_date").alias("day"), "event_id", "severity"
    )
    combined_df = union_by_name([receipts, reports]).dropna(
        subset=["batch_id", "site_id", "day"]
    )
    run_available_now(
        combined_df.writeStream.foreachBatch(process_batch),
        monitor_warehouse,
        EXCURSION_MATCHES,
    )
    return warehouse[EXCURSION_MATCHES].drop(INCREMENT_COLUMN)


def update_all_monitors(warehouse: Warehouse) -> None:
    """Update all four monitors concurrently from the warehouse's silver tables."""
    updates = [
        update_supply_chain_kpis,
        update_stock_positions,
        partial(update_sae_windows, batches=warehouse[BATCHES.silver_table]),
        update_excursion_matches,
    ]
    run_concurrently(warehouse.spark, lambda update: update(warehouse), updates)


def supply_chain_kpis(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load new shipments into silver and update the monthly supply chain KPIs."""
    return update_supply_chain_kpis(
        _load_silver_feeds(spark, folder, warehouse, SHIPMENTS)
    )


def reorder_alerts(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load new inventory snapshots, which may be out of order, and update stock positions and reorder alerts."""
    return update_stock_positions(
        _load_silver_feeds(spark, folder, warehouse, INVENTORY)
    )


def sae_window_alerts(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load new adverse events and flag products with several serious events within four weeks."""
    batches = DerivedTables(spark, folder)["fact_batch_release"]
    return update_sae_windows(
        _load_silver_feeds(spark, folder, warehouse, EVENTS), batches
    )


def excursion_event_matches(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load new shipments and adverse events, and find events reported after a temperature excursion."""
    return update_excursion_matches(
        _load_silver_feeds(spark, folder, warehouse, SHIPMENTS, EVENTS)
    )


def _load_silver_feeds(
    spark: SparkSession, folder: str, warehouse: Warehouse | None, *feeds: Feed
) -> Warehouse:
    warehouse = warehouse or Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda feed: update_silver(
            warehouse, feed, stream_landed(spark, folder, feed.name)
        ),
        feeds,
    )
    return warehouse


def _open_monitor_warehouse(
    warehouse: Warehouse, feeds: Sequence[Feed], *tables: str
) -> Warehouse:
    """Return the warehouse that holds the tables and checkpoints for a monitor of ``feeds``.

    Monitors cannot retract rows. If silver partitions have been replaced, e.g. because a delivery was withdrawn,
    the monitor is rebuilt under a new root named by a hash of the replacement paths.
    """
    replacement_paths = [
        folder
        for feed in feeds
        for folder in warehouse.replaced_partitions(feed.silver_table).values()
    ]
    if not replacement_paths:
        return warehouse
    restart_dir = f"_restarts/{hashlib.sha1(' '.join(sorted(replacement_paths)).encode()).hexdigest()}"
    for table in tables:
        if table in warehouse and restart_dir not in warehouse.location(table):
            warehouse.drop(table)
    return replace(warehouse, root=f"{warehouse.root}/{restart_dir}")


def _upsert_aggregates(
    warehouse: Warehouse,
    table: str,
    aggregates: DataFrame,
    key: Sequence[str],
    partition_expr: Column,
    comment: str,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation. Rows hold running totals, so replays are idempotent."""
    warehouse.declare(
        table,
        aggregates.withColumn(_PARTITION_COLUMN, partition_expr).schema,
        comment,
        partition_by=[_PARTITION_COLUMN],
    )

    def upsert_batch(batch_df: DataFrame, _increment: int) -> None:
        upsert(
            warehouse,
            table,
            batch_df.withColumn(_PARTITION_COLUMN, partition_expr),
            key,
            _PARTITION_COLUMN,
        )

    run_available_now(
        aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        warehouse,
        table,
        stateful=True,
    )
    return warehouse[table].drop(_PARTITION_COLUMN)


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("events_total", "sae_total")]


def _weekly_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("batch_id", trunc("report_date", "week").alias("monday")).agg(
        count("*").alias("events_total"),
        count_if(is_serious(col("severity"))).alias("sae_total"),
    )


def _window_counts(weekly_counts: DataFrame, batches: DataFrame) -> DataFrame:
    """Roll up weekly batch counts into sliding four-week windows per product."""
    window_starts = array(*(date_sub("monday", 7 * weeks) for weeks in range(4)))
    counts_with_product = with_product_id(
        weekly_counts, batches.dropna(subset=["product_id"]), "inner"
    )
    return (
        counts_with_product.withColumn("window_start", explode(window_starts))
        .groupBy("product_id", "window_start")
        .agg(*_summed_counts())
    )


def _join_events_to_receipts(
    reports: DataFrame, receipts: DataFrame, within_days: int
) -> DataFrame:
    """Range join events to receipts by batch and site, using time bins to limit fan-out at high-volume sites."""
    time_bin = floor(unix_date("day") / (within_days + 1))
    events = reports.dropna(subset=["event_id"]).select(
        "batch_id",
        "site_id",
        "event_id",
        "severity",
        col("day").alias("reported"),
        time_bin.alias("period"),
    )
    shipments = receipts.dropna(subset=["shipment_id"]).select(
        "batch_id",
        "site_id",
        "shipment_id",
        col("day").alias("received"),
        explode(array(time_bin, time_bin + 1)).alias("period"),
    )
    days_since_receipt = datediff("reported", "received")
    return (
        events.join(shipments, ["batch_id", "site_id", "period"])
        .filter(days_since_receipt.between(0, within_days))
        .select(
            "event_id",
            "shipment_id",
            "batch_id",
            "site_id",
            "severity",
            days_since_receipt.alias("days_since_receipt"),
        )
    )
