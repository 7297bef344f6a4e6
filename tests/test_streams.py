"""Tests that streaming results are unaffected by micro-batch boundaries, crashes and restarts."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotline.definitions import load_definition
from lotline.feeds import (
    ARRIVAL_ORDER_COLUMNS,
    BATCHES,
    EVENTS,
    INVENTORY,
    SHIPMENTS,
    SITES,
)
from lotline.sources.landed import read_landed
from lotline.streaming import monitors, silver
from lotline.streaming.recent_dedup import DEDUPLICATED_SHIPMENTS, shipment_lines_passed
from lotline.warehouse import Warehouse, generate_scratch_schema_name
from tests.support import (
    SMALL_CLUSTER_SETTINGS,
    add_lines,
    assert_matches_sql,
    get_executed_plan,
    delete_last_commit,
    collect_sorted,
    make_skewed_df,
)

NUM_DELIVERIES = 3

STREAMS = {
    "silver_sites": (silver.silver_sites, [SITES], SITES.silver_table),
    "silver_shipments": (silver.silver_shipments, [SHIPMENTS], SHIPMENTS.silver_table),
    "silver_inventory_snapshots": (
        silver.silver_inventory_snapshots,
        [INVENTORY],
        INVENTORY.silver_table,
    ),
    "live_supply_chain_kpis": (
        monitors.supply_chain_kpis,
        [SHIPMENTS],
        monitors.SUPPLY_CHAIN_KPIS,
    ),
    "live_stock_positions": (
        monitors.reorder_alerts,
        [INVENTORY],
        monitors.STOCK_POSITIONS,
    ),
    "sae_window_alerts": (
        monitors.sae_window_alerts,
        [BATCHES, EVENTS],
        monitors.WEEKLY_COUNTS,
    ),
    "excursion_event_matches": (
        monitors.excursion_event_matches,
        [SHIPMENTS, EVENTS],
        monitors.EXCURSION_MATCHES,
    ),
}


def read_lines_in_arrival_order(folder, feed):
    table = pq.read_table(Path(folder) / f"{feed.name}.parquet")
    return table.sort_by(
        [(column, "ascending") for column in ARRIVAL_ORDER_COLUMNS]
    ).to_pylist()


def shipment(shipment_id, quantity="5", **more):
    return {
        "shipment_id": shipment_id,
        "batch_id": "B1",
        "quantity_units": quantity,
        **more,
    }


@pytest.mark.parametrize("name", STREAMS)
def test_incremental_runs_with_crash_and_new_catalogs_match_batch_result(
    spark, messy, warehouse, folder, name
):
    job, feeds, last_stream = STREAMS[name]
    for delivery_index in range(NUM_DELIVERIES):
        for feed in feeds:
            rows = read_lines_in_arrival_order(messy, feed)
            start, end = (
                len(rows) * boundary // NUM_DELIVERIES
                for boundary in (delivery_index, delivery_index + 1)
            )
            add_lines(folder, feed.name, rows[start:end])
        result_df = job(
            spark,
            folder,
            Warehouse.open(spark, generate_scratch_schema_name(), warehouse.root),
        )
        if delivery_index == 1:
            for stream in {last_stream, feeds[-1].silver_table}:
                delete_last_commit(warehouse, stream)
    assert assert_matches_sql(result_df, load_definition(name), messy) > 0


def test_invalid_first_record_is_quarantined_and_still_suppresses_later_duplicates(
    spark, warehouse, folder
):
    reversed_dates = {"ship_date": "2026-01-05", "received_date": "2026-01-02"}
    add_lines(
        folder,
        SHIPMENTS.name,
        [shipment("S1", **reversed_dates), shipment("S2", "40 units"), shipment(None)],
    )
    silver.silver_shipments(spark, folder, warehouse)
    add_lines(
        folder,
        SHIPMENTS.name,
        [shipment("S1", "99"), shipment("S2"), shipment(""), shipment("S3")],
        day=900,
    )

    valid_df = silver.silver_shipments(spark, folder, warehouse)
    quarantined_df = warehouse[silver.quarantine_table(SHIPMENTS)]
    assert collect_sorted(valid_df, "shipment_id", "quantity_units") == [
        ("S1", 5),
        ("S3", 5),
    ]
    assert collect_sorted(
        quarantined_df, "shipment_id", "_raw.quantity_units", "_failed_rules"
    ) == [
        (None, "5", "received_after_shipped,valid_ids"),
        ("S2", "40 units", "positive_quantity,received_after_shipped"),
    ]
    assert collect_sorted(
        warehouse[silver.RULE_METRICS]
        .groupBy("rule_name", "action")
        .sum("rows_checked", "rows_failed")
    ) == [
        ("positive_quantity", "drop", 4, 1),
        ("received_after_shipped", "warn", 4, 4),
        ("valid_ids", "drop", 4, 1),
    ]
    assert warehouse.properties(SHIPMENTS.silver_table)["quality"] == "silver"


def test_run_without_new_files_writes_nothing(spark, warehouse, folder):
    add_lines(folder, SHIPMENTS.name, [shipment("S1")])
    original_files = silver.silver_shipments(spark, folder, warehouse).inputFiles()
    assert (
        silver.silver_shipments(spark, folder, warehouse).inputFiles() == original_files
    )


def test_events_more_than_thirty_days_late_are_routed_to_late_events_table(
    spark, warehouse, folder
):
    add_lines(
        folder,
        BATCHES.name,
        [{"batch_id": "B1", "product_id": "P1", "qc_status": "Released"}],
    )
    report_dates = {
        "E1": "2026-01-05",
        "E2": "2026-01-05",
        "E3": "2026-01-26",
        "late": "2026-01-04",
        "undated": None,
    }
    sae_fields = {"batch_id": "B1", "severity": "SAE"}
    events = [
        {"event_id": event_id, "report_date": day, **sae_fields}
        for event_id, day in report_dates.items()
    ]
    add_lines(folder, EVENTS.name, events, day=34)

    windows_df = monitors.sae_window_alerts(spark, folder, warehouse)
    assert collect_sorted(windows_df.filter("is_alert")) == [
        ("P1", date(2026, 1, 5), 3, 3, True)
    ]
    assert collect_sorted(warehouse[monitors.LATE_EVENTS], "event_id") == [("late",)]


def test_dedup_state_persists_across_restarts_and_evicts_expired_ids(
    spark, warehouse, folder
):
    def ingest_shipments(day, *shipment_ids):
        add_lines(folder, SHIPMENTS.name, map(shipment, shipment_ids), day)
        return dict(collect_sorted(shipment_lines_passed(spark, folder, warehouse)))

    assert ingest_shipments(0, "S1", *["hot"] * 2000, None, "") == {"S1": 1, "hot": 1}
    delete_last_commit(warehouse, DEDUPLICATED_SHIPMENTS)
    assert ingest_shipments(6.9, "S1", "hot", "S2") == {"S1": 1, "hot": 1, "S2": 1}
    ingest_shipments(40, "S3")
    assert ingest_shipments(41, "S1", "S3") == {"S1": 2, "hot": 1, "S2": 1, "S3": 1}
    assert ingest_shipments(20, "late", "late", "S3") == {
        "S1": 2,
        "hot": 1,
        "S2": 1,
        "S3": 1,
        "late": 1,
    }


def test_single_delivery_emits_each_id_exactly_once(spark, messy):
    expected_sql = "SELECT DISTINCT shipment_id, 1 AS lines_passed FROM shipments WHERE shipment_id <> ''"
    assert_matches_sql(shipment_lines_passed(spark, messy), expected_sql, messy)


def test_new_file_with_old_modification_time_is_ingested(spark, warehouse, folder):
    add_lines(folder, SHIPMENTS.name, [shipment("S1")])
    silver.silver_shipments(spark, folder, warehouse)
    add_lines(folder, SHIPMENTS.name, [shipment("S2")])
    os.utime(f"{folder}/{SHIPMENTS.name}.parquet/0001.parquet", (0, 1))
    assert collect_sorted(
        silver.silver_shipments(spark, folder, warehouse), "shipment_id"
    ) == [("S1",), ("S2",)]


def test_serious_events_trigger_alerts_once_batch_record_arrives(
    spark, warehouse, folder
):
    sae_fields = {"batch_id": "B1", "severity": "SAE", "report_date": "2026-01-01"}
    add_lines(
        folder, EVENTS.name, [{"event_id": f"E{i}", **sae_fields} for i in range(3)]
    )
    add_lines(folder, BATCHES.name, [])
    assert monitors.sae_window_alerts(spark, folder, warehouse).isEmpty()
    add_lines(
        folder,
        BATCHES.name,
        [{"batch_id": "B1", "product_id": "P1", "qc_status": "Released"}],
        day=1,
    )
    assert (
        collect_sorted(
            monitors.sae_window_alerts(spark, folder, warehouse),
            "sae_total",
            "is_alert",
        )
        == [(3, True)] * 4
    )


def test_excursion_match_uses_skew_join_for_hot_batch_and_site_key(spark, configure):
    configure(SMALL_CLUSTER_SETTINGS)
    join_key_exprs = ["string(key) AS batch_id", "string(key % 7) AS site_id"]
    events_df = make_skewed_df(spark, 200_000).selectExpr(
        *join_key_exprs,
        "DATE'2026-01-10' + int(id % 2) AS day",
        "hex(xxhash64(id)) AS event_id",
        "'SAE' AS severity",
    )
    shipment_keys_df = spark.range(1000).toDF("key")
    receipts_df = shipment_keys_df.selectExpr(
        *join_key_exprs, "DATE'2026-01-01' AS day", "string(key) AS shipment_id"
    )
    matches_df = monitors._join_events_to_receipts(events_df, receipts_df, 60)
    totals_df = matches_df.selectExpr(
        "count(*) AS pairs", "sum(days_since_receipt) AS days", "max(event_id)"
    )
    assert "skew=true" in get_executed_plan(totals_df)
    assert totals_df.first()[:2] == (200_000, 100_000 * (9 + 10))


def test_incremental_run_does_not_shuffle_or_sort_stored_keys(
    spark, configure, warehouse, folder
):
    add_lines(folder, SHIPMENTS.name, [shipment("S1"), shipment(None)])
    silver.silver_shipments(spark, folder, warehouse)
    add_lines(folder, SHIPMENTS.name, [shipment("S2")])
    for num_partitions in ("4", "16"):
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": num_partitions,
            }
        )
        new_df = silver.get_new_arrivals(
            warehouse, SHIPMENTS, read_landed(spark, folder, SHIPMENTS.name), 1
        )
        stored_keys_plan, scan, _ = (
            get_executed_plan(new_df)
            .partition("LeftSemi")[2]
            .partition("silver_shipments_keys")
        )
        assert (
            scan
            and "Exchange" not in stored_keys_plan
            and "Sort" not in stored_keys_plan
        )
        assert collect_sorted(new_df, "shipment_id") == [("S2",)]
