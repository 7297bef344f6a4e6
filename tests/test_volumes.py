"""Tests for shuffle and storage volume, in total and per task. All test data is synthetic."""

import random
from datetime import date

import pytest

from lotline import session
from lotline.analytics import distribution
from lotline.feeds import FEEDS, SHIPMENTS
from lotline.gold.publish import fact_shipment
from lotline.operators import sieve
from lotline.operators.dedup import first_per_key, first_per_key_in_place
from lotline.operators.frames import create_literal_df
from lotline.operators.similarity import find_fuzzy_matches
from lotline.session import MAX_SPLIT_BYTES
from lotline.silver.audit import row_accounting
from lotline.silver.cleaning import shipments_rules_first
from lotline.sources.landed import read_landed
from lotline.streaming import monitors
from lotline.streaming.silver import silver_shipments
from tests.support import (
    add_lines,
    measure_max_task_shuffle_rows,
    measure_shuffle_bytes,
    collect_sorted,
)

NUM_LINES = 2000
NOISE_BYTES = 500
SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


def add_wide_shipments(folder):
    """Add shipments with incompressible carrier values, plus a few duplicate keys on the next day."""
    rng = random.Random(1)
    common_fields = {"batch_id": "B1", "quantity_units": "1"}
    rows = [
        {
            "shipment_id": f"S{n}",
            "ship_date": f"2025-{rng.randint(1, 12):02}-01",
            "carrier": rng.randbytes(NOISE_BYTES).hex(),
            **common_fields,
        }
        for n in range(NUM_LINES)
    ]
    add_lines(folder, SHIPMENTS.name, rows)
    add_lines(
        folder,
        SHIPMENTS.name,
        [row | {"quantity_units": "2"} for row in rows[:10]],
        day=1,
    )


def assert_minimal_shuffle(spark, job):
    assert measure_shuffle_bytes(spark, job) < NUM_LINES * NOISE_BYTES / 4


def test_bloom_anti_join_does_not_shuffle_unmatched_rows(spark, configure, folder):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    add_wide_shipments(folder)
    landed_df = read_landed(spark, folder, SHIPMENTS.name)
    unmatched_df = sieve.bloom_anti_join(
        landed_df,
        landed_df.filter("quantity_units = '2'").select("shipment_id"),
        SHIPMENTS.key,
    )
    assert_minimal_shuffle(spark, unmatched_df.collect)
    assert collect_sorted(unmatched_df, "shipment_id") == sorted(
        (f"S{n}",) for n in range(10, NUM_LINES)
    )


@pytest.mark.parametrize("word_bits", [1, 6, 20])
def test_bloom_filter_saturation_does_not_affect_results(spark, monkeypatch, word_bits):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    df = spark.range(3000).selectExpr(
        "id", "nullif(id % 2400, 0) AS a", "nullif(id % 3, 0) AS b"
    )
    key_columns = ["a", "b"]
    assert collect_sorted(
        first_per_key_in_place(df, key_columns, ["id"])
    ) == collect_sorted(first_per_key(df, key_columns, ["id"]))
    keys_df = df.filter("id < 500").select(*key_columns)
    assert collect_sorted(
        sieve.bloom_anti_join(df, keys_df, key_columns), "id"
    ) == collect_sorted(df.join(keys_df, key_columns, "left_anti"), "id")


def test_silver_shuffles_only_rows_with_duplicate_keys(spark, warehouse, folder):
    add_wide_shipments(folder)
    assert_minimal_shuffle(spark, lambda: silver_shipments(spark, folder, warehouse))
    assert (
        collect_sorted(warehouse[SHIPMENTS.silver_table], "quantity_units")
        == [(1,)] * NUM_LINES
    )


def test_fact_files_are_sorted_by_date_without_shuffle(spark, warehouse, folder):
    add_wide_shipments(folder)
    silver_shipments(spark, folder, warehouse)
    assert (
        measure_shuffle_bytes(spark, lambda: fact_shipment(spark, warehouse, warehouse))
        == 0
    )
    dates_per_file = [
        spark.read.parquet(file).select("ship_date").collect()
        for file in warehouse["fact_shipment"].inputFiles()
    ]
    assert sum(map(len, dates_per_file)) == NUM_LINES
    assert all(dates == sorted(dates) for dates in dates_per_file)


def test_publishing_from_landed_data_shuffles_only_rows_with_duplicate_keys(
    spark, warehouse, folder
):
    add_wide_shipments(folder)
    assert_minimal_shuffle(spark, lambda: fact_shipment(spark, folder, warehouse))
    assert (
        collect_sorted(warehouse["fact_shipment"], "quantity_units")
        == [(1,)] * NUM_LINES
    )


def test_fuzzy_matching_does_not_shuffle_unmatched_signatures(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, matches = random.Random(2), []
    names = [rng.randbytes(20).hex() for _ in range(NUM_LINES // 2)]
    input_dfs = [
        create_literal_df(
            spark, [("x", name) for name in input_names], "country string, name string"
        )
        for input_names in (names, [f"{names[0]}s"])
    ]
    assert_minimal_shuffle(
        spark,
        lambda: matches.extend(
            collect_sorted(find_fuzzy_matches(*input_dfs, "country", "name"))
        ),
    )
    assert matches == [("x", names[0], f"{names[0]}s", 1)]


def test_large_landed_table_is_read_with_more_partitions_than_cores(
    spark, configure, folder
):
    configure({SPLIT_SIZE_KEY: "128m", "spark.sql.files.minPartitionNum": "1"})
    rng = random.Random(3)
    for _ in range(3):
        add_lines(
            folder,
            SHIPMENTS.name,
            [
                {"carrier": rng.randbytes(MAX_SPLIT_BYTES >> 8).hex()}
                for _ in range(100)
            ],
        )
    assert read_landed(spark, folder, SHIPMENTS.name).rdd.getNumPartitions() == 3


@pytest.mark.parametrize("size", ["1MB", "64k", "1000", "1000b"])
def test_smaller_configured_split_size_is_preserved(spark, configure, empty, size):
    configure({SPLIT_SIZE_KEY: size})
    read_landed(spark, empty, SHIPMENTS.name)
    assert spark.conf.get(SPLIT_SIZE_KEY) == size


@pytest.mark.parametrize(
    "job",
    [
        fact_shipment,
        silver_shipments,
        monitors.excursion_event_matches,
        shipments_rules_first,
        distribution.transit_percentiles,
        row_accounting,
        monitors.supply_chain_kpis,
        distribution.product_reach,
    ],
)
def test_jobs_that_sort_input_cap_split_size(spark, configure, empty, job):
    configure({SPLIT_SIZE_KEY: "128m"})
    assert job(spark, empty).sparkSession.conf.get(SPLIT_SIZE_KEY) == str(
        MAX_SPLIT_BYTES
    )


@pytest.mark.parametrize(
    "job",
    [
        monitors.excursion_event_matches,
        shipments_rules_first,
        distribution.transit_percentiles,
        row_accounting,
        monitors.supply_chain_kpis,
        distribution.product_reach,
    ],
)
def test_shuffle_rows_per_task_stay_bounded_as_input_grows(
    spark, configure, monkeypatch, folder, job
):
    monkeypatch.setattr(session, "MAX_SPLIT_BYTES", 8 << 10)
    configure(
        {
            SPLIT_SIZE_KEY: "128m",
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    common_fields = {
        "batch_id": "B1",
        "quantity_units": "1",
        "ship_date": "2025-01-01",
        "received_date": "2025-01-03",
    }
    for feed in FEEDS:
        add_lines(folder, feed.name, [])
    for day in range(2):
        add_lines(
            folder,
            SHIPMENTS.name,
            [{"shipment_id": f"S{day}-{n}", **common_fields} for n in range(NUM_LINES)],
            day,
        )
        assert (
            0
            < measure_max_task_shuffle_rows(spark, lambda: job(spark, folder).collect())
            < 0.7 * NUM_LINES
        )


def assert_sorts_only_duplicate_keys(spark, folder, job, *columns):
    """Run a job on wide rows of received shipments, assert minimal shuffle, and return the given result columns."""
    rng, result_rows = random.Random(4), []
    common_fields = {
        "batch_id": "B1",
        "quantity_units": "1",
        "ship_date": "2025-01-01",
        "received_date": "2025-01-03",
    }
    rows = [
        {
            "shipment_id": f"S{n}",
            "source_file": rng.randbytes(NOISE_BYTES).hex(),
            **common_fields,
        }
        for n in range(NUM_LINES)
    ]
    for feed in FEEDS:
        add_lines(folder, feed.name, rows if feed is SHIPMENTS else [])
    add_lines(
        folder,
        SHIPMENTS.name,
        [*rows[:3], *(row | {"ship_date": "2024-01-01"} for row in rows[:50])],
        day=1,
    )
    assert_minimal_shuffle(
        spark, lambda: result_rows.extend(collect_sorted(job(spark, folder), *columns))
    )
    return result_rows


def test_rules_first_cleaning_sorts_only_rows_with_duplicate_keys(spark, folder):
    actual = assert_sorts_only_duplicate_keys(
        spark, folder, shipments_rules_first, "ship_date", "recovered"
    )
    assert actual == [(date(2025, 1, 1), False)] * NUM_LINES


def test_transit_percentiles_sorts_only_rows_with_duplicate_keys(spark, folder):
    actual = assert_sorts_only_duplicate_keys(
        spark, folder, distribution.transit_percentiles
    )
    assert actual == [(None, None, NUM_LINES, 2, 2, 2)]


def test_row_accounting_sorts_only_rows_with_duplicate_keys(spark, folder):
    actual = assert_sorts_only_duplicate_keys(spark, folder, row_accounting)
    assert [row for row in actual if any(row[1:])] == [
        (SHIPMENTS.name, NUM_LINES + 53, NUM_LINES, 0, 3, 50)
    ]


def test_product_reach_sorts_only_rows_with_duplicate_keys(spark, folder):
    actual = assert_sorts_only_duplicate_keys(spark, folder, distribution.product_reach)
    assert actual == [
        ("all", None, None, NUM_LINES, 0, 0, 1),
        ("year", None, 2025, NUM_LINES, 0, 0, 1),
    ]
