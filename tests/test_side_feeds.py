"""Tests for ingesting ERP extracts and registry responses. Malformed lines and documents are synthetic."""

import json
import os
from datetime import date
from pathlib import Path

import pytest

from lotline.cli import main
from lotline.definitions import load_definition
from lotline.erp import legacy, master
from lotline.registry.landing import land_documents, read_documents, read_responses
from lotline.registry.sites import match_misspelled_facilities
from lotline.registry.studies import UNUSABLE_DOCUMENTS, registry_studies
from lotline.sources.files import read_numbered_lines
from lotline.sources.landed import split_into_deliveries, read_landed
from lotline.streaming.silver import silver_batches
from tests.support import (
    add_lines,
    assert_matches_sql,
    edit_distance,
    sort_rows,
    landing_timestamp,
    run_sql,
    collect_sorted,
)

VALID_LINE = "B1,P1,2020-01-01,2022-01-01,5,Released,"


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, folder):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    for file_name in ("a.csv", "b.csv", "a.csv.bak"):
        Path(folder, file_name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 1001))
        )
    lines_df = read_numbered_lines(spark, folder, "*.csv")
    assert collect_sorted(lines_df, "line_no", "line_text") == sort_rows(
        [(line_no, str(line_no)) for line_no in range(1, 1001)] * 2
    )


def test_invalid_legacy_lines_are_quarantined_with_reason(spark, warehouse, folder):
    lines = [
        VALID_LINE,
        "B2,P1",
        VALID_LINE.replace("5", "five"),
        "B" * 30 + VALID_LINE,
    ]
    add_lines(folder, "erp_legacy_lines", [{"line_text": line} for line in lines])
    assert collect_sorted(
        legacy.load_legacy_extract(spark, folder, warehouse), "batch_id"
    ) == [("B1",)]
    assert collect_sorted(
        warehouse[legacy.REJECTS_TABLE], "source_file", "line_no", "problem"
    ) == [
        ("0000.csv", 3, "not 7 well-formed fields"),
        ("0000.csv", 4, "batch_size_units is no valid int"),
        ("0000.csv", 5, "batch_id is too long"),
    ]


def test_legacy_load_logs_when_no_file_matches(spark, folder, caplog):
    add_lines(
        folder,
        "erp_legacy_lines",
        [{"line_text": VALID_LINE, "source_file": "seed.CSV"}],
    )
    assert legacy.load_legacy_extract(spark, folder).isEmpty()
    assert "matches *.csv" in caplog.text


def test_batch_master_merge_is_order_independent_and_idempotent(
    spark, messy, warehouse
):
    early_df, middle_df, late_df = split_into_deliveries(
        read_landed(spark, messy, "erp_batch_master"),
        [landing_timestamp(0), landing_timestamp(304)],
    )
    for extract_df in (middle_df, late_df, early_df):
        master.merge_extract(warehouse, extract_df)
    original_files = set(warehouse[master.BATCH_MASTER_TABLE].inputFiles())
    current_df = master.current_batch_master(spark, messy, warehouse)
    assert_matches_sql(current_df, load_definition("current_batch_master"), messy)
    assert set(current_df.inputFiles()) == original_files


def test_same_day_landings_are_preserved_and_replay_is_idempotent(spark, folder):
    add_lines(folder, "clinical_registry", [{"doc": "first"}, {"doc": "same"}], day=0)
    add_lines(
        folder,
        "clinical_registry",
        [{"doc": "same"}, {"doc": "same"}, {"doc": ""}],
        day=0.5,
    )
    morning_df, noon_df = split_into_deliveries(
        read_landed(spark, folder, "clinical_registry"), [landing_timestamp(0.25)]
    )
    for delivery_df in (morning_df, noon_df, morning_df):
        land_documents(delivery_df, folder)
    assert collect_sorted(read_documents(spark, folder)) == [
        (date(2026, 1, 1), "first"),
        *[(date(2026, 1, 1), "same")] * 3,
    ]
    noon_responses_df = read_responses(spark, folder).filter("source_file = '0001.csv'")
    assert collect_sorted(noon_responses_df, "line_no", "doc") == [
        (2, "same"),
        (3, "same"),
        (4, None),
    ]


def test_response_with_duplicate_json_keys_is_parsed(spark, folder):
    add_lines(
        folder,
        "clinical_registry",
        [{"doc": '{"studies": [{"studyId": "R1"}], "x": 1, "x": 2}'}],
    )
    assert collect_sorted(registry_studies(spark.newSession(), folder), "study_id") == [
        ("R1",)
    ]


def test_skewed_date_partition_of_identical_documents_is_written_by_multiple_tasks(
    spark, folder
):
    day_expr = "IF(id % 3 = 0, 0, id % 20)"
    responses_df = spark.range(9000, numPartitions=8).selectExpr(
        "'{}' AS doc", f"timestamp({day_expr} * 86400) AS landed_ts"
    )
    land_documents(
        responses_df.selectExpr("*", "'page' AS source_file", "1L AS line_no"), folder
    )
    documents_df = read_documents(spark, folder)
    assert documents_df.count() == 9000
    assert sum("1970-01-01" in file for file in documents_df.inputFiles()) >= 3


def test_downloaded_response_lands_as_single_line_under_modification_date(
    spark, folder
):
    response_path = Path(folder, "downloads", "page.json")
    response_path.parent.mkdir()
    response_path.write_text('{\n"studies": []}')
    os.utime(response_path, (0, landing_timestamp(3.5).timestamp()))
    assert (
        main(
            [
                "land-registry",
                "--downloads",
                str(response_path.parent),
                "--landing-root",
                folder,
            ]
        )
        == 0
    )
    assert collect_sorted(read_documents(spark, folder)) == [
        (date(2026, 1, 4), '{ "studies": []}')
    ]


def test_invalid_responses_are_quarantined(spark, warehouse, folder):
    valid_doc = '{"studies": [{"studyId": "R1"}]}'
    documents = [
        valid_doc,
        '{"studies": []}',
        valid_doc[:-1],
        f"{valid_doc}]",
        None,
        '{"studies": "none"}',
    ]
    add_lines(folder, "clinical_registry", [{"doc": doc} for doc in documents])
    assert collect_sorted(
        registry_studies(spark, folder, warehouse), "study_id", "times_seen"
    ) == [("R1", 1)]
    assert (
        collect_sorted(warehouse[UNUSABLE_DOCUMENTS], "line_no", "doc")
        == list(enumerate(documents, start=2))[2:]
    )


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_misspelled_facilities_match_brute_force_comparison(spark, request, data):
    folder = request.getfixturevalue(data)
    sites = [
        (name, country, site_id)
        for site_id, _, name, country in run_sql(
            load_definition("site_places"), folder
        )[1]
        if name
    ]
    study_locations = {
        row[-2:]
        for row in run_sql(load_definition("study_places"), folder)[1]
        if all(row[-2:])
    }
    candidate_pairs = [
        (facility, country, site_id, edit_distance(facility, name))
        for facility, country in study_locations - {site[:2] for site in sites}
        for name, site_country, site_id in sites
        if site_country == country and abs(len(name) - len(facility)) <= 2
    ]
    expected = [pair for pair in candidate_pairs if pair[-1] <= 2]
    assert expected or data == "empty"
    assert collect_sorted(match_misspelled_facilities(spark, folder)) == sort_rows(
        expected
    )
