"""End-to-end tests for the daily job, from CSV ingestion to export. People and places are fictional."""

from pathlib import Path

import pytest

from lotline.cli import main
from lotline.feeds import (
    BATCHES,
    CENTERS,
    EVENTS,
    INVENTORY,
    PRODUCTS,
    SHIPMENTS,
    SITES,
)
from lotline.quality.status import check_status, logged_scorecard
from lotline.serving.reports import worst_sae_with_release_lag
from lotline.streaming.monitors import STOCK_POSITIONS
from lotline.warehouse import generate_scratch_schema_name
from tests.support import add_csv, collect_sorted

VALID_LINES = {
    SITES: ["T1,North Clinic,Velmarra,Boreal,Virology,Ada Example,2024-01-01,Active"],
    PRODUCTS: ["P1,Examplin,0000-0000,Patch,20,Virology,True"],
    CENTERS: ["D1,Depot,Velmarra,Boreal,1000"],
    BATCHES: ["B1,P1,2026-10-01,2028-10-01,500,Released,2026-10-15"],
    SHIPMENTS: ["S1,B1,D1,T1,2026-10-16,2026-10-19,40,Air,False"] * 2,
    EVENTS: [
        "E1,B1,T1,2026-10-25,SAE,Rash,30-44,F,True",
        "E2,B1,T1,2026-10-26,Mild,Rash,75+,M,False",
    ],
    INVENTORY: ["2026-10-30,D1,P1,900,1000"],
}
BRONZE_ROWS = 9
SILVER_ROWS = 8
GOLD_ROWS = 1461 + 8 + 3


def write_landing_files(folder, lines_by_feed):
    for feed, lines in lines_by_feed.items():
        add_csv(
            f"{folder}/landing",
            feed.name,
            [list(feed.columns), *(line.split(",") for line in lines)],
        )


def test_cli_runs_each_task_and_reports_failed_check(spark, configure, folder, capsys):
    configure({"spark.sql.session.timeZone": "UTC"})
    warehouse_args = [
        "--schema",
        generate_scratch_schema_name(),
        "--warehouse-root",
        f"{folder}/tables",
    ]
    landing_args = ["--landing-root", f"{folder}/landing"]
    export_args = ["--export-root", f"{folder}/export"]
    write_landing_files(folder, {**VALID_LINES, INVENTORY: []})
    assert main(["daily", *warehouse_args, *landing_args, *export_args]) == 1
    assert "skipped" in capsys.readouterr().out
    assert not Path(folder, "export").exists()

    write_landing_files(folder, {INVENTORY: VALID_LINES[INVENTORY]})
    for command in (
        ["refresh", *landing_args, "--extend-facts"],
        ["check"],
        ["govern", "--admins", "ada"],
        ["export", *export_args, "--for-viewers"],
        ["monitor"],
        [
            "report",
            "worst_sae_with_release_lag",
            "--as-of",
            "2026-12-01",
            "--output",
            f"{folder}/worst",
        ],
        [
            "measure",
            "sae_rate",
            "--by",
            "dim_site.region",
            "--severities",
            "SAE",
            "--output",
            f"{folder}/rate",
        ],
    ):
        assert main([*command, *warehouse_args]) == 0
    assert (
        spark.read.parquet(f"{folder}/export/fact_shipment").columns[-1]
        == "transit_days"
    )
    assert collect_sorted(
        spark.table(f"{warehouse_args[1]}.{STOCK_POSITIONS}"),
        "product_id",
        "alert_open",
    ) == [("P1", True)]
    assert collect_sorted(
        spark.read.parquet(f"{folder}/worst"), "product_id", "sae_rate_pct"
    ) == [("P1", 50.0)]
    assert collect_sorted(spark.read.parquet(f"{folder}/rate")) == [("Boreal", 1.0)]
    assert collect_sorted(
        spark.read.parquet(f"{folder}/export/dim_site"), "principal_investigator"
    ) == [("REDACTED",)]
