"""Tests for each job's boundary cases, using a small synthetic supply chain with hand-calculated results."""

from datetime import date
from math import exp, sqrt

import pytest

from lotline.analytics import batches, inventory, safety
from lotline.erp.master import reconcile_with_manufacturing
from lotline.feeds import (
    BATCHES,
    CENTERS,
    EVENTS,
    INVENTORY,
    PRODUCTS,
    SHIPMENTS,
    SITES,
)
from lotline.serving.dashboard import cold_chain_by_season
from tests.support import add_lines, assert_same_rows, collect_sorted

LINES = {
    SITES: ["T1,,,Boreal"],
    PRODUCTS: ["P1,,,Patch"],
    CENTERS: ["D1,,,,200", "D2,,,,0"],
    BATCHES: [
        "B1,P1,2025-12-01,2026-03-31,100,Released,2026-01-01",
        "B2,P1,,,10,Rejected",
        "B3,P2,,,,Released",
    ],
    SHIPMENTS: [
        "S1,B1,D1,T1,2025-12-31,2026-01-02,10,,False",
        "S2,B1,D1,T1,2026-01-01,2026-01-10,20,,True",
        "S3,B1,D1,T1,2026-03-31,2026-01-10,30,,False",
        "S4,B1,D1,,2026-04-01,,50,,True",
        "S5,B2,D2,T2,,2026-01-05,20",
        "S6,B3,D2,T2,2026-01-01,2026-01-05,5,,False",
    ],
    EVENTS: [
        "E1,B1,T1,2026-01-02,Mild,Rash,30-44,F",
        "E2,B1,T1,2026-01-09,SAE,Rash,30-44,F,True",
        "E3,B1,T1,2026-01-16,Mild,Rash,30-44,F",
        "E4,B1,T1,2026-01-24,Mild,Rash,30-44,F",
        "E5,B1,T2,2026-01-08,SAE,Fever",
        "E6,B2,T2,2026-01-04,Mild,,30-44,F",
        "E7,B3,T2,2026-01-05,Mild,Rash,30-44",
        "E8,B3,T2,,Mild,Cough,30-44",
    ],
    INVENTORY: [
        "2026-03-01,D1,P1,9,10",
        "2026-03-05,D1,P1,0,10",
        "2026-03-06,D1,P1,10,10",
        "2026-03-31,D1,P1,5,10",
        "2026-03-05,D1,P2,40",
        "2026-03-05,D2,P1,7,7",
    ],
}
# All rows land on 24 January: 15 days after E2's report date and 16 days after E5's.
LANDING_DAY = 23


def march(day):
    return date(2026, 3, day)


EXPECTED = {
    batches.recall_trace: [
        ("B1", "T1", "P1", "Released", 2, 1, 3, 60, march(31)),
        ("B1", None, "P1", "Released", 2, 0, 1, 50, date(2026, 4, 1)),
        ("B2", "T2", "P1", "Rejected", 0, 0, 1, 20, None),
    ],
    batches.accountability: [
        ("B1", "P1", "Released", 4, 110, -10, 1, 1, 2, 5, 2),
        ("B2", "P1", "Rejected", 1, 20, -10, 0, 0, 0, 1, 0),
        ("B3", "P2", "Released", 1, 5, None, 0, 0, 0, 2, 0),
    ],
    safety.last_shipment_before_event: [
        ("E1", "Mild", "S1", False, 0),
        ("E2", "SAE", "S1", False, 7),
        ("E3", "Mild", "S2", True, 6),
        ("E4", "Mild", "S2", True, 14),
        ("E5", "SAE", None, None, None),
        ("E6", "Mild", None, None, None),
        ("E7", "Mild", "S6", False, 0),
        ("E8", "Mild", None, None, None),
    ],
    safety.reporting_ratios: [
        ("P1", "Rash", 4, 5, 5, 1.6, 1.6 * exp(-1.96 * sqrt(0.55))),
        ("P1", "Fever", 1, 5, 1, None, None),
        ("P2", "Rash", 1, 2, 5, 0.625, 0.625 * exp(-1.96 * sqrt(0.55))),
        ("P2", "Cough", 1, 2, 1, None, None),
    ],
    safety.duplicate_cases: [
        ("E1", "E1", 3, True),
        ("E2", "E1", 3, True),
        ("E3", "E1", 3, True),
    ],
    safety.reporting_timeliness: [("T1", 1, 0, 0, 15, 0), ("T2", 1, 1, 0, 16, 1)],
    safety.batch_outliers: [
        (
            "B1",
            "P1",
            60,
            5,
            2,
            500_000 / 60,
            3.0,
            5 / 3,
            5 / 3 * exp(-1.96 * sqrt(1.2)),
        ),
        ("B2", "P1", 20, 1, 0, 5000.0, 5 / 3, 0.6, 0.6 * exp(-1.96 * sqrt(1.2))),
        ("B3", "P2", 5, 2, 0, 40_000.0, None, None, None),
    ],
    inventory.shortage_episodes: [
        ("D1", "P1", march(1), march(5), 2, 1, 0, march(6)),
        ("D1", "P1", march(31), march(31), 1, 0, 5, None),
    ],
    inventory.days_of_cover: [
        ("D1", "P1", march(31), 5, 50, 9.0),
        ("D1", "P2", march(5), 40, 0, None),
        ("D2", "P1", march(5), 7, 0, None),
    ],
    inventory.capacity_utilization: [
        ("D1", march(1), 9, 1, 0, 0.045),
        ("D1", march(5), 40, 2, 0, 0.2),
        ("D1", march(6), 50, 1, 1, 0.25),
        ("D1", march(31), 45, 1, 1, 0.225),
        ("D2", march(5), 7, 1, 0, None),
    ],
    cold_chain_by_season: [
        ("Patch", "Boreal", 4, 0.0),
        ("Patch", "Boreal", 1, 0.5),
        ("Patch", None, 2, 1.0),
        ("Patch", None, None, None),
        (None, None, 1, 0.0),
    ],
    reconcile_with_manufacturing: [
        ("B1", "mes_only", None),
        ("B2", "mismatch", "batch_size_units,qc_status"),
        ("B3", "match", None),
        ("B4", "erp_only", None),
    ],
}


@pytest.fixture(scope="module")
def supply_chain(tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for feed, lines in LINES.items():
        add_lines(
            folder,
            feed.name,
            [dict(zip(feed.columns, line.split(","))) for line in lines],
            LANDING_DAY,
        )
    erp_rows = [
        ("B2", "P1", "Rejected"),
        ("B2", "P1", ""),
        ("B3", "P2", "Released"),
        ("B4", None, None),
    ]
    add_lines(
        folder,
        "erp_batch_master",
        [dict(zip(["batch_id", "product_id", "qc_status"], row)) for row in erp_rows],
    )
    return str(folder)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_calculated_rows(spark, supply_chain, job):
    assert_same_rows(collect_sorted(job(spark, supply_chain)), EXPECTED[job])
