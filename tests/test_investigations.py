"""Investigation tests on cases small enough to verify by hand. The records are synthetic."""

import random
from datetime import date, timedelta

from lotline.analytics import corrections
from lotline.analytics.batches import expiry_write_offs
from lotline.feeds import BATCHES, EVENTS, FEEDS, SHIPMENTS
from lotline.quality.diagnostics import damaged_files
from tests.support import add_lines, collect_sorted

TODAY = date(2026, 6, 1)


def make_shipment(shipment_id, batch_id, day_offset, units, **extra_fields):
    dispatch_fields = {
        "ship_date": str(TODAY + timedelta(day_offset)),
        "quantity_units": str(units),
    }
    return {
        "shipment_id": shipment_id,
        "batch_id": batch_id,
        **dispatch_fields,
        **extra_fields,
    }


def test_severity_upgrades_lists_only_upgrades_still_in_effect(spark, folder):
    reports = {
        "raised": ["Mild", "SAE", "unreadable"],
        "taken back": ["Mild", "SAE", "Severe"],
        "sent again": ["Mild", "SAE", "Mild"],
        "known": ["SAE", "SAE"],
        "never in silver": ["unreadable", "SAE"],
    }
    add_lines(
        folder,
        EVENTS.name,
        [
            {"event_id": key, "severity": severity}
            for key in reports
            for severity in reports[key]
        ],
    )
    upgrades = collect_sorted(
        corrections.severity_upgrades(spark, folder), "event_id", "stored_severity"
    )
    assert upgrades == [("raised", "Mild"), ("sent again", "Mild")]


def test_withdrawn_release_reports_units_shipped_after_withdrawal(spark, folder):
    add_lines(
        folder,
        BATCHES.name,
        [{"batch_id": key, "qc_status": "Released"} for key in ("B1", "B2")],
    )
    add_lines(
        folder, BATCHES.name, [{"batch_id": "B1", "qc_status": "Rejected"}], day=151.9
    )
    add_lines(
        folder, BATCHES.name, [{"batch_id": "B1", "qc_status": "Released"}], day=160
    )
    add_lines(
        folder,
        SHIPMENTS.name,
        [make_shipment("S1", "B1", 0, 5), make_shipment("S2", "B1", 1, 7)],
    )
    assert collect_sorted(corrections.withdrawn_releases(spark, folder)) == [
        ("B1", None, "Rejected", TODAY, 12, 7)
    ]


def test_shipment_with_later_receipt_confirmation_is_not_overdue(spark, folder):
    shipments = [
        make_shipment("lost", "B1", -15, 5),
        make_shipment("under way", "B1", -14, 5),
        make_shipment("arrived", "B1", -30, 5),
    ]
    add_lines(
        folder,
        SHIPMENTS.name,
        [
            *shipments,
            make_shipment("arrived", "B1", -30, 5, received_date="2026-05-05"),
        ],
    )
    malformed_receipt = make_shipment(
        "unclear", "B1", -20, 5, received_date="15.05.2026"
    )
    add_lines(
        folder,
        SHIPMENTS.name,
        [*shipments, make_shipment("arrived", "B1", -30, 6), malformed_receipt],
        day=1,
    )
    overdue = collect_sorted(
        corrections.overdue_shipments(spark, folder, TODAY),
        "shipment_id",
        "days_out",
        "reason",
    )
    assert overdue == [
        ("lost", 15, "no_receipt"),
        ("unclear", 20, "unreadable_receipt"),
    ]


def test_write_offs_match_daily_first_expired_first_out_simulation(spark, folder):
    rng, daily_demand = random.Random(2), 10
    stock = {
        day: rng.randrange(1, 250) for day in sorted(rng.sample(range(1, 300), 25))
    }
    batch_fields = {
        "product_id": "P1",
        "manufacture_date": "2026-01-01",
        "qc_status": "Released",
    }
    batches = [
        {
            "batch_id": f"B{day}",
            "expiry_date": str(TODAY + timedelta(day)),
            "batch_size_units": str(units),
            **batch_fields,
        }
        for day, units in {0: 5000, **stock}.items()
    ]
    add_lines(folder, BATCHES.name, batches)
    add_lines(
        folder,
        SHIPMENTS.name,
        [
            make_shipment("S1", "B0", -89, 90 * daily_demand),
            make_shipment("too old", "B0", -90, 999),
        ],
    )

    remaining = dict(stock)
    for day in range(1, 300):
        unmet_demand = daily_demand
        for expiry in (expiry for expiry in remaining if expiry >= day):
            allocated = min(unmet_demand, remaining[expiry])
            unmet_demand, remaining[expiry] = (
                unmet_demand - allocated,
                remaining[expiry] - allocated,
            )
    assert 0 < sum(map(bool, remaining.values())) < len(remaining)
    expected = [
        ("P1", TODAY + timedelta(day), stock[day], remaining[day]) for day in stock
    ]
    assert collect_sorted(expiry_write_offs(spark, folder, TODAY)) == expected


def test_duplicate_and_missing_lines_are_counted_per_file(spark, folder):
    for feed in FEEDS:
        add_lines(folder, feed.name, [{}] * 200)
    add_lines(
        folder,
        SHIPMENTS.name,
        [{"line_no": line_no} for line_no in (2, 63, 63, 63, 64, 66, 127, 2**40)],
    )
    assert collect_sorted(damaged_files(spark, folder).drop("landed_ts")) == [
        ("shipments", "0001.csv", 8, 2, 2**40 - 7)
    ]
