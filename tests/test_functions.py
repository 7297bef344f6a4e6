"""Boundary tests for type parsing and business rules. The malformed values are synthetic."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from lotline.functions import business, dates
from lotline.functions.parsing import normalize_name, parse
from lotline.operators.frames import create_literal_df

A, B = "a", "b"


def evaluate(spark, expression, inputs, schema):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        value
        for (value,) in create_literal_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def assert_maps(spark, expression, schema, cases):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, schema), strict=True))
        == cases
    )


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        ("string", {" a ": " a ", " ": " "}, []),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "  2025-01-31 ": date(2025, 1, 31),
                "0001-01-01": date(1, 1, 1),
            },
            [
                "2025-02-29",
                "2025-1-31",
                "2025",
                "2025-01-1T",
                "2025-01-31T00",
                "31.01.2025",
                "0000-01-01",
                "2025-01-31\n",
            ],
        ),
        (
            "int",
            {
                "0": 0,
                "+7": 7,
                " -007 ": -7,
                "2147483647": 2**31 - 1,
                "-2147483648": -(2**31),
                "000000000000012": 12,
            },
            [
                "2147483648",
                "1.0",
                "1.",
                "1e3",
                "1,200",
                "40 units",
                "- 1",
                "+",
                "\t5",
                "5\n",
                "١٢",
            ],
        ),
        (
            "boolean",
            {"TRUE": True, " fAlse ": False},
            ["t", "yes", "1", "unknown", "true\t", "falſe"],
        ),
    ],
)
def test_parse_casts_only_well_formed_values(spark, kind, valid, invalid):
    assert_maps(
        spark, parse(A, kind), "a string", valid | dict.fromkeys([None, "", *invalid])
    )


def test_normalize_name_lowercases_and_collapses_spaces_but_preserves_accents(spark):
    cases = {"  HÔPITAL   Süd ": "hôpital süd", "a\tb": "a\tb", "   ": None, None: None}
    assert_maps(spark, normalize_name(col(A)), "a string", cases)


def test_days_between_is_signed_and_null_without_end_date(spark):
    start = date(2026, 1, 1)
    days_by_end_date = {
        date(2026, 1, 15): 14,
        date(2026, 1, 6): 5,
        start: 0,
        date(2025, 12, 30): -2,
        None: None,
    }
    cases = {(start, end): days for end, days in days_by_end_date.items()}
    assert_maps(spark, business.days_between(A, B), "a date, b date", cases)


def test_is_below_reorder_uses_strict_inequality(spark):
    cases = {
        (100, 200): True,
        (200, 200): False,
        (300, 200): False,
        (0, 1): True,
        (900, 1000): True,
        (1, None): None,
    }
    assert_maps(spark, business.is_below_reorder(col(A), col(B)), "a int, b int", cases)


def test_only_sae_is_serious(spark):
    cases = {"SAE": True, "Severe": False, "Moderate": False, "Mild": False}
    assert_maps(spark, business.is_serious(col(A)), "a string", cases)


def test_on_time_threshold_is_five_days_inclusive(spark):
    assert_maps(
        spark,
        business.is_on_time(col(A)),
        "a int",
        {5: True, 6: False, -2: True, None: None},
    )


@pytest.mark.parametrize(
    ("rate", "cases"),
    [
        (
            business.percent,
            {(5, 0): 0.0, (1, 3): 33.33, (None, 3): None, (10**12, 3 * 10**12): 33.33},
        ),
        (business.release_rate_pct, {(100, 100): 100.0, (0, 0): 0.0, (1, 16): 6.3}),
        (business.sae_rate_pct, {(3, 120): 2.5}),
        (business.excursion_rate_pct, {(4, 1000): 0.4, (1, 800): 0.13}),
    ],
)
def test_rates(spark, rate, cases):
    assert_maps(spark, rate(col(A), col(B)), "a bigint, b bigint", cases)


def test_percent_rounds_half_up_without_floating_point_error(spark):
    def exact_percent(part, total):
        return float(
            (Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    cases = {
        (part, total): exact_percent(part, total)
        for total in (160, 800, 4000)
        for part in range(total + 1)
    }
    assert_maps(spark, business.percent(col(A), col(B)), "a int, b int", cases)


def test_utc_functions_ignore_session_time_zone(spark):
    in_local_dst_gap = datetime(2026, 3, 8, 2, 30, 5, 999_999, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    expected_dates = {
        in_local_dst_gap: date(2026, 3, 8),
        before_epoch: date(1969, 12, 31),
    }
    assert_maps(spark, dates.utc_date(A), "a timestamp", expected_dates)
    assert_maps(
        spark,
        dates.format_utc_timestamp(A),
        "a timestamp",
        {in_local_dst_gap: "2026-03-08 02:30:05", None: None},
    )
