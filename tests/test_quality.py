from datetime import timedelta

import pytest

from lotline.feeds import FEEDS, SHIPMENTS
from lotline.gold.star import Relationship
from lotline.operators.frames import create_literal_df
from lotline.quality.checks import STANDARD_SUITE, CheckSuite, run_checks
from lotline.quality.diagnostics import feed_freshness
from lotline.quality.gate import RESULT_LOG, QualityGateFailed, enforce_quality
from lotline.quality.history import build_scorecard, compute_check_trend
from tests.support import (
    add_lines,
    get_executed_plan,
    landing_timestamp,
    collect_sorted,
)

RELATIONSHIP = Relationship("child", "key", "parent", "key")


def keys(spark, *values):
    return create_literal_df(spark, [(value,) for value in values], "key int")


def test_standard_suite_has_25_checks():
    assert len(set(STANDARD_SUITE.checks())) == 25


def test_uniqueness_check_allows_at_most_one_null_key(spark):
    tables = {"one": keys(spark, 1, 2, None), "two": keys(spark, 1, None, None)}
    results_df = run_checks(
        spark, tables, CheckSuite(unique=dict.fromkeys(tables, "key"))
    )
    assert collect_sorted(results_df, "table_name", "passed", "detail") == [
        ("one", True, "3 rows, 3 distinct key"),
        ("two", False, "3 rows, 2 distinct key"),
    ]


def test_referential_check_counts_nulls_as_orphans_and_ignores_duplicate_parents(spark):
    tables = {"child": keys(spark, 1, 1, None, 9), "parent": keys(spark, 1, 1, None)}
    assert collect_sorted(
        run_checks(spark, tables, CheckSuite(links=[RELATIONSHIP])),
        "detail",
        "rows_checked",
    ) == [("2 orphaned rows", 4)]


def test_fact_row_is_orphaned_only_until_parent_arrives(spark):
    schema = "key int, _first_run int"
    tables = {
        "child": create_literal_df(spark, [(1, 2), (1, 4)], schema),
        "parent": create_literal_df(spark, [(1, 3)], schema),
    }
    trend_df = compute_check_trend(
        run_checks(
            spark,
            tables,
            CheckSuite(unique={"child": "key"}, links=[RELATIONSHIP]),
            runs=4,
        )
    )
    columns = "run_no", "violations", "violations_change", "regressed"
    assert collect_sorted(trend_df.filter("check_name LIKE 'ref%'"), *columns) == [
        (1, 0, None, False),
        (2, 1, 1, True),
        (3, 0, -1, False),
        (4, 0, 0, False),
    ]
    assert collect_sorted(
        trend_df.filter("check_name LIKE 'uniq%' AND NOT passed"), *columns
    ) == [(4, 1, 1, True)]


def test_quality_gate_logs_results_before_raising(spark, warehouse):
    suite = CheckSuite(
        required={"fact_shipment": ["key"]}, unique={"fact_shipment": "key"}
    )
    warehouse.overwrite("fact_shipment", keys(spark, 1, None), "Keys.")
    error_pattern = (
        r"1 of 2 checks passed\.\s+fact_shipment completeness:key: 1 null rows"
    )
    with pytest.raises(QualityGateFailed, match=error_pattern):
        enforce_quality(warehouse, suite)
    warehouse.overwrite("fact_shipment", keys(spark, 1, 2, 3), "Keys.")
    assert enforce_quality(warehouse, suite).passed == 2

    assert collect_sorted(build_scorecard(warehouse[RESULT_LOG])) == [
        (1, 2, 1, 1, 1, 2),
        (2, 2, 2, 1, 0, 3),
    ]
    assert warehouse[RESULT_LOG].select("run_ts").dropna().distinct().count() == 2


def test_freshness_check_passes_at_exactly_max_age(spark, folder):
    for feed in FEEDS:
        add_lines(folder, feed.name, [{}], day=9 if feed is SHIPMENTS else 8.999)
    fresh_df = feed_freshness(
        spark, folder, as_of=landing_timestamp(10), max_age=timedelta(days=1)
    ).filter("passed")
    assert collect_sorted(fresh_df, "entity") == [(SHIPMENTS.name,)]


def test_fact_is_scanned_once_for_column_checks_and_once_for_referential_checks(
    spark, warehouse
):
    for table in ("child", "parent"):
        warehouse.overwrite(table, keys(spark, 1, 1, None), "A table for the test.")
    suite = CheckSuite(
        required={"child": ["key"]}, unique={"child": "key"}, links=[RELATIONSHIP]
    )
    assert get_executed_plan(run_checks(spark, warehouse, suite)).count(".child[") == 2
