"""Tests for evaluating measures at user-specified grains."""

from datetime import date

import pytest

from lotline.definitions import inline_dependencies
from lotline.gold.joins import star_join
from lotline.plans.tables import DerivedTables
from lotline.serving.measures import evaluate_measure
from lotline.serving.slicers import Slicers
from tests.support import assert_matches_sql, get_executed_plan


@pytest.mark.parametrize(
    ("name", "by", "dataset", "columns", "condition"),
    [
        (
            "release_rate",
            [],
            "batch_release_measures",
            "release_rate",
            "level = 'total'",
        ),
        (
            "avg_days_to_release",
            ["dim_product.therapeutic_area"],
            "batch_release_measures",
            "therapeutic_area AS product_therapeutic_area, avg_days_to_release",
            "level = 'area'",
        ),
        (
            "on_time_shipments",
            ["carrier", "dim_date.year", "dim_date.quarter"],
            "shipment_service_measures",
            "carrier, year AS date_year, quarter AS date_quarter, on_time_shipments",
            "true",
        ),
        (
            "sae_rate",
            ["dim_site.region", "dim_product.therapeutic_area"],
            "sae_rate_by_region_and_area",
            "site_region, product_area AS product_therapeutic_area, sae_rate",
            "true",
        ),
        (
            "sae_rate_change",
            [],
            "sae_rate_year_over_year",
            "* EXCLUDE (level, product_id)",
            "level = 'total'",
        ),
        (
            "dcs_below_reorder",
            ["product_id"],
            "centers_below_reorder_by_product",
            "* EXCLUDE (level)",
            "level = 'product'",
        ),
    ],
)
def test_measure_matches_dataset_at_same_grain(
    spark, messy, name, by, dataset, columns, condition
):
    query = inline_dependencies(
        f"-- uses: {dataset}\nSELECT {columns} FROM {dataset} WHERE {condition}"
    )
    assert (
        assert_matches_sql(evaluate_measure(spark, messy, name, by), query, messy) > 0
    )


def test_date_slicer_preserves_prior_year_comparison(spark, messy):
    october_slicers = Slicers(first_day=date(2026, 10, 1), last_day=date(2026, 10, 31))
    query = """-- uses: sae_rate_year_over_year
        SELECT * EXCLUDE (level, product_id) FROM sae_rate_year_over_year
        WHERE level = 'total' AND report_month = '2026-10-01' AND prior_year_rate IS NOT NULL
    """
    rate_change_df = evaluate_measure(
        spark, messy, "sae_rate_change", slicers=october_slicers
    )
    assert assert_matches_sql(rate_change_df, inline_dependencies(query), messy) == 1


def test_relationships_are_unidirectional(spark, empty):
    with pytest.raises(ValueError, match="from fact_batch_release to dim_site"):
        evaluate_measure(spark, empty, "release_rate", ["dim_site.region"])


def test_star_join_prunes_unused_columns(spark, messy):
    joined_df = star_join(
        DerivedTables(spark, messy), "fact_shipment", "dim_site", "dim_product"
    )
    plan = get_executed_plan(
        joined_df.select("dim_site.region", "dim_product.dosage_form")
    )
    assert not any(
        unused in plan
        for unused in ("principal_investigator", "ndc_code", "expiry_date", "carrier")
    )
