"""Compare sketches with exact results, and models with exact solutions or simple baselines on held-out data."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from lotline.analytics.distribution import product_reach, transit_percentiles
from lotline.definitions import inline_dependencies
from lotline.feeds import BATCHES, CENTERS, INVENTORY, PRODUCTS, SHIPMENTS, SITES
from lotline.models.anomalies import score_snapshots, stock_anomalies
from lotline.models.demand import forecast_market_demand, product_demand_forecast
from lotline.models.dispatch import SCORING_START, excursion_risk, transit_days
from lotline.models.effects import transit_delay_attribution
from lotline.plans.tables import DerivedTables
from tests.support import (
    add_lines,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    collect_sorted,
)


@pytest.fixture(params=["sample", "messy", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def with_fact_ctes(query):
    return inline_dependencies(f"-- uses: fact_shipment, fact_batch_release\n{query}")


def query_facts(query, folder):
    return run_sql(with_fact_ctes(query), folder)[1]


def test_product_reach_approximates_exact_distinct_counts(spark, data):
    exact_query = """
        SELECT if(grouping(year(ship_date)) = 0, 'year', 'all'), product_id, year(ship_date),
            count(*), count(DISTINCT site_id), count(DISTINCT dc_id), count(DISTINCT batch_id)
        FROM fact_shipment LEFT JOIN fact_batch_release USING (batch_id)
        GROUP BY GROUPING SETS ((product_id, year(ship_date)), (product_id))
    """
    expected = {row[:4]: row[4:] for row in query_facts(exact_query, data)}
    actual = {row[:4]: row[4:] for row in collect_sorted(product_reach(spark, data))}
    assert actual.keys() == expected.keys()
    assert all(
        actual[group] == pytest.approx(counts, rel=0.05, abs=2)
        for group, counts in expected.items()
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data):
    exact_query = """
        SELECT dc_id, carrier, list_sort(list(transit_days)) FROM fact_shipment WHERE transit_days >= 0 GROUP BY ALL
    """
    expected = {
        (center, carrier, len(days)): days
        for center, carrier, days in query_facts(exact_query, data)
    }
    actual = {
        row[:3]: row[3:] for row in collect_sorted(transit_percentiles(spark, data))
    }
    assert actual.keys() == expected.keys()
    for group, days in expected.items():
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[group], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * len(days)), 1)
            assert (
                estimate
                in days[min_rank - 1 : math.ceil((quantile + 0.005) * len(days))]
            )


def brute_force_ridge(folder):
    query = "SELECT dc_id, carrier, transit_days FROM fact_shipment WHERE transit_days >= 0 AND dc_id || carrier <> ''"
    shipments = query_facts(query, folder)
    days = np.array([row[2] for row in shipments], dtype=float)
    features = sorted(
        {("center", row[0]) for row in shipments}
        | {("carrier", row[1]) for row in shipments}
    )
    if not features:
        return []
    feature_index = {feature: idx for idx, feature in enumerate(features)}
    design = np.zeros((len(shipments), len(features)))
    for row, (center, carrier, _) in enumerate(shipments):
        design[
            row, [feature_index["center", center], feature_index["carrier", carrier]]
        ] = 1
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(features)), design.T @ (days - days.mean())
    )
    counts, sums = design.sum(axis=0), design.T @ days
    return [
        (
            *feature,
            int(counts[idx]),
            float(sums[idx] / counts[idx]),
            float(days.mean() + effects[idx]),
        )
        for feature, idx in feature_index.items()
    ]


def test_attribution_matches_exact_ridge_solution(spark, data):
    assert_same_rows(
        collect_sorted(transit_delay_attribution(spark, data)), brute_force_ridge(data)
    )


def carrier_means(outcome, condition, folder):
    """Map each scored shipment to its carrier's mean training outcome, falling back to the overall mean."""
    return dict(
        query_facts(
            f"""
            WITH past AS (
                SELECT carrier, {outcome} AS outcome FROM fact_shipment WHERE ship_date < '2026-01-01' AND {condition}
            )
            SELECT shipment_id, coalesce(mean, (SELECT avg(outcome) FROM past))
            FROM fact_shipment LEFT JOIN (SELECT carrier, avg(outcome) AS mean FROM past GROUP BY ALL) USING (carrier)
            WHERE ship_date >= '2026-01-01'
            """,
            folder,
        )
    )


def area_under_curve(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_excursion_risk_beats_carrier_baseline_auc_and_is_calibrated(spark, sample):
    ids, labels, risks = zip(
        *collect_sorted(excursion_risk(spark, sample).dropna()), strict=True
    )
    baseline = carrier_means("temperature_excursion_flag::INTEGER", "true", sample)
    assert (
        area_under_curve(labels, risks)
        > area_under_curve(labels, [baseline[key] for key in ids]) + 0.03
    )
    assert np.mean(risks) == pytest.approx(np.mean(labels), rel=0.15)


def test_transit_prediction_has_lower_mae_than_carrier_baseline(spark, sample):
    scored = collect_sorted(transit_days(spark, sample).filter("transit_days >= 0"))
    baseline = carrier_means("transit_days", "transit_days >= 0", sample)
    mae = np.mean([abs(days - predicted) for _, days, predicted in scored])
    assert mae < 0.97 * np.mean([abs(days - baseline[key]) for key, days, _ in scored])


def test_models_recover_injected_carrier_and_route_effects_on_holdout(spark, folder):
    """In this synthetic data, sea freight adds four days and risk, cross-border adds two, and a few carriers are unknown."""
    rng = random.Random(4)
    locations = {
        "home": {"country": "Velmarra", "region": "Boreal"},
        "abroad": {"country": "Oss", "region": "Austral"},
    }
    add_lines(
        folder,
        SITES.name,
        [{"site_id": key, **location} for key, location in locations.items()],
    )
    add_lines(folder, CENTERS.name, [{"dc_id": "D1", **locations["home"]}])
    for feed in (BATCHES, PRODUCTS):
        add_lines(folder, feed.name, [{}])
    rows, ground_truth = [], {}
    for shipment_no in range(4000):
        carrier = rng.choice(["Air", "Sea", " SEA "] * 20 + [None, "?"])
        site = rng.choice(list(locations))
        is_sea_freight = carrier in ("Sea", " SEA ")
        days, risk = 1 + 4 * is_sea_freight + 2 * (site == "abroad"), (
            0.5 if is_sea_freight else 0.1
        )
        ship_date = SCORING_START + timedelta(rng.randrange(-365, 30))
        ground_truth[str(shipment_no)] = days, risk
        row = {
            "shipment_id": str(shipment_no),
            "batch_id": "B1",
            "dc_id": "D1",
            "site_id": site,
            "carrier": carrier,
        }
        row |= {
            "ship_date": str(ship_date),
            "received_date": str(ship_date + timedelta(days + rng.randint(-1, 1))),
        }
        rows.append(
            {
                **row,
                "quantity_units": "1",
                "temperature_excursion_flag": str(rng.random() < risk),
            }
        )
    add_lines(folder, SHIPMENTS.name, rows)

    assert (
        np.mean(
            [
                abs(days - ground_truth[key][0])
                for key, _, days in collect_sorted(transit_days(spark, folder))
            ]
        )
        < 0.15
    )
    assert (
        np.mean(
            [
                abs(risk - ground_truth[key][1])
                for key, _, risk in collect_sorted(excursion_risk(spark, folder))
            ]
        )
        < 0.06
    )


def test_transit_model_learns_per_center_times_at_high_cardinality(spark):
    shipments_df = spark.range(3000 * 201).selectExpr(
        "id AS shipment_id",
        "string(id % 3000) AS dc_id",
        "'T1' AS site_id",
        "'Air' AS carrier",
        "IF(id < 3000, DATE '2026-06-01', DATE '2025-06-01') AS ship_date",
        "int(pmod(hash(id % 3000), 2) * 10) AS transit_days",
    )
    empty_dim_df = spark.range(0).selectExpr(
        *(f"'' AS {name}" for name in ("site_id", "dc_id", "country", "region"))
    )
    scored_df = transit_days(
        spark,
        {
            "fact_shipment": shipments_df,
            "dim_site": empty_dim_df,
            "dim_distribution_center": empty_dim_df,
        },
    )
    assert scored_df.filter("abs(transit_days - predicted_days) < 1").count() == 3000


@pytest.mark.parametrize(
    ("model", "highest"), [(excursion_risk, 1), (transit_days, 10**6)]
)
@pytest.mark.parametrize("data", ["messy", "empty"], indirect=True)
def test_every_new_shipment_gets_a_prediction(spark, data, model, highest):
    scored_df = model(spark, data)
    in_range_df = scored_df.filter(
        col(scored_df.columns[-1]).between(0, highest)
    ).select("shipment_id")
    new_shipments_query = with_fact_ctes(
        "SELECT shipment_id FROM fact_shipment WHERE ship_date >= '2026-01-01'"
    )
    assert_matches_sql(in_range_df, new_shipments_query, data)


@pytest.mark.parametrize("model", [excursion_risk, transit_days])
def test_predictions_have_no_target_leakage(spark, small, model):
    masked_tables = DerivedTables(spark, small)
    outcome_columns = "received_date", "transit_days", "temperature_excursion_flag"
    masked_outcomes = {
        name: when(col("ship_date") < SCORING_START, col(name))
        for name in outcome_columns
    }
    masked_tables["fact_shipment"] = masked_tables["fact_shipment"].withColumns(
        masked_outcomes
    )
    unmasked, masked = (
        {key: value for key, _, value in collect_sorted(model(spark, source))}
        for source in (small, masked_tables)
    )
    assert masked == pytest.approx(unmasked, rel=1e-4)


@pytest.mark.parametrize("data", ["small", "sample", "messy", "empty"], indirect=True)
def test_demand_forecast_covers_every_product_and_beats_seasonal_naive_baseline(
    spark, data
):
    monthly_query = """
        SELECT product_id, date_trunc('month', ship_date)::DATE, sum(quantity_units)
        FROM fact_shipment JOIN fact_batch_release USING (batch_id)
        WHERE product_id IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL
    """
    demand = defaultdict(
        int,
        {
            (product, month): units
            for product, month, units in query_facts(monthly_query, data)
        },
    )
    months = [date(2026, month, 1) for month in (10, 11, 12)]
    products = {product for product, month in demand if month < months[0]}

    forecast = collect_sorted(product_demand_forecast(spark, data))
    actuals = [
        (key, month, demand[key, month]) for key in sorted(products) for month in months
    ]
    assert [row[:3] for row in forecast] == actuals
    assert all(0 <= row[3] < math.inf for row in forecast)
    if len(products) >= 50:
        baseline_error = sum(
            abs(actual - demand[key, month.replace(year=2025)])
            for key, month, actual, _ in forecast
        )
        assert (
            sum(abs(actual - units) for *_, actual, units in forecast) < baseline_error
        )


def test_market_forecast_uses_seasonality_and_growth_or_falls_back_to_recent_level():
    seasonality = [30, 20, 10, 10, 10, 10, 10, 10, 10, 10, 10, 10]
    doubling_demand = {
        month: seasonality[month % 12] * (2 if month >= -12 else 1)
        for month in range(-18, 0)
    }
    assert forecast_market_demand(doubling_demand, 3) == [120, 80, 40]
    assert forecast_market_demand({-2: 30, -1: 10}, 2) == [20, 20]


def test_detects_injected_anomalies_and_ignores_replenishments(spark, folder):
    rng = random.Random(11)
    start = date(2026, 1, 1)
    injected = {
        ("P1", 20): "miscount",
        ("P2", 30): "miscount",
        ("P3", 10): "unexplained_loss",
        ("P4", 15): "unexplained_gain",
    }
    rows = [
        {
            "dc_id": None,
            "product_id": "P1",
            "snapshot_date": str(start),
            "on_hand_qty": "0",
        }
    ]
    for product in ("P0", "P1", "P2", "P3", "P4"):
        stock = 9000
        for day in range(90):
            stock += 8000 if stock < 2500 else -rng.randrange(40, 160)
            stock += {("P3", 10): -3000, ("P4", 15): 200}.get((product, day), 0)
            count = {("P1", 20): stock * 10, ("P2", 30): stock // 10}.get(
                (product, day), stock
            )
            if day not in range(40, 52):
                snapshot_date = str(start + timedelta(day))
                rows.append(
                    {
                        "dc_id": "D1",
                        "product_id": product,
                        "snapshot_date": snapshot_date,
                        "on_hand_qty": str(count),
                    }
                )
    add_lines(folder, INVENTORY.name, rows)

    detected = collect_sorted(
        stock_anomalies(spark, folder), "product_id", "snapshot_date", "anomaly"
    )
    assert detected == [
        (product, start + timedelta(day), anomaly)
        for (product, day), anomaly in injected.items()
    ]
    top_scores_df = (
        score_snapshots(spark, folder).orderBy(desc("score")).limit(len(injected))
    )
    assert (
        collect_sorted(top_scores_df, "product_id", "snapshot_date", "anomaly")
        == detected
    )


def test_short_history_falls_back_to_product_baseline_or_stays_unscored(spark, folder):
    counts = {
        ("D1", "P1"): range(9000, 6000, -100),
        ("D2", "P1"): [9000, 8900, 2000],
        ("D3", "P2"): [10, 500],
    }
    rows = [
        {
            "dc_id": center,
            "product_id": product,
            "snapshot_date": f"2026-01-{day:02}",
            "on_hand_qty": str(count),
        }
        for (center, product), series in counts.items()
        for day, count in enumerate(series, start=1)
    ]
    add_lines(folder, INVENTORY.name, rows)
    scored = collect_sorted(
        score_snapshots(spark, folder).filter("dc_id > 'D1'"),
        "dc_id",
        "snapshot_date",
        "is_anomaly",
    )
    assert [row[-1] for row in scored] == [None, False, True, None, None]


def test_every_valid_snapshot_is_returned_and_classified_only_when_scored(spark, messy):
    scored_df = (
        score_snapshots(spark, messy)
        .filter("(score IS NULL) = (is_anomaly IS NULL)")
        .select(*INVENTORY.key)
    )
    query = inline_dependencies(
        "-- uses: dated_snapshots\nSELECT snapshot_date, dc_id, product_id FROM dated_snapshots"
    )
    assert assert_matches_sql(scored_df, query, messy) > 0


def test_anomalies_are_rare(spark, data):
    snapshot_count = DerivedTables(spark, data)["fact_inventory_snapshot"].count()
    assert stock_anomalies(spark, data).count() <= 0.03 * snapshot_count
