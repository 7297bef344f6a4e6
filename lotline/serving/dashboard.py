"""Business measures aggregated to the grains shown on the dashboard.

Every query takes a folder of landed tables, a warehouse, or the result of ``apply_slicers``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    lit,
    quarter,
    year,
)

from lotline.functions import business
from lotline.functions.business import total
from lotline.functions.dates import Calendar
from lotline.gold.summaries import safety_signals, with_product_id
from lotline.operators.frames import union_by_name
from lotline.operators.joins import join_lookup
from lotline.plans.tables import Source, open_tables
from lotline.serving.measures import (
    compare_with_prior_year,
    avg_days_to_release,
    centers_below_reorder,
    excursion_rate,
    evaluate_measure,
    on_time_shipments,
    release_rate,
    sae_rate,
)
from lotline.serving.slicers import Slicers, apply_slicers

_HEADLINE_MEASURES = (
    "release_rate",
    "avg_days_to_release",
    "excursion_rate",
    "sae_rate",
    "on_time_shipments",
    "dcs_below_reorder",
)


def headline(
    spark: SparkSession, source: Source, slicers: Slicers | None = None
) -> DataFrame:
    """Return the six headline measures as a single row."""
    tables = apply_slicers(spark, source, slicers or Slicers())
    fact_measures = [
        tables["fact_batch_release"].agg(release_rate(), avg_days_to_release()),
        tables["fact_shipment"].agg(excursion_rate(), on_time_shipments()),
        tables["fact_adverse_event"].agg(sae_rate()),
        centers_below_reorder(tables["fact_inventory_snapshot"]),
    ]
    return union_by_name(fact_measures).agg(
        *(F.max(name).alias(name) for name in _HEADLINE_MEASURES)
    )


def nephrology_headline(spark: SparkSession, source: Source) -> DataFrame:
    """Return headline measures for nephrology products, Boreal centers and Severe/SAE events, January to November 2026."""
    slicers = Slicers(
        product="therapeutic_area = 'Nephrology'",
        center="region = 'Boreal'",
        first_day=date(2026, 1, 1),
        last_day=date(2026, 11, 30),
        severities=("Severe", "SAE"),
    )
    return headline(spark, source, slicers)


def batch_release(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the release rate and average days to release by product, by therapeutic area and overall."""
    tables = open_tables(spark, source)
    areas = tables["dim_product"].select("product_id", "therapeutic_area")
    aggregations = [
        count("*").alias("batches_total"),
        release_rate(),
        avg_days_to_release(),
    ]
    return (
        join_lookup(tables["fact_batch_release"], areas, "product_id")
        .rollup("therapeutic_area", "product_id")
        .agg(_rollup_level("product", "area", "total"), *aggregations)
        .select(
            "level",
            "therapeutic_area",
            "product_id",
            "batches_total",
            "release_rate",
            "avg_days_to_release",
        )
    )


def shipment_service(
    spark: SparkSession, source: Source, calendar: Calendar = Calendar()
) -> DataFrame:
    """Compute on-time shipments and excursion rate by carrier and quarter; the quarter is null outside the calendar."""
    ship_date = calendar.day("ship_date")
    return (
        open_tables(spark, source)["fact_shipment"]
        .groupBy(
            "carrier",
            year(ship_date).alias("year"),
            quarter(ship_date).alias("quarter"),
        )
        .agg(count("*").alias("shipments_total"), on_time_shipments(), excursion_rate())
    )


def cold_chain_by_season(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the excursion rate by dosage form, receiving region and quarter of the year to spot inadequate packaging."""
    return evaluate_measure(
        spark,
        source,
        "excursion_rate",
        ["dim_product.dosage_form", "dim_site.region", "dim_date.quarter"],
    )


def sae_rate_by_region_and_area(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the serious adverse event (SAE) rate by reporting site region and product therapeutic area."""
    tables = open_tables(spark, source)
    regions = tables["dim_site"].select("site_id", col("region").alias("site_region"))
    areas = tables["dim_product"].select(
        "product_id", col("therapeutic_area").alias("product_area")
    )
    events_total = F.sum("events_total")
    sae_total = F.sum("sae_total")
    aggregations = [events_total.alias("events_total"), sae_total.alias("sae_total")]
    per_batch = (
        join_lookup(tables["fact_adverse_event"], regions, "site_id")
        .groupBy("site_region", "batch_id")
        .agg(
            count("*").alias("events_total"), count_if("is_serious").alias("sae_total")
        )
    )
    per_product = (
        with_product_id(per_batch, tables["fact_batch_release"])
        .groupBy("site_region", "product_id")
        .agg(*aggregations)
    )
    per_area = join_lookup(per_product, areas, "product_id").groupBy(
        "site_region", "product_area"
    )
    return per_area.agg(*aggregations, (sae_total / events_total).alias("sae_rate"))


def centers_below_reorder_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Count centers below their reorder point, per product and overall, on each group's latest snapshot date."""
    grouping_levels = expr(
        "stack(2, 'product', product_id, 'total', NULL) AS (level, product_id)"
    )
    snapshots = open_tables(spark, source)["fact_inventory_snapshot"]
    return centers_below_reorder(
        snapshots.select(grouping_levels, "snapshot_date", "dc_id", "is_below_reorder"),
        "level",
        "product_id",
    )


def sae_rate_year_over_year(
    spark: SparkSession, source: Source, calendar: Calendar = Calendar()
) -> DataFrame:
    """Compare each calendar month's SAE rate with the same month of the prior year, per product and overall."""
    tables = open_tables(spark, source)
    events = tables["fact_adverse_event"].filter(calendar.has("report_date"))
    monthly_signals = safety_signals(events, tables["fact_batch_release"])
    grouped = monthly_signals.groupingSets(
        [["report_month", "product_id"], ["report_month"]], "report_month", "product_id"
    )
    rates = grouped.agg(
        _rollup_level("product", "total"),
        (F.sum("sae_total") / F.sum("events_total")).alias("sae_rate"),
    )
    return compare_with_prior_year(rates, "level", "product_id")


def product_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's release, excursion and SAE percentages, returning 0 when the denominator is zero.

    Shipments and events are pre-aggregated by batch, so each join is one-to-one.
    """
    tables = open_tables(spark, source)
    shipment_counts = (
        tables["fact_shipment"]
        .groupBy("batch_id")
        .agg(
            count("*").alias("shipments"),
            count_if("temperature_excursion_flag").alias("excursions"),
        )
    )
    event_counts = (
        tables["fact_adverse_event"]
        .groupBy("batch_id")
        .agg(count("*").alias("events"), count_if("is_serious").alias("serious"))
    )
    per_product = (
        tables["fact_batch_release"]
        .join(shipment_counts, "batch_id", "left")
        .join(event_counts, "batch_id", "left")
        .groupBy("product_id")
        .agg(
            count("*").alias("batches"),
            count_if("is_released").alias("released"),
            *(
                total(name).alias(name)
                for name in ("shipments", "excursions", "events", "serious")
            ),
        )
    )
    products = tables["dim_product"].select("product_id").dropna()
    counts = products.join(per_product, "product_id", "left").fillna(0)
    return counts.select(
        "product_id",
        *(
            col(name).alias(f"{name}_total")
            for name in ("batches", "shipments", "events")
        ),
        business.release_rate_pct(col("released"), col("batches")).alias(
            "release_rate_pct"
        ),
        business.excursion_rate_pct(col("excursions"), col("shipments")).alias(
            "excursion_rate_pct"
        ),
        business.sae_rate_pct(col("serious"), col("events")).alias("sae_rate_pct"),
    )


def _rollup_level(*labels: str) -> Column:
    """Label each rollup row, using its number of rolled-up columns as the index into ``labels``."""
    return get(lit(list(labels)), bit_count(grouping_id())).alias("level")
