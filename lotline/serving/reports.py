"""Datasets for the report pages: supply chain, batch quality, safety and site performance.

Every query takes a folder of landed tables, a warehouse, the serving views or the result of ``apply_slicers``.
Fact rows with a null or unmatched foreign key are kept, with nulls for that dimension's columns.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from lotline.functions.business import count_true, total
from lotline.functions.dates import Calendar, month_index, month_start
from lotline.gold.joins import star_join
from lotline.gold.star import DIMENSIONS, fixed_calendar
from lotline.gold.summaries import with_product_id
from lotline.governance.policies import ViewerTables, viewer_row_filter
from lotline.operators.frames import create_literal_df, union_by_name
from lotline.operators.joins import join_null_safe, join_lookup
from lotline.plans.tables import Source, open_tables
from lotline.serving.measures import on_time_shipments
from lotline.session import materialize

WORST_SAE_WITH_RELEASE_LAG = """
WITH last_quarter AS (
    SELECT * FROM {gold_safety_signal_summary} WHERE report_month >= add_months(:as_of, -3)
),
releases AS (
    SELECT product_id, mfg_month AS report_month, avg_days_to_release, release_rate_pct
    FROM {gold_batch_quality_summary}
)
SELECT product_id, report_month, product_name, sae_total, events_total, sae_rate_pct,
       avg_days_to_release, release_rate_pct
FROM last_quarter
JOIN {dim_product} USING (product_id)
LEFT JOIN releases USING (product_id, report_month)
ORDER BY sae_rate_pct DESC, product_id, report_month
"""


def worst_sae_with_release_lag(
    spark: SparkSession, source: Source, as_of: date = date(2026, 12, 31)
) -> DataFrame:
    """Return products' monthly serious adverse event (SAE) rates since three months before ``as_of``, highest first.

    Each row includes the release metrics for the product's batches manufactured in that month.
    """
    tables = open_tables(spark, source)
    views = {
        name: tables[name]
        for name in (
            "gold_safety_signal_summary",
            "gold_batch_quality_summary",
            "dim_product",
        )
    }
    return spark.sql(WORST_SAE_WITH_RELEASE_LAG, {"as_of": as_of}, **views)


def shipments_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Return one denormalized row per shipment with its date, center, site, batch and product attributes."""
    return star_join(
        open_tables(spark, source), "fact_shipment", *DIMENSIONS
    ).selectExpr(
        "shipment_id",
        "ship_date",
        "quantity_units",
        "transit_days",
        "dim_date.year AS ship_year",
        "dim_date.quarter AS ship_quarter",
        "dim_date.is_weekend",
        "dim_distribution_center.dc_name",
        "dim_distribution_center.country AS dc_country",
        "dim_site.site_name",
        "dim_site.region AS site_region",
        "fact_batch_release.qc_status",
        "fact_batch_release.product_id",
        "dim_product.product_name",
        "dim_product.dosage_form",
    )


def shipment_volume_trend(
    spark: SparkSession, source: Source, calendar: Calendar = Calendar()
) -> DataFrame:
    """Sum shipments and units for every calendar month, grouping null or out-of-range dates under a null month."""
    tables = open_tables(spark, source)
    shipments = tables["fact_shipment"].select(
        month_start(calendar.day("ship_date")).alias("ship_month"),
        lit(1).alias("shipments"),
        "quantity_units",
    )
    month_spine = fixed_calendar(spark, *calendar).select(
        month_start("calendar_date").alias("ship_month")
    )
    return (
        union_by_name(
            [
                shipments,
                month_spine,
                create_literal_df(spark, [(None,)], "ship_month date"),
            ]
        )
        .groupBy("ship_month")
        .agg(
            total("shipments").alias("shipments_total"),
            total("quantity_units").alias("units_total"),
        )
    )


def center_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute on-time and excursion rates by distribution center and by country."""
    tables = open_tables(spark, source)
    per_center = (
        tables["fact_shipment"]
        .groupBy("dc_id")
        .agg(
            count("*").alias("shipments"),
            on_time_shipments(),
            count_true("temperature_excursion_flag").alias("excursions"),
        )
    )
    enriched_df = per_center.join(
        tables["dim_distribution_center"].select("dc_id", "dc_name", "country"),
        "dc_id",
        "left",
    )
    grouping_levels = expr(
        "stack(2, 'center', dc_id, dc_name, 'country', NULL, NULL) AS (level, dc_id, dc_name)"
    )
    shipments_total = F.sum("shipments")
    return (
        enriched_df.select(
            grouping_levels, "country", "shipments", "on_time_shipments", "excursions"
        )
        .groupBy("level", "country", "dc_id", "dc_name")
        .agg(
            shipments_total.alias("shipments_total"),
            (F.sum("on_time_shipments") / shipments_total).alias("on_time_rate"),
            (F.sum("excursions") / shipments_total).alias("excursion_rate"),
        )
    )


def reorder_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock positions that are below their reorder point on the latest snapshot date."""
    tables = open_tables(spark, source)
    snapshots = tables["fact_inventory_snapshot"]
    if isinstance(source, str):
        snapshots = materialize(snapshots)
    # A literal date enables predicate pushdown, so the scan skips all other files of a date-sorted fact table.
    (latest_date,) = snapshots.agg(F.max("snapshot_date")).first()
    alerts = snapshots.filter(
        (col("snapshot_date") == latest_date) & col("is_below_reorder")
    )
    alerts = join_lookup(
        alerts, tables["dim_distribution_center"].select("dc_id", "dc_name"), "dc_id"
    )
    alerts = join_lookup(
        alerts, tables["dim_product"].select("product_id", "product_name"), "product_id"
    )
    return alerts.select(
        "dc_id",
        "product_id",
        "snapshot_date",
        "dc_name",
        "product_name",
        "on_hand_qty",
        "reorder_point",
        (col("reorder_point") - col("on_hand_qty")).alias("shortfall_units"),
    )


def rejected_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rejected batch with the release metrics for its product and month of manufacture."""
    tables = open_tables(spark, source)
    rejected_df = (
        tables["fact_batch_release"]
        .filter("is_rejected")
        .withColumn("mfg_month", month_start("manufacture_date"))
    )
    joined_df = join_null_safe(
        rejected_df,
        tables["gold_batch_quality_summary"],
        ["product_id", "mfg_month"],
        "left",
    )
    return join_lookup(
        joined_df,
        tables["dim_product"].select("product_id", "product_name"),
        "product_id",
    ).select(
        "batch_id",
        "product_id",
        "product_name",
        "manufacture_date",
        "expiry_date",
        "batch_size_units",
        col("batches_total").alias("month_batches"),
        col("release_rate_pct").alias("month_release_rate_pct"),
        col("avg_days_to_release").alias("month_avg_days_to_release"),
    )


def sae_trend_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly and rolling three-month SAE rates for each product in ``dim_product``."""
    tables = open_tables(spark, source)
    monthly_signals = tables["gold_safety_signal_summary"].dropna(
        subset=["report_month"]
    )
    rolling_window = (
        Window.partitionBy("product_id")
        .orderBy(month_index("report_month"))
        .rangeBetween(-2, 0)
    )
    return monthly_signals.join(
        tables["dim_product"].select("product_id", "product_name"), "product_id"
    ).select(
        "product_id",
        "report_month",
        "product_name",
        "events_total",
        "sae_total",
        "sae_rate_pct",
        (
            F.sum("sae_total").over(rolling_window)
            / F.sum("events_total").over(rolling_window)
        ).alias("sae_rate_3m"),
    )


def event_type_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's event counts and shares by event type, for the admin and viewer roles.

    Event types are free text with unbounded cardinality, so product totals use a join rather than a window.
    """
    tables = open_tables(spark, source)
    per_batch = (
        tables["fact_adverse_event"]
        .groupBy("batch_id", "event_type")
        .agg(
            count("*").alias("admin"),
            count_if(viewer_row_filter("fact_adverse_event")).alias("viewer"),
        )
    )
    per_type = (
        with_product_id(per_batch, tables["fact_batch_release"])
        .unpivot(
            ["product_id", "event_type"], ["admin", "viewer"], "reader_role", "events"
        )
        .filter("events > 0")
        .groupBy("reader_role", "product_id", "event_type")
        .agg(F.sum("events").alias("events_total"))
    )
    per_product = per_type.groupBy("reader_role", "product_id").agg(
        F.sum("events_total").alias("product_events")
    )
    share = col("events_total") / col("product_events")
    joined_df = join_null_safe(
        per_type, per_product, ["reader_role", "product_id"], "inner"
    )
    return joined_df.select(*per_type.columns, share.alias("share_of_product"))


def event_drillthrough(spark: SparkSession, source: Source) -> DataFrame:
    """Return event, product and site details for non-admins, with SAEs filtered out and investigator names masked."""
    tables = ViewerTables(open_tables(spark, source))
    return star_join(tables, "fact_adverse_event", "dim_site", "dim_product").select(
        "event_id",
        "fact_batch_release.product_id",
        "dim_product.product_name",
        "batch_id",
        "report_date",
        "severity",
        "event_type",
        "reconciled_flag",
        "site_id",
        "dim_site.site_name",
        "dim_site.principal_investigator",
    )


def site_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate received shipments by site for non-admins. Unmatched sites share one row with null site columns."""
    tables = ViewerTables(open_tables(spark, source))
    site_columns = ["site_id", "site_name", "country", "principal_investigator"]
    sites = tables["dim_site"].select(*site_columns).dropna(subset=["site_id"])
    receipts = (
        tables["fact_shipment"]
        .dropna(subset=["received_date"])
        .groupBy(col("site_id").alias("receiver"))
        .agg(
            count("*").alias("shipments"),
            F.sum("quantity_units").alias("units"),
            F.max("received_date").alias("last"),
        )
    )
    return (
        sites.join(receipts, col("site_id") == col("receiver"), "full")
        .groupBy(*site_columns)
        .agg(
            total("shipments").alias("shipments_received"),
            total("units").alias("units_received"),
            F.max("last").alias("last_received_date"),
        )
    )
