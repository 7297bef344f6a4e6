"""Drug safety analytics. These jobs read all adverse events, including serious ones, and are intended for admins."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lag,
    last,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from lotline.functions.business import days_between, is_serious
from lotline.functions.dates import utc_date
from lotline.gold.summaries import with_product_id
from lotline.operators.components import find_component_roots
from lotline.operators.frames import union_by_name
from lotline.operators.joins import join_lookup
from lotline.plans.tables import Source, open_tables
from lotline.session import materialize

_NORMAL_QUANTILE_95 = 1.96
_CASE_MATCH_COLUMNS = [
    "batch_id",
    "site_id",
    "event_type",
    "patient_age_band",
    "patient_sex",
]


def last_shipment_before_event(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event with the last shipment of its batch received at its site, and that shipment's excursion flag.

    This is an as-of join on the report date. Receipts and reports are aggregated by batch, site and day, so each
    partition of the forward-fill window has at most one row per calendar day.
    """
    tables = open_tables(spark, source)
    join_keys = ["batch_id", "site_id", "day"]
    events = tables["fact_adverse_event"].withColumnRenamed("report_date", "day")
    event_batch_sites = events.select("batch_id", "site_id").distinct()
    receipts = join_lookup(
        tables["fact_shipment"], event_batch_sites, ["batch_id", "site_id"], "left_semi"
    ).select(
        "batch_id",
        "site_id",
        col("received_date").alias("day"),
        struct("shipment_id", "temperature_excursion_flag", "received_date").alias(
            "receipt"
        ),
    )
    timeline = (
        union_by_name([receipts, events.select(*join_keys)])
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.min("receipt").alias("receipt"),
            bool_or(col("receipt").isNull()).alias("has_report"),
        )
    )
    running_window = Window.partitionBy("batch_id", "site_id").orderBy("day")
    forward_filled = timeline.withColumn(
        "receipt", last("receipt", ignorenulls=True).over(running_window)
    )
    return join_lookup(
        events, forward_filled.filter("has_report AND receipt IS NOT NULL"), join_keys
    ).select(
        "event_id",
        "severity",
        "receipt.shipment_id",
        "receipt.temperature_excursion_flag",
        datediff("day", "receipt.received_date").alias("days_since_receipt"),
    )


def reporting_timeliness(
    spark: SparkSession, source: Source, deadline_days: int = 15
) -> DataFrame:
    """Summarize reporting delays and unreconciled counts for each site's serious adverse events.

    An event is late if it landed more than ``deadline_days`` after its report date. Undated events are counted separately.
    """
    delay_days = days_between("report_date", utc_date("_valid_from"))
    return (
        open_tables(spark, source)["silver_adverse_events"]
        .filter(is_serious(col("severity")))
        .groupBy("site_id")
        .agg(
            count("*").alias("sae_total"),
            count_if(delay_days > deadline_days).alias("late_total"),
            count_if(delay_days.isNull()).alias("undated_total"),
            F.max(delay_days).alias("longest_delay_days"),
            count_if(~col("reconciled_flag").eqNullSafe(True)).alias(
                "unreconciled_total"
            ),
        )
    )


def reporting_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the proportional reporting ratio (PRR) and its lower 95% confidence bound per product and event type.

    The PRR compares an event type's share of the product's events with its share of all other products' events
    (Evans, Waller and Davis, 2001). It is null if no other product has that event type.
    """
    tables = open_tables(spark, source)
    batch_counts = (
        tables["fact_adverse_event"].groupBy("batch_id", "event_type").count()
    )
    counts_with_product = with_product_id(
        batch_counts, tables["fact_batch_release"], "inner"
    ).dropna()
    pair_counts = materialize(
        counts_with_product.groupBy("product_id", "event_type").agg(
            F.sum("count").alias("pair_events")
        )
    )
    product_counts = pair_counts.groupBy("product_id").agg(
        F.sum("pair_events").alias("product_events")
    )
    type_counts = pair_counts.groupBy("event_type").agg(
        F.sum("pair_events").alias("type_events")
    )

    pair_events = col("pair_events")
    product_events = col("product_events")
    comparator_type_events = col("type_events") - pair_events
    comparator_events = pair_counts.agg(F.sum("pair_events")).scalar() - product_events
    prr = (pair_events / product_events) / (comparator_type_events / comparator_events)
    log_prr_variance = (1 / pair_events - 1 / product_events) + (
        1 / comparator_type_events - 1 / comparator_events
    )
    lower_bound = prr * exp(-_NORMAL_QUANTILE_95 * sqrt(log_prr_variance))
    return join_lookup(
        join_lookup(pair_counts, product_counts, "product_id"),
        type_counts,
        "event_type",
    ).select(
        "product_id",
        "event_type",
        "pair_events",
        "product_events",
        "type_events",
        when(comparator_type_events > 0, prr).alias("prr"),
        when(comparator_type_events > 0, lower_bound).alias("prr_lower"),
    )


def batch_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each batch's event rate per unit received with that of the product's other batches.

    ``rate_ratio`` is observed events divided by those expected at the peer rate. ``rate_ratio_lower`` is its lower
    95% confidence bound; a value above 1 indicates an outlier. Batches with no product or no receipts are excluded.
    """
    tables = open_tables(spark, source)
    receipts = (
        tables["fact_shipment"]
        .dropna(subset=["received_date"])
        .select("batch_id", "quantity_units")
    )
    adverse_events = tables["fact_adverse_event"].select("batch_id", "is_serious")
    batch_totals = union_by_name([receipts, adverse_events]).groupBy("batch_id")
    batch_totals = batch_totals.agg(
        F.sum("quantity_units").alias("units_received"),
        count("is_serious").alias("events_total"),
        count_if("is_serious").alias("sae_total"),
    )
    releases_with_product = tables["fact_batch_release"].dropna(subset=["product_id"])
    batches = materialize(
        with_product_id(
            batch_totals.filter("units_received > 0"), releases_with_product, "inner"
        )
    )
    units = col("units_received")
    events = col("events_total")
    product_totals = batches.groupBy("product_id").agg(
        F.sum(units).alias("all_units"), F.sum(events).alias("all_events")
    )
    peer_events = col("all_events") - events
    expected_events = try_divide(
        units.cast("double") * peer_events, col("all_units") - units
    )
    ratio = try_divide(events, expected_events)
    lower_bound = when(
        ratio > 0,
        ratio * exp(-_NORMAL_QUANTILE_95 * sqrt(1 / events + 1 / peer_events)),
    )
    return join_lookup(batches, product_totals, "product_id").select(
        "batch_id",
        "product_id",
        units,
        events,
        "sae_total",
        (100_000 * events / units).alias("events_per_100k_units"),
        expected_events.alias("expected_events"),
        ratio.alias("rate_ratio"),
        lower_bound.alias("rate_ratio_lower"),
    )


def duplicate_cases(
    spark: SparkSession, source: Source, max_gap_days: int = 7
) -> DataFrame:
    """Return events that are likely duplicate reports of one case, with the case's id, event count and seriousness.

    Reports form a case if they match on batch, site, event type, age band and sex, with at most ``max_gap_days``
    between consecutive reports. Events are aggregated by day before sessionizing to bound the window partition size.
    """
    daily_keys = [*_CASE_MATCH_COLUMNS, "report_date"]
    events = open_tables(spark, source)["fact_adverse_event"].dropna(subset=daily_keys)
    daily_events = events.groupBy(*daily_keys).agg(
        count("*").alias("events"),
        F.min("event_id").alias("first_event"),
        bool_or("is_serious").alias("serious"),
    )
    date_window = Window.partitionBy(*_CASE_MATCH_COLUMNS).orderBy("report_date")
    with_gaps = daily_events.withColumn(
        "gap", datediff("report_date", lag("report_date").over(date_window))
    )
    sessionized = with_gaps.withColumn(
        "case_no", count_if(col("gap") > max_gap_days).over(date_window)
    )
    case_window = Window.partitionBy(*_CASE_MATCH_COLUMNS, "case_no")
    cases = sessionized.select(
        *daily_keys,
        min_by("first_event", "report_date").over(case_window).alias("case_id"),
        F.sum("events").over(case_window).alias("case_events"),
        bool_or("serious").over(case_window).alias("case_is_serious"),
    )
    duplicates = join_lookup(
        events, cases.filter("case_events > 1"), daily_keys, "inner"
    )
    return duplicates.select("event_id", "case_id", "case_events", "case_is_serious")


def serious_event_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster batches into connected components, linking batches that have serious events at the same site.

    The cluster id is its lowest batch id. Linking each site's batches to the site's lowest batch id gives the same
    components as linking all pairs, with at most one edge per batch-site pair.
    """
    tables = open_tables(spark, source)
    serious_events = tables["fact_adverse_event"].filter(
        "is_serious AND site_id IS NOT NULL"
    )
    event_counts = serious_events.groupBy("batch_id", "site_id").agg(
        count("*").alias("events")
    )
    batch_sites = materialize(
        join_lookup(
            event_counts,
            tables["fact_batch_release"].select("batch_id"),
            "batch_id",
            "left_semi",
        )
    )
    site_anchors = batch_sites.groupBy("site_id").agg(F.min("batch_id").alias("anchor"))
    edges = join_lookup(batch_sites, site_anchors, "site_id")
    roots = find_component_roots(edges, "batch_id", "anchor").withColumnRenamed(
        "node", "batch_id"
    )

    batch_totals = edges.groupBy("batch_id").agg(
        F.sum("events").alias("events"),
        count_if(col("batch_id") == col("anchor")).alias("anchored_sites"),
    )
    batches = batch_totals.join(roots, "batch_id", "left").withColumn(
        "cluster_id", coalesce("root", "batch_id")
    )
    clusters = batches.groupBy("cluster_id").agg(
        count("*").alias("cluster_batches"),
        F.sum("anchored_sites").alias("cluster_sites"),
        F.sum("events").alias("cluster_sae_total"),
    )
    return join_lookup(batches, clusters, "cluster_id").select(
        "batch_id", *clusters.columns
    )
