"""The three monthly summaries. A null product, center or month forms its own group, so no rows are dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if

from lotline.functions.business import (
    count_true,
    excursion_rate_pct,
    release_rate_pct,
    sae_rate_pct,
)
from lotline.functions.dates import month_start
from lotline.operators.joins import join_lookup


def with_product_id(df: DataFrame, batches: DataFrame, how: str = "left") -> DataFrame:
    """Look up ``product_id`` by ``batch_id``. With the default left join, unmatched rows get null."""
    return join_lookup(df, batches.select("batch_id", "product_id"), "batch_id", how)


def batch_quality(batches: DataFrame) -> DataFrame:
    batch_count = count("*")
    released_count = count_if("is_released")
    return batches.groupBy(
        "product_id", month_start("manufacture_date").alias("mfg_month")
    ).agg(
        batch_count.alias("batches_total"),
        released_count.alias("batches_released"),
        count_if("is_rejected").alias("batches_rejected"),
        avg("days_to_release").alias("avg_days_to_release"),
        release_rate_pct(released_count, batch_count).alias("release_rate_pct"),
    )


def supply_chain(shipments: DataFrame, *more_figures: Column) -> DataFrame:
    """Aggregate shipment KPIs by distribution center and month. Supports batch and streaming DataFrames."""
    shipment_count = count("*")
    excursion_count = count_true("temperature_excursion_flag")
    return shipments.groupBy("dc_id", month_start("ship_date").alias("ship_month")).agg(
        shipment_count.alias("shipments_total"),
        avg("transit_days").alias("avg_transit_days"),
        excursion_count.alias("excursions_total"),
        excursion_rate_pct(excursion_count, shipment_count).alias("excursion_rate_pct"),
        *more_figures,
    )


def safety_signals(events: DataFrame, batches: DataFrame) -> DataFrame:
    """Aggregate adverse events by product and month, pre-aggregating by batch and month to avoid join skew."""
    counts_by_batch = events.groupBy(
        "batch_id", month_start("report_date").alias("report_month")
    ).agg(count("*").alias("events"), count_if("is_serious").alias("serious"))
    event_count = F.sum("events")
    serious_count = F.sum("serious")
    return (
        with_product_id(counts_by_batch, batches)
        .groupBy("product_id", "report_month")
        .agg(
            event_count.alias("events_total"),
            serious_count.alias("sae_total"),
            sae_rate_pct(serious_count, event_count).alias("sae_rate_pct"),
        )
    )
