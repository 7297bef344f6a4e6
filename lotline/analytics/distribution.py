"""Approximate distribution reach and transit times, using sketches whose size is independent of shipment volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    year,
)

from lotline.gold.summaries import with_product_id
from lotline.operators.dedup import first_per_key_in_place
from lotline.plans.tables import Source, open_tables


def product_reach(
    spark: SparkSession, source: Source, precision: int = 13
) -> DataFrame:
    """Estimate the distinct sites, centers and batches in each product's shipments, by year and overall.

    Shipments are pre-aggregated into HyperLogLog sketches by batch and year to limit skew in the product join:
    even the largest batch has one row per year. Sketches use ``2 ** precision`` registers, giving a standard
    error of about 1% at the default precision.
    """
    tables = open_tables(spark, source, first_per_key_in_place)
    batch_sketches = (
        tables["fact_shipment"]
        .groupBy("batch_id", year("ship_date").alias("year"))
        .agg(
            count("*").alias("shipments"),
            hll_sketch_agg("site_id", precision).alias("sites"),
            hll_sketch_agg("dc_id", precision).alias("centers"),
        )
    )
    rollup_levels = expr("stack(2, 'year', year, 'all', NULL) AS (level, ship_year)")
    return (
        with_product_id(batch_sketches, tables["fact_batch_release"])
        .select("*", rollup_levels)
        .groupBy("level", "product_id", "ship_year")
        .agg(
            F.sum("shipments").alias("shipments_total"),
            hll_sketch_estimate(hll_union_agg("sites")).alias("approx_sites"),
            hll_sketch_estimate(hll_union_agg("centers")).alias("approx_centers"),
            hll_sketch_estimate(hll_sketch_agg("batch_id", precision)).alias(
                "approx_batches"
            ),
        )
    )


def transit_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 transit days per center and carrier, with a rank error of at most ``1 / accuracy``.

    Receipts dated before dispatch are recording errors and are excluded.
    """
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    percentiles = percentile_approx("transit_days", list(quantiles.values()), accuracy)
    return (
        open_tables(spark, source, first_per_key_in_place)["fact_shipment"]
        .filter("transit_days >= 0")
        .groupBy("dc_id", "carrier")
        .agg(
            count("*").alias("shipments_total"),
            *(percentiles[i].alias(name) for i, name in enumerate(quantiles))
        )
    )
