"""Detect anomalous stock counts from each inventory position's history.

Stock follows a sawtooth: it falls a little every day and jumps on delivery. Each position's typical daily
usage, its spread and the typical delivery size are estimated from quantiles of its stock changes, which are
robust to outliers. A position has at most one row per day, which bounds the window partition size.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile,
    percentile_approx,
    sqrt,
    when,
)

from lotline.analytics.inventory import (
    POSITION_KEYS,
    get_valid_snapshots,
    daily_position_window,
)
from lotline.operators.joins import join_lookup
from lotline.plans.tables import Source, open_tables
from lotline.session import materialize

# An increase below this fraction of the median delivery size is not treated as a delivery.
_MIN_DELIVERY_RATIO = 0.25


def score_snapshots(
    spark: SparkSession, source: Source, threshold: float = 6.0, min_samples: int = 14
) -> DataFrame:
    """Return every snapshot with its ``expected_qty``, ``score`` and ``anomaly`` type, if any.

    A ``miscount`` deviates sharply from the previous count, while the next count returns to the trend. An
    ``unexplained_loss`` is an unusually large drop that persists. An ``unexplained_gain`` is an increase too small
    to be a delivery. The score is the distance, in units of spread, from typical usage or a typical delivery,
    whichever is closer. The count following a miscount is compared with the count preceding the miscount.

    A position with fewer than ``min_samples`` decreasing or unchanged counts falls back to pooled statistics for
    its product, then its distribution center. ``score`` and ``is_anomaly`` are null for a position's first
    snapshot, and when the pooled samples are also too small.
    """
    snapshots = _with_usage_stats(
        _with_adjacent_snapshots(get_valid_snapshots(open_tables(spark, source))),
        min_samples,
    )
    quantity = col("on_hand_qty")
    days_before = col("days_before")
    z_score = _z_score(quantity, days_before)
    next_z_score = _z_score(col("after"), days_before + col("days_after"))
    reverts_to_trend = F.abs(next_z_score) < least(F.abs(z_score) / 3, lit(threshold))
    scored = snapshots.withColumns(
        {
            "expected_qty": _expected_quantity(days_before),
            "surprise": z_score,
            "next_surprise": next_z_score,
            "is_miscount": coalesce(
                (F.abs(z_score) > threshold) & reverts_to_trend, lit(False)
            ),
        }
    )
    scored = scored.withColumn(
        "undoes_miscount",
        lag("is_miscount", default=False).over(daily_position_window()),
    )
    is_increase = (
        (quantity > col("before")) & ~col("is_miscount") & ~col("undoes_miscount")
    )
    gain = when(is_increase, quantity - col("expected_qty"))
    median_delivery = percentile(gain, 0.5).over(Window.partitionBy(*POSITION_KEYS))
    # An increase within one spread is noise. Short histories give poor delivery estimates, so use a higher cutoff.
    is_significant_increase = col("surprise") > when(
        col("own_quantiles").isNotNull(), 1
    ).otherwise(threshold)
    anomaly = (
        when(col("undoes_miscount"), None)
        .when(col("is_miscount"), "miscount")
        .when(col("surprise") < -threshold, "unexplained_loss")
        .when(
            is_significant_increase & (gain < _MIN_DELIVERY_RATIO * median_delivery),
            "unexplained_gain",
        )
    )
    # Delivery sizes vary multiplicatively, so use a log scale on which the minimum delivery scores at the threshold.
    delivery_score = (
        threshold * log(gain / median_delivery) / math.log(_MIN_DELIVERY_RATIO)
    )
    usage_score = when(
        col("undoes_miscount"), lag("next_surprise").over(daily_position_window())
    ).otherwise(col("surprise"))
    score = least(F.abs(usage_score), F.abs(delivery_score))
    return scored.withColumns({"anomaly": anomaly, "score": score}).select(
        *POSITION_KEYS,
        "snapshot_date",
        "on_hand_qty",
        "expected_qty",
        "usual_daily_use",
        "score",
        when(col("score").isNotNull(), col("anomaly").isNotNull()).alias("is_anomaly"),
        "anomaly",
    )


def stock_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Return only the anomalous snapshots, which identify the positions to recount."""
    return score_snapshots(spark, source).filter("is_anomaly").drop("is_anomaly")


def _with_adjacent_snapshots(snapshots: DataFrame) -> DataFrame:
    window = daily_position_window()
    return snapshots.withColumns(
        {
            "before": lag("on_hand_qty").over(window),
            "after": lead("on_hand_qty").over(window),
            "days_before": datediff("snapshot_date", lag("snapshot_date").over(window)),
            "days_after": datediff(lead("snapshot_date").over(window), "snapshot_date"),
        }
    )


def _with_usage_stats(df: DataFrame, min_samples: int) -> DataFrame:
    """Add median daily usage and its spread. Drops to zero are excluded because a stockout censors usage."""
    quantity = col("on_hand_qty")
    window = Window.partitionBy(*POSITION_KEYS)
    decrease = col("before") - quantity
    daily_use = when((decrease >= 0) & (quantity > 0), decrease / col("days_before"))
    df = materialize(df.withColumn("daily_use", daily_use))
    quantile_levels = [0.5, 0.9]
    pooled_df = df
    pooled_quantiles = when(
        count("daily_use") >= min_samples,
        percentile_approx("daily_use", quantile_levels),
    )
    for key in POSITION_KEYS:
        pooled_df = join_lookup(
            pooled_df, df.groupBy(key).agg(pooled_quantiles.alias(f"of_{key}")), key
        )
    position_quantiles = when(
        count("daily_use").over(window) >= min_samples,
        percentile("daily_use", quantile_levels).over(window),
    )
    quantiles = coalesce("own_quantiles", "of_product_id", "of_dc_id")
    stats_df = pooled_df.withColumn("own_quantiles", position_quantiles).withColumn(
        "quantiles", quantiles
    )
    median = col("quantiles")[0]
    p90 = col("quantiles")[1]
    spread = greatest(p90 - median, median / 4, lit(1.0))
    return stats_df.withColumns({"usual_daily_use": median, "spread": spread})


def _expected_quantity(days: Column) -> Column:
    remaining = col("before") - col("usual_daily_use") * days
    return when(remaining < 0, 0.0).otherwise(remaining)


def _z_score(quantity: Column, days: Column) -> Column:
    return (quantity - _expected_quantity(days)) / (col("spread") * sqrt(days))
