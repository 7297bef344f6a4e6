"""Compute row numbers, lag and lead within groups that may be too large for one task.

A window partitioned by key sorts all of that key's rows in a single task. Here the rows are first range-partitioned
into equal-sized slices by key and sort order. Windows then run within each slice, and a small summary of the
keys that span slices supplies the row offsets and lag/lead values at slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from lotline.session import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``_slice``.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(key, *order).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def with_lag_and_lead(
    sliced_df: DataFrame, key: str, order: Sequence[str], value: Column
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and ``value`` from the ``previous`` and ``next`` rows.

    ``sliced_df`` is the output of ``assign_range_slices``, or any subset of it. The key must not be null.
    """
    sort_key = struct(*order)
    slice_stats = sliced_df.groupBy(key, SLICE_COLUMN).agg(
        count("*").alias("rows"),
        min_by(value, sort_key).alias("head"),
        max_by(value, sort_key).alias("tail"),
    )
    key_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    boundaries = slice_stats.select(
        key,
        SLICE_COLUMN,
        (F.sum("rows").over(key_window) - col("rows")).alias("_rows_before"),
        lag("tail").over(key_window).alias("_before"),
        lead("head").over(key_window).alias("_after"),
        lead(SLICE_COLUMN).over(key_window).alias("_next_slice"),
    ).filter("_rows_before > 0 OR _next_slice IS NOT NULL")
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order)
    is_first = lag(SLICE_COLUMN).over(slice_window).isNull()
    is_last = lead(SLICE_COLUMN).over(slice_window).isNull()
    # Only a slice's first and last keys can span slices, so the broadcast has at most two rows per slice.
    return sliced_df.join(broadcast(boundaries), [key, SLICE_COLUMN], "left").select(
        *sliced_df.columns,
        (row_number().over(slice_window) + coalesce("_rows_before", lit(0))).alias(
            "position"
        ),
        when(is_first, col("_before"))
        .otherwise(lag(value).over(slice_window))
        .alias("previous"),
        when(is_last, col("_after"))
        .otherwise(lead(value).over(slice_window))
        .alias("next"),
    )
