"""SCD Type 2 change history. Tracks every version of a record, whereas silver tables keep only the first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from lotline.feeds import ARRIVAL_ORDER_COLUMNS, SITES, Feed
from lotline.operators.sequence import assign_range_slices, with_lag_and_lead
from lotline.plans.tables import Source, read_landed_lines
from lotline.silver.cleaning import cast_columns


def build_change_history(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record version with its validity interval. The feed must have a single-column key.

    A new version starts when any typed value differs from the key's previous row, even if it reverts to an older value.
    """
    (key,) = feed.key
    sliced_df = assign_range_slices(
        cast_columns(landed_df, feed).dropna(subset=[key]).distinct(),
        key,
        ARRIVAL_ORDER_COLUMNS,
    )
    values = struct(*feed.columns)
    changes_df = with_lag_and_lead(
        sliced_df, key, ARRIVAL_ORDER_COLUMNS, values
    ).filter(~values.eqNullSafe(col("previous")))
    return with_lag_and_lead(
        changes_df.select(*sliced_df.columns),
        key,
        ARRIVAL_ORDER_COLUMNS,
        col("landed_ts"),
    ).select(
        *feed.columns,
        col("position").cast("int").alias("version_no"),
        col("landed_ts").alias("_valid_from"),
        col("next").alias("_valid_to"),
    )


def site_change_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the audit trail for trial sites. Investigator names are not masked."""
    return build_change_history(read_landed_lines(spark, source, SITES), SITES)
