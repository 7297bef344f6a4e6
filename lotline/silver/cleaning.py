"""Clean landed rows for silver: cast types, deduplicate by first arrival per key, then apply the drop rules.

The order matters. A first arrival that fails a rule still suppresses later rows with the same key, which
matches the behavior of streaming deduplication.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_from_arrays,
    struct,
    when,
)

from lotline.feeds import ARRIVAL_ORDER_COLUMNS, SHIPMENTS, Feed
from lotline.functions.parsing import parse
from lotline.operators.dedup import Dedup, first_per_key
from lotline.operators.rules import passes_all_rules
from lotline.operators.sieve import split_duplicate_candidates
from lotline.sources.landed import read_landed

AUDIT_COLUMNS = ("_source_system", "_valid_from")


def cast_columns(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's columns to their declared types. Other columns pass through unchanged."""
    return landed_df.withColumns(
        {name: parse(name, dtype) for name, dtype in feed.columns.items()}
    )


def cast_with_raw_rejects(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's columns. For rows that fail a drop rule, ``_raw`` maps each column name to its raw value."""
    raw_columns = {f"_text_{name}": col(name) for name in feed.columns}
    raw_map = map_from_arrays(lit(list(feed.columns)), array(*raw_columns))
    typed_df = cast_columns(landed_df.withColumns(raw_columns), feed)
    return typed_df.withColumn(
        "_raw", when(~passes_all_rules(feed.drop_rules), raw_map)
    ).drop(*raw_columns)


def get_first_arrivals(
    landed_df: DataFrame, feed: Feed, dedup: Dedup = first_per_key
) -> DataFrame:
    """Cast the feed's columns, then deduplicate to the earliest row per key."""
    return dedup(cast_columns(landed_df, feed), feed.key, ARRIVAL_ORDER_COLUMNS)


def select_with_audit_columns(
    df: DataFrame, feed: Feed, *extra_columns: Column | str
) -> DataFrame:
    """Select the feed's columns plus audit columns for source system, landing time, file and line number."""
    return df.select(
        *feed.columns,
        lit(feed.system).alias("_source_system"),
        col("landed_ts").alias("_valid_from"),
        col("source_file").alias("_source_file"),
        col("line_no").alias("_line_no"),
        *extra_columns,
    )


def clean(landed_df: DataFrame, feed: Feed, dedup: Dedup = first_per_key) -> DataFrame:
    """Build the silver rows from a feed's full history."""
    return select_with_audit_columns(
        get_first_arrivals(landed_df, feed, dedup).filter(
            passes_all_rules(feed.drop_rules)
        ),
        feed,
    )


def clean_rules_first(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the earliest row that passes the drop rules for each key.

    ``recovered`` flags keys that ``clean`` drops because an invalid row arrived first. Only rows with a potentially
    duplicated key are sorted and shuffled. ``landed_df`` is scanned three times, so it must be deterministic.
    """
    is_valid = col("_valid")
    arrival_order = struct(*ARRIVAL_ORDER_COLUMNS)
    value_columns = [name for name in feed.columns if name not in feed.key]
    unique_df, candidates_df = split_duplicate_candidates(
        cast_columns(landed_df, feed), feed.key
    )
    valid_unique_df = unique_df.filter(passes_all_rules(feed.drop_rules)).select(
        *feed.columns, arrival_order.alias("arrival")
    )
    first_valid_df = (
        candidates_df.withColumn("_valid", passes_all_rules(feed.drop_rules))
        .groupBy(*feed.key)
        .agg(
            F.min(
                when(is_valid, struct(arrival_order.alias("arrival"), *value_columns))
            ).alias("good"),
            F.min(when(~is_valid, arrival_order)).alias("first_bad"),
        )
        .filter(col("good").isNotNull())
        .select(*feed.key, "good.*", "first_bad")
    )
    return first_valid_df.unionByName(valid_unique_df, allowMissingColumns=True).select(
        *feed.columns,
        col("arrival.landed_ts").alias("_valid_from"),
        coalesce(col("first_bad") < col("arrival"), lit(False)).alias("recovered"),
    )


def shipments_rules_first(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess all shipments, validating before deduplicating to recover those whose first row was invalid."""
    return clean_rules_first(read_landed(spark, folder, SHIPMENTS.name), SHIPMENTS)
