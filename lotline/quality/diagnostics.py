"""Non-blocking diagnostics that explain quality gate failures or cover what the gate does not check."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftright,
    when,
)

from lotline.feeds import ARRIVAL_ORDER_COLUMNS, BATCHES, FEEDS, Feed
from lotline.functions.business import total
from lotline.functions.parsing import empty_to_null
from lotline.gold.star import RELATIONSHIPS, Relationship
from lotline.operators.frames import (
    create_literal_df,
    select_choice_columns,
    union_by_name,
)
from lotline.plans.tables import Source, read_landed_lines, open_tables
from lotline.quality.checks import STANDARD_SUITE, count_foreign_key_usage

FRESHNESS_AS_OF = datetime(2027, 1, 4, tzinfo=UTC)


def raw_key_uniqueness(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the completeness and uniqueness of each feed's untyped key, before deduplication hides any issues."""
    tables = open_tables(spark, source)

    def profile_keys(feed: Feed) -> DataFrame:
        grouped_by_key = tables[feed.bronze_table].groupBy(
            *(empty_to_null(col(name)).alias(name) for name in feed.key)
        )
        row_count = col("count")
        has_null_key = reduce(or_, (col(name).isNull() for name in feed.key))
        return grouped_by_key.count().agg(
            lit(feed.name).alias("entity"),
            total(row_count).alias("row_count"),
            total(when(has_null_key, row_count)).alias("null_key_rows"),
            count("*").alias("distinct_keys"),
            count_if(row_count > 1).alias("repeated_keys"),
        )

    check_flags = {
        "is_complete": col("null_key_rows") == 0,
        "is_unique": col("row_count") == col("distinct_keys"),
    }
    return union_by_name(map(profile_keys, FEEDS)).withColumns(check_flags)


def orphan_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the foreign key values that fail the gate's referential integrity checks, with row counts and causes."""
    tables = open_tables(spark, source)
    relationships = STANDARD_SUITE.links
    orphans_df = (
        count_foreign_key_usage(tables, relationships)
        .filter(col("parent_run").isNull())
        .select("*", *_relationship_name_columns(relationships))
    )
    landed_batches_df = (
        tables[BATCHES.bronze_table]
        .select(col("batch_id").alias("key_value"))
        .distinct()
    )
    cause = (
        when(col("key_value").isNull(), "null_key")
        .when(
            col("landed") & (col("parent_table") == "fact_batch_release"),
            "dropped_by_rule",
        )
        .otherwise("never_landed")
    )
    return orphans_df.join(
        landed_batches_df.withColumn("landed", lit(True)), "key_value", "left"
    ).select(
        "table_name",
        "column_name",
        "key_value",
        col("rows").alias("orphan_rows"),
        cause.alias("cause"),
    )


def extended_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphan rows for the star schema relationships that the quality gate does not check."""
    relationships = [rel for rel in RELATIONSHIPS if rel not in STANDARD_SUITE.links]
    link_numbers_df = create_literal_df(
        spark, [(link_no,) for link_no in range(len(relationships))], "link_no int"
    )
    orphan_count = total(when(col("parent_run").isNull(), col("rows")))
    return (
        union_by_name(
            [
                count_foreign_key_usage(open_tables(spark, source), relationships),
                link_numbers_df,
            ]
        )
        .groupBy("link_no")
        .agg(total("rows").alias("rows_checked"), orphan_count.alias("orphan_rows"))
        .select(
            *_relationship_name_columns(relationships),
            "rows_checked",
            "orphan_rows",
            (col("orphan_rows") == 0).alias("passed")
        )
    )


def feed_freshness(
    spark: SparkSession,
    source: Source,
    as_of: datetime = FRESHNESS_AS_OF,
    max_age: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Check that each feed has at least one row that landed at or after ``as_of - max_age``."""
    recent_count = count_if(col("landed_ts") >= as_of - max_age)
    metrics = [
        F.max("landed_ts").alias("latest_landed_ts"),
        recent_count.alias("recent_lines"),
        (recent_count > 0).alias("passed"),
    ]
    return union_by_name(
        read_landed_lines(spark, source, feed).agg(
            lit(feed.name).alias("entity"), *metrics
        )
        for feed in FEEDS
    )


def damaged_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return landed files with duplicate line numbers or with gaps between their first and last line number.

    Line numbers are packed into 64-bit bitmaps before the shuffle, which makes the exact distinct count cheap.
    """
    file_key = ["entity", "landed_ts", "source_file"]
    lines_df = union_by_name(
        read_landed_lines(spark, source, feed).select(
            lit(feed.name).alias("entity"), *ARRIVAL_ORDER_COLUMNS
        )
        for feed in FEEDS
    )
    bucket_stats_df = lines_df.groupBy(*file_key, shiftright("line_no", 6)).agg(
        count("*").alias("lines"),
        bit_count(bit_or(expr("shiftleft(1L, int(line_no & 63))"))).alias("numbers"),
        F.min("line_no").alias("lowest"),
        F.max("line_no").alias("highest"),
    )
    file_stats_df = bucket_stats_df.groupBy(*file_key).agg(
        F.sum("lines").alias("lines_total"),
        (F.sum("lines") - F.sum("numbers")).alias("lines_repeated"),
        (F.max("highest") - F.min("lowest") + 1 - F.sum("numbers")).alias(
            "lines_missing"
        ),
    )
    return file_stats_df.filter("lines_repeated > 0 OR lines_missing > 0")


def _relationship_name_columns(relationships: Sequence[Relationship]) -> list[Column]:
    return select_choice_columns(
        relationships, "link_no", "table_name", "column_name", "parent_table"
    )
