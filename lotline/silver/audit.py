"""Data quality audits of the cleaning step: cast failures, rule failures and row count reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    min_by,
    struct,
    when,
)

from lotline.feeds import ARRIVAL_ORDER_COLUMNS, FEEDS, Feed
from lotline.functions.business import total
from lotline.functions.parsing import parse
from lotline.operators.frames import create_literal_df, union_by_name
from lotline.operators.rules import (
    failed_rules,
    passes_all_rules,
    count_failures_by_rule,
)
from lotline.operators.sieve import split_duplicate_candidates
from lotline.plans.tables import Source, read_landed_lines
from lotline.silver.cleaning import (
    get_first_arrivals,
    cast_columns,
    cast_with_raw_rejects,
)
from lotline.warehouse import Warehouse

QUARANTINE_TABLE = "silver_quarantine"


def rule_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count the first arrivals that fail each drop and warn rule. A row may fail multiple rules."""

    def compute_feed_metrics(feed: Feed) -> DataFrame:
        first_arrivals_df = get_first_arrivals(
            read_landed_lines(spark, source, feed), feed
        )
        counts_df = count_failures_by_rule(
            first_arrivals_df, feed.rules, failed_rules(feed.rules)
        )
        return counts_df.select(lit(feed.silver_table).alias("table_name"), "*")

    return union_by_name(compute_feed_metrics(feed) for feed in FEEDS if feed.rules)


def get_dropped_lines(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return first arrivals that fail a drop rule, each with the count of later valid rows lost to deduplication.

    For valid rows, only the key and arrival order columns are shuffled.
    """
    is_valid = col("_raw").isNull()
    arrival_order = struct(*ARRIVAL_ORDER_COLUMNS)
    reject_details = struct(
        failed_rules(feed.drop_rules).alias("failed_rules"),
        col("_raw").alias("raw_fields"),
    )
    key_summary_df = (
        cast_with_raw_rejects(landed_df, feed)
        .groupBy(*feed.key)
        .agg(
            F.min(when(~is_valid, arrival_order)).alias("first_bad"),
            min_by(
                when(~is_valid, reject_details), when(~is_valid, arrival_order)
            ).alias("reject"),
            F.min(when(is_valid, arrival_order)).alias("first_good"),
            count_if(is_valid).alias("hidden_valid_lines"),
        )
    )
    return key_summary_df.filter(
        "first_bad IS NOT NULL AND (first_good IS NULL OR first_bad < first_good)"
    ).select(
        lit(feed.silver_table).alias("table_name"),
        "first_bad.*",
        "reject.*",
        "hidden_valid_lines",
    )


def quarantine(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write dropped rows and their failed rules to ``silver_quarantine``. Raw fields are stored but not returned."""
    dropped_df = union_by_name(
        get_dropped_lines(read_landed_lines(spark, source, feed), feed)
        for feed in FEEDS
        if feed.drop_rules
    )
    comment = "Lines that a drop rule keeps out of silver, with their raw fields."
    return (
        (warehouse or Warehouse.scratch(spark))
        .overwrite(QUARANTINE_TABLE, dropped_df, comment)
        .drop("raw_fields")
    )


def row_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count each feed's input rows as kept, dropped, or identical or conflicting duplicates of the first arrival.

    Only rows with a potentially duplicated key are sorted and shuffled. The rest are counted map-side.
    """

    def reconcile_counts(feed: Feed) -> DataFrame:
        unique_df, candidates_df = split_duplicate_candidates(
            cast_columns(read_landed_lines(spark, source, feed), feed), feed.key
        )
        is_valid = passes_all_rules(feed.drop_rules).alias("kept")
        versions_df = candidates_df.groupBy(*feed.columns).agg(
            count("*").alias("alike"),
            F.min(struct(*ARRIVAL_ORDER_COLUMNS)).alias("arrival"),
        )
        key_summary_df = (
            versions_df.groupBy(*feed.key)
            .agg(
                F.min(struct("arrival", "alike", is_valid)).alias("first"),
                F.sum("alike").alias("lines"),
            )
            .select("first.kept", "first.alike", "lines")
            .unionByName(
                unique_df.select(is_valid, lit(1).alias("alike"), lit(1).alias("lines"))
            )
        )
        return key_summary_df.agg(
            lit(feed.name).alias("entity"),
            total("lines").alias("lines_in"),
            count_if("kept").alias("rows_kept"),
            count_if(~col("kept")).alias("rows_dropped"),
            total(col("alike") - 1).alias("repeats_identical"),
            total(col("lines") - col("alike")).alias("repeats_conflicting"),
        )

    return union_by_name(map(reconcile_counts, FEEDS))


def typing_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing, valid and invalid counts and the top invalid value per date, integer and boolean column."""
    typed_columns = [
        (feed.name, name, dtype)
        for feed in FEEDS
        for name, dtype in feed.columns.items()
        if dtype != "string"
    ]

    def get_parse_results(feed: Feed) -> DataFrame:
        """Return one row per value. Valid values get null text, so they aggregate to one count before the shuffle."""
        result_structs = []
        for index, (entity, name, dtype) in enumerate(typed_columns):
            if entity == feed.name:
                raw_text = col(name)
                is_valid = parse(name, dtype).isNotNull()
                invalid_text = when(~is_valid & (raw_text != ""), raw_text)
                result_structs.append(
                    struct(
                        lit(index).alias("number"),
                        is_valid.alias("valid"),
                        invalid_text.alias("text"),
                    )
                )
        landed_df = read_landed_lines(spark, source, feed)
        return landed_df.select(array(*result_structs).alias("values")).select(
            inline_outer("values")
        )

    row_count = col("count")
    is_valid = col("valid")
    is_invalid = col("text").isNotNull()
    stats_df = (
        union_by_name(map(get_parse_results, FEEDS))
        .groupBy("number", "valid", "text")
        .count()
        .groupBy("number")
        .agg(
            total(when(~is_valid & ~is_invalid, row_count)).alias("missing_values"),
            total(when(is_valid, row_count)).alias("valid_values"),
            total(when(is_invalid, row_count)).alias("invalid_values"),
            min_by("text", when(is_invalid, struct(-row_count, "text"))).alias(
                "top_invalid_text"
            ),
        )
    )
    indexed_columns = [(index, *column) for index, column in enumerate(typed_columns)]
    columns_df = create_literal_df(
        spark,
        indexed_columns,
        "number int, entity string, column_name string, target_type string",
    )
    return columns_df.join(stats_df, "number", "left").fillna(0).drop("number")
