"""Data quality history: backfills based on landing timestamps, per-check trends and per-run scorecards."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, when

from lotline.gold.star import GOLD_TABLES
from lotline.plans.tables import BRONZE_FEEDS, Source, read_landed_lines, open_tables
from lotline.quality.checks import FIRST_RUN_COLUMN, STANDARD_SUITE, run_checks
from lotline.session import run_concurrently, materialize

YEARLY_CUTOFFS = tuple(datetime(year, 10, 1, tzinfo=UTC) for year in range(2022, 2027))


def backfill_checks(
    spark: SparkSession, source: Source, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Evaluate the standard checks as of each cutoff and on current data, numbering the runs from 1.

    The first record for a key never changes, so gold at any point in time equals the current silver rows that had
    landed by then. All runs can therefore be computed by cleaning each feed once and running the checks in one pass.
    """
    tables = open_tables(spark, source)
    columns_by_table = STANDARD_SUITE.columns()

    def select_with_first_run(
        df: DataFrame, columns: Sequence[str], timestamp_column: str
    ) -> DataFrame:
        first_run = sum(
            ((col(timestamp_column) >= cutoff).cast("int") for cutoff in cutoffs),
            lit(1),
        )
        return df.select(*columns, first_run.alias(FIRST_RUN_COLUMN))

    def build_history(table: str) -> DataFrame:
        if table in BRONZE_FEEDS:
            landed_df = read_landed_lines(spark, source, BRONZE_FEEDS[table])
            return select_with_first_run(
                landed_df.withColumn("_ingested_ts", col("landed_ts")),
                columns_by_table[table],
                "landed_ts",
            )
        (silver_table,) = GOLD_TABLES[table].inputs
        return materialize(
            select_with_first_run(
                tables[silver_table], columns_by_table[table], "_valid_from"
            )
        )

    history_tables = dict(
        zip(
            columns_by_table,
            run_concurrently(spark, build_history, columns_by_table),
            strict=True,
        )
    )
    return run_checks(spark, history_tables, runs=len(cutoffs) + 1)


def compute_check_trend(results_df: DataFrame) -> DataFrame:
    """Compare each check result with its previous run, flagging a change from pass to fail as a regression."""
    check_window = Window.partitionBy("table_name", "check_name").orderBy("run_no")
    return results_df.select(
        "run_no",
        "table_name",
        "check_name",
        "violations",
        "passed",
        (col("violations") - lag("violations").over(check_window)).alias(
            "violations_change"
        ),
        (lag("passed", default=False).over(check_window) & ~col("passed")).alias(
            "regressed"
        ),
    )


def trend_over_runs(
    spark: SparkSession, source: Source, cutoffs: Sequence[datetime] = YEARLY_CUTOFFS
) -> DataFrame:
    """Return each check's trend across the given cutoffs and the current data, flagging regressions."""
    return compute_check_trend(backfill_checks(spark, source, cutoffs))


def build_scorecard(log_df: DataFrame) -> DataFrame:
    """Return one row per logged run with counts of passed checks, cumulative failures, violations and shipments.

    ``violations_total`` is null for runs logged without violation counts. The unpartitioned window has one row per run.
    """
    shipment_count = when(col("table_name") == "fact_shipment", col("rows_checked"))
    return log_df.groupBy("run_no").agg(
        count("*").alias("checks_total"),
        count_if("passed").alias("checks_passed"),
        F.sum(count_if(~col("passed")))
        .over(Window.orderBy("run_no"))
        .alias("failed_to_date"),
        F.sum("violations").alias("violations_total"),
        F.max(shipment_count).alias("shipments"),
    )
