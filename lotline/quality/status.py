"""Reports on logged data quality results. They read only ``dq_results`` and do not rerun any checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lag,
    lit,
    max_by,
    regexp_extract_all,
    row_number,
    substring_index,
    when,
)

from lotline.gold.star import Tables
from lotline.quality.gate import RESULT_LOG
from lotline.quality.history import build_scorecard, compute_check_trend


def read_logged_runs(tables: Tables) -> DataFrame:
    """Read the result log, numbering runs from 1 by timestamp and parsing ``violations`` from ``detail``.

    Uses only the five columns common to all versions of the log schema. The unpartitioned window has one row per run.
    """
    log_df = tables[RESULT_LOG].select(
        "table_name", "check_name", "passed", "detail", "run_ts"
    )
    runs_df = (
        log_df.select("run_ts")
        .distinct()
        .withColumn("run_no", row_number().over(Window.orderBy("run_ts")))
    )
    check_type = substring_index("check_name", ":", 1)
    first_count, second_count = (
        get(regexp_extract_all("detail", lit(r"(\d+)")), i).cast("bigint")
        for i in (0, 1)
    )
    failed_flag = (~col("passed")).cast("bigint")
    violations = (
        when(check_type == "freshness", failed_flag)
        .when(check_type == "uniqueness", first_count - second_count)
        .otherwise(first_count)
    )
    return log_df.join(runs_df, "run_ts").withColumn("violations", violations)


def check_status(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each check's latest result, the first run of its current failure streak, and its change in violations."""
    results_df = read_logged_runs(tables)
    check_window = Window.partitionBy("table_name", "check_name").orderBy("run_no")
    is_failure_start = ~col("passed") & lag("passed", default=True).over(check_window)
    violations_change = col("violations") - lag("violations").over(check_window)
    results_df = results_df.withColumns(
        {
            "violations_change": violations_change,
            "failure_start": when(is_failure_start, col("run_no")),
        }
    )
    return results_df.groupBy("table_name", "check_name").agg(
        *(max_by(name, "run_no").alias(name) for name in ("passed", "detail")),
        count("*").alias("runs_total"),
        count_if(~col("passed")).alias("runs_failed"),
        when(~max_by("passed", "run_no"), F.max("failure_start")).alias(
            "failing_since_run"
        ),
        *(
            max_by(name, "run_no").alias(name)
            for name in ("violations", "violations_change")
        ),
    )


def logged_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row per check and logged run, with the change in violations and a regression flag."""
    return compute_check_trend(read_logged_runs(tables))


def logged_scorecard(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the scorecard of passed and total checks for each logged run."""
    return build_scorecard(tables[RESULT_LOG])
