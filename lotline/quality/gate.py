"""Quality gate: run the checks and log all results before raising on any failure."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StructType

from lotline.gold.star import GOLD_TABLES, Tables
from lotline.plans.tables import DerivedTables, Source
from lotline.quality.checks import STANDARD_SUITE, CheckSuite, run_checks
from lotline.session import run_concurrently
from lotline.warehouse import Warehouse

logger = logging.getLogger(__name__)

RESULT_LOG = "dq_results"

_LOG_COMMENT = "One row per quality check and run."
_LOG_COLUMNS = "run_no int, table_name string, check_name string, passed boolean, detail string, run_ts timestamp"


@dataclass(frozen=True)
class QualityScore:
    """Summary of a single run of the quality checks."""

    run_no: int
    total: int
    failures: tuple[Row, ...]

    @property
    def passed(self) -> int:
        return self.total - len(self.failures)

    def __str__(self) -> str:
        failures = (
            f"{check.table_name} {check.check_name}: {check.detail}"
            for check in self.failures
        )
        return "\n  ".join(
            [
                f"Quality run {self.run_no}: {self.passed} of {self.total} checks passed.",
                *failures,
            ]
        )


class QualityGateFailed(RuntimeError):
    """Raised when at least one check fails. The results have already been logged."""

    def __init__(self, score: QualityScore):
        super().__init__(str(score))
        self.score = score


def log_results(warehouse: Warehouse, results_df: DataFrame) -> DataFrame:
    """Append results to the log, offsetting run numbers by the last logged run, and return the appended rows."""
    warehouse.declare(RESULT_LOG, StructType.fromDDL(_LOG_COLUMNS), _LOG_COMMENT)
    last_run_no = warehouse[RESULT_LOG].agg(F.max("run_no")).first()[0] or 0
    log_entries_df = results_df.withColumns(
        {"run_no": col("run_no") + last_run_no, "run_ts": current_timestamp()}
    )
    warehouse.append(RESULT_LOG, log_entries_df, _LOG_COMMENT)
    return warehouse[RESULT_LOG].filter(col("run_no") > last_run_no)


def check_quality(
    warehouse: Warehouse,
    suite: CheckSuite = STANDARD_SUITE,
    tables: Tables | None = None,
) -> QualityScore:
    """Run the checks on the warehouse, or on ``tables`` if given, log the results and return the score."""
    logged_df = log_results(
        warehouse,
        run_checks(warehouse.spark, warehouse if tables is None else tables, suite),
    )
    results = sorted(
        logged_df.select(
            "table_name", "check_name", "passed", "detail", "run_no"
        ).collect()
    )
    score = QualityScore(
        results[0].run_no,
        len(results),
        tuple(check for check in results if not check.passed),
    )
    logger.log(logging.WARNING if score.failures else logging.INFO, "%s", score)
    return score


def enforce_quality(
    warehouse: Warehouse,
    suite: CheckSuite = STANDARD_SUITE,
    tables: Tables | None = None,
) -> QualityScore:
    """Run ``check_quality`` and raise ``QualityGateFailed`` if any check fails."""
    score = check_quality(warehouse, suite, tables)
    if score.failures:
        raise QualityGateFailed(score)
    return score


def checkpoint(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the quality gate and return the logged results without raising on failed checks.

    Results are logged to ``warehouse``, which defaults to a scratch warehouse. If ``source`` is a landing folder,
    the checked gold columns are first materialized in a scratch schema to avoid cleaning a feed once per check.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    try:
        score = enforce_quality(
            warehouse,
            tables=(
                _load_tables_to_check(spark, source)
                if isinstance(source, str)
                else source
            ),
        )
    except QualityGateFailed as error:
        score = error.score
    results_df = warehouse[RESULT_LOG].filter(col("run_no") == score.run_no)
    return results_df.select("table_name", "check_name", "passed", "detail")


def _load_tables_to_check(spark: SparkSession, folder: str) -> Tables:
    derived_tables = DerivedTables(spark, folder)
    scratch_warehouse = Warehouse.scratch(spark)
    columns_by_table = STANDARD_SUITE.columns()

    def load_table(table: str) -> DataFrame:
        df = derived_tables[table].select(*columns_by_table[table])
        return (
            scratch_warehouse.overwrite(table, df, f"The checked columns of {table}.")
            if table in GOLD_TABLES
            else df
        )

    return dict(
        zip(
            columns_by_table,
            run_concurrently(spark, load_table, columns_by_table),
            strict=True,
        )
    )
