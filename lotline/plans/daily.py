"""Daily job: refresh, quality checks, governance and export. A failed check blocks the downstream tasks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotline.functions.dates import Calendar
from lotline.gold.star import GOLD_TABLES
from lotline.governance.apply import APPLIED, apply_governance
from lotline.governance.policies import POLICIES
from lotline.operators.frames import create_literal_df, compute_table_totals
from lotline.plans.refresh import LAYERS, Layout, refresh, stored_row_counts
from lotline.quality.gate import QualityGateFailed, enforce_quality
from lotline.serving.export import export_gold
from lotline.warehouse import Warehouse

SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"


class TaskResult(NamedTuple):
    """Task status and metrics. Items are tables (refresh, export), checks (quality) or policies (governance)."""

    task: str
    status: str
    items_total: int
    items_done: int = 0
    rows_written: int = 0


class DailyJobFailed(RuntimeError):
    """Raised when the quality gate fails the job. ``tasks`` holds the result of each task."""

    def __init__(self, reason: str, tasks: Sequence[TaskResult]):
        super().__init__(reason)
        self.tasks = list(tasks)


def run_daily_job(
    spark: SparkSession,
    schema: str,
    landing_root: str,
    export_root: str = "",
    export_schema: str | None = None,
    *,
    warehouse_root: str | None = None,
    layout: Layout = Layout.PLAIN,
    extend_facts: bool = False,
    admins: Sequence[str] | None = None,
    calendar: Calendar = Calendar(),
) -> list[TaskResult]:
    """Run the four tasks in order and return their results.

    If a check fails, log it and raise ``DailyJobFailed`` without running governance or export.
    The export is skipped if ``export_root`` is empty. ``export_schema`` defaults to ``<schema>_gold``.
    """
    warehouse = Warehouse.open(spark, schema, warehouse_root)

    refresh(warehouse, landing_root, layout, extend_facts, calendar)
    tasks = [_build_write_result("refresh", len(LAYERS), stored_row_counts(warehouse))]

    try:
        score = enforce_quality(warehouse)
    except QualityGateFailed as error:
        tasks.append(
            TaskResult(
                "quality",
                FAILED,
                error.score.total,
                error.score.passed,
                error.score.total,
            )
        )
        tasks.append(TaskResult("governance", SKIPPED, len(POLICIES)))
        tasks.append(TaskResult("export", SKIPPED, len(GOLD_TABLES)))
        raise DailyJobFailed(str(error), tasks) from error
    tasks.append(
        TaskResult("quality", SUCCEEDED, score.total, score.passed, score.total)
    )

    policy_statuses = apply_governance(warehouse, admins)
    tasks.append(
        TaskResult(
            "governance",
            SUCCEEDED,
            len(POLICIES),
            [*policy_statuses.values()].count(APPLIED),
        )
    )

    exported_tables = export_gold(
        spark, warehouse, export_root, export_schema or f"{schema}_gold"
    )
    if exported_tables is None:
        return [*tasks, TaskResult("export", SKIPPED, len(GOLD_TABLES))]
    row_counts_df = compute_table_totals(
        {table: exported_tables[table] for table in GOLD_TABLES}
    )
    return [*tasks, _build_write_result("export", len(GOLD_TABLES), row_counts_df)]


def build_task_report(spark: SparkSession, tasks: Sequence[TaskResult]) -> DataFrame:
    """Return the task results as a DataFrame, numbered in task order."""
    rows = [
        (task.task, task_no, *task[1:]) for task_no, task in enumerate(tasks, start=1)
    ]
    schema = "task string, task_no int, status string, items_total int, items_done int, rows_written bigint"
    return create_literal_df(spark, rows, schema)


def _build_write_result(
    task: str, expected_table_count: int, row_counts_df: DataFrame
) -> TaskResult:
    table_counts = row_counts_df.collect()
    return TaskResult(
        task,
        SUCCEEDED,
        expected_table_count,
        len(table_counts),
        sum(row.row_count for row in table_counts),
    )
