"""Helpers shared by the tests."""

import csv
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotline.feeds import LANDING_COLUMNS
from lotline.sources.landed import SOURCE_COLUMNS
from lotline.warehouse import Warehouse

SMALL_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def landing_timestamp(days: float) -> datetime:
    """Return the UTC landing timestamp ``days`` days after the start of 2026."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=days)


def add_lines(
    folder: Path | str, table: str, rows: Iterable[Mapping], day: float = 0
) -> None:
    """Append one file to a landed table. Omitted source columns are null; landing metadata defaults to write order."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_stem = f"{len(list(table_dir.iterdir())):04}"
    landing_metadata = {
        "landed_ts": landing_timestamp(day),
        "source_file": f"{file_stem}.csv",
    }
    records = [
        {**landing_metadata, "line_no": line_no, **row}
        for line_no, row in enumerate(rows, start=2)
    ]
    columns = {**SOURCE_COLUMNS[table], **LANDING_COLUMNS}
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{file_stem}.parquet"
    )


def add_csv(
    root: str,
    folder: str,
    rows: Iterable[Sequence],
    name: str | None = None,
    line_end: str = "\n",
) -> None:
    """Add one CSV file to a landing folder."""
    target_dir = Path(root, folder)
    target_dir.mkdir(parents=True, exist_ok=True)
    with open(
        target_dir / (name or f"{len(list(target_dir.iterdir())):04}.csv"),
        "w",
        encoding="utf-8",
        newline="",
    ) as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)


def delete_last_commit(warehouse: Warehouse, stream: str) -> None:
    """Delete a stream's latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(warehouse.checkpoint(stream).removeprefix("file:"), "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def make_skewed_df(spark: SparkSession, num_rows: int) -> DataFrame:
    """Create a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).withColumn(
        "key", expr("IF(id % 3 = 0, 0, id % 1000)")
    )


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            current.append(
                min(
                    previous[column + 1] + 1,
                    current[column] + 1,
                    previous[column] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def run_sql(query: str, folder: Path | str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the landed tables in a folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_COLUMNS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Floats come last in the sort key, since they may differ by rounding error."""

    def sort_key(row: Sequence) -> tuple:
        exact_key = [
            (0,) if value is None else (1, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, folder: Path | str) -> int:
    """Assert that a DataFrame matches the DuckDB query result and return the row count."""
    columns, expected = run_sql(query, folder)
    assert df.columns == columns, f"found {df.columns}, expected {columns}"
    assert_same_rows(collect_sorted(df), expected)
    return len(expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total shuffle bytes written by its tasks."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def measure_max_task_shuffle_rows(
    spark: SparkSession, job: Callable[[], object]
) -> int:
    """Run ``job`` and return the maximum number of shuffle records read by a single task."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    job()
    sc.listenerBus().waitUntilEmpty()
    stages = [
        sc.statusStore().taskList(n, 0, 1 << 20)
        for n in range(first_stage_id, sc.dagScheduler().nextStageId())
    ]
    metrics = [
        tasks.apply(n).taskMetrics() for tasks in stages for n in range(tasks.size())
    ]
    return max(
        task.get().shuffleReadMetrics().recordsRead()
        for task in metrics
        if task.isDefined()
    )
