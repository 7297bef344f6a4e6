"""Completeness, uniqueness, referential integrity and freshness checks, evaluated in a single query.

Each check counts total rows and valid rows: those that are non-null, the first occurrence of their
key, or matched to a parent row, depending on the check type. The remaining rows are violations.

The same pass can evaluate several historical runs. A table may include ``_first_run``, the number of the
first run in which each row was visible; counts are grouped by that number and accumulated across runs.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    greatest,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from lotline.functions.dates import format_utc_timestamp
from lotline.gold.star import RELATIONSHIPS, Relationship, Tables
from lotline.operators.frames import (
    create_literal_df,
    select_choice_columns,
    union_by_name,
)

FIRST_RUN_COLUMN = "_first_run"

_FRESHNESS_CHECK = "freshness:has_data"

Check = tuple[str, str]


@dataclass(frozen=True)
class CheckSuite:
    """Check definitions: non-null columns, unique keys, foreign key relationships and non-empty tables."""

    required: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unique: Mapping[str, str] = field(default_factory=dict)
    links: Sequence[Relationship] = ()
    fed: Sequence[str] = ()

    def checks(self) -> list[Check]:
        """Return each check's table and name. Foreign key checks come first so their indexes match ``links``."""
        return [
            *(
                (rel.table, f"referential_integrity:{rel.column}->{rel.parent}")
                for rel in self.links
            ),
            *(
                (table, f"completeness:{column}")
                for table, columns in self.required.items()
                for column in columns
            ),
            *((table, f"uniqueness:{key}") for table, key in self.unique.items()),
            *((table, _FRESHNESS_CHECK) for table in self.fed),
        ]

    def columns(self) -> dict[str, list[str]]:
        """Return the columns that the checks read, grouped by table."""
        column_refs = {
            *(
                (table, column)
                for table, columns in self.required.items()
                for column in columns
            ),
            *self.unique.items(),
            *((rel.table, rel.column) for rel in self.links),
            *((rel.parent, rel.parent_key) for rel in self.links),
            *((table, "_ingested_ts") for table in self.fed),
        }
        return {
            table: sorted(
                column for ref_table, column in column_refs if ref_table == table
            )
            for table, _ in sorted(column_refs)
        }


# The 25 checks in the daily job's quality gate.
STANDARD_SUITE = CheckSuite(
    required={
        "fact_shipment": ("shipment_id", "batch_id", "dc_id", "site_id"),
        "fact_adverse_event": ("event_id", "batch_id", "site_id", "severity"),
        "fact_batch_release": ("batch_id", "product_id", "qc_status"),
    },
    unique={
        "fact_shipment": "shipment_id",
        "fact_adverse_event": "event_id",
        "fact_batch_release": "batch_id",
        "dim_site": "site_id",
        "dim_product": "product_id",
        "dim_distribution_center": "dc_id",
    },
    links=[
        rel
        for rel in RELATIONSHIPS
        if rel.table in ("fact_shipment", "fact_adverse_event")
        and rel.parent != "dim_date"
    ],
    fed=("bronze_shipments", "bronze_adverse_events", "bronze_inventory_snapshots"),
)


def run_checks(
    spark: SparkSession,
    tables: Tables,
    suite: CheckSuite = STANDARD_SUITE,
    runs: int = 1,
) -> DataFrame:
    """Return one row per run and check, with ``passed``, ``detail``, ``rows_checked`` and ``violations``.

    Null counts as one distinct value in uniqueness checks and as an orphan in referential integrity checks.
    """
    checks = suite.checks()
    tables = {table: tables[table] for table in suite.columns()}
    zero_counts = [
        (check_no, run_no, 0, 0, None)
        for check_no in range(len(checks))
        for run_no in range(1, runs + 1)
    ]
    counts_schema = (
        "check_no int, run_no int, rows bigint, good bigint, latest timestamp"
    )
    cumulative_window = Window.partitionBy("check_no").orderBy("run_no")
    totals_df = (
        union_by_name(
            [
                create_literal_df(spark, zero_counts, counts_schema),
                *_compute_check_counts(tables, suite, runs),
            ]
        )
        .groupBy("run_no", "check_no")
        .agg(
            F.sum(F.sum("rows")).over(cumulative_window).alias("rows"),
            F.sum(F.sum("good")).over(cumulative_window).alias("good"),
            F.max(F.max("latest")).over(cumulative_window).alias("latest"),
        )
        .select(
            "*", *select_choice_columns(checks, "check_no", "table_name", "check_name")
        )
    )
    check_type = substring_index("check_name", ":", 1)
    check_target = substring_index("check_name", ":", -1)
    row_count = col("rows")
    valid_count = col("good")
    violations = when(
        check_type == "freshness", (row_count == 0).cast("bigint")
    ).otherwise(row_count - valid_count)
    detail = (
        when(check_type == "completeness", format_string("%d null rows", violations))
        .when(
            check_type == "uniqueness",
            format_string(
                "%d rows, %d distinct %s", row_count, valid_count, check_target
            ),
        )
        .when(
            check_type == "referential_integrity",
            format_string("%d orphaned rows", violations),
        )
        .otherwise(
            format_string(
                "max _ingested_ts=%s",
                coalesce(format_utc_timestamp("latest"), lit("None")),
            )
        )
    )
    return totals_df.select(
        "run_no",
        "table_name",
        "check_name",
        (violations == 0).alias("passed"),
        detail.alias("detail"),
        row_count.alias("rows_checked"),
        violations.alias("violations"),
    )


def count_foreign_key_usage(
    tables: Tables, relationships: Sequence[Relationship]
) -> DataFrame:
    """Count ``rows`` per ``link_no`` and ``key_value``, with the parent key's first run as ``parent_run``.

    ``parent_run`` is null for orphans. Each table is scanned once for all its foreign keys, and rows are
    aggregated by key value before the join to avoid skew from hot keys.
    """
    parent_keys = sorted({(rel.parent, rel.parent_key) for rel in relationships})

    def unpivot_foreign_keys(table: str) -> DataFrame:
        key_structs = [
            struct(
                lit(link_no).alias("link_no"),
                lit(parent_keys.index((rel.parent, rel.parent_key))).alias("parent_no"),
                col(rel.column).cast("string").alias("key_value"),
            )
            for link_no, rel in enumerate(relationships)
            if rel.table == table
        ]
        return _select_with_run_no(tables[table], inline(array(*key_structs)))

    foreign_keys_df = union_by_name(
        map(unpivot_foreign_keys, sorted({rel.table for rel in relationships}))
    )
    parent_keys_df = union_by_name(
        _select_with_run_no(
            tables[parent],
            lit(parent_no).alias("parent_no"),
            col(key).cast("string").alias("key_value"),
        )
        for parent_no, (parent, key) in enumerate(parent_keys)
    )
    child_counts_df = foreign_keys_df.groupBy(*foreign_keys_df.columns).agg(
        count("*").alias("rows")
    )
    parent_runs_df = parent_keys_df.groupBy("parent_no", "key_value").agg(
        F.min("run_no").alias("parent_run")
    )
    return child_counts_df.join(parent_runs_df, ["parent_no", "key_value"], "left")


def _select_with_run_no(df: DataFrame, *columns: Column | str) -> DataFrame:
    run_no = col(FIRST_RUN_COLUMN) if FIRST_RUN_COLUMN in df.columns else lit(1)
    return df.select(run_no.alias("run_no"), *columns)


def _compute_check_counts(
    tables: Tables, suite: CheckSuite, runs: int
) -> Iterator[DataFrame]:
    """Yield partial counts, keyed by check number instead of name to keep rows narrow for the final aggregation."""
    check_numbers = {
        check: lit(check_no).alias("check_no")
        for check_no, check in enumerate(suite.checks())
    }
    if suite.links:
        yield _check_referential_integrity(tables, suite.links)
    for table in dict.fromkeys([*suite.required, *suite.unique]):
        not_null_checks = {
            name: check_numbers[table, f"completeness:{name}"]
            for name in suite.required.get(table, ())
        }
        key = suite.unique.get(table)
        yield _check_not_null_and_unique(
            tables[table],
            not_null_checks,
            key,
            check_numbers.get((table, f"uniqueness:{key}")),
            runs,
        )
    for table in suite.fed:
        ingested_ts = col("_ingested_ts").alias("latest")
        yield _select_with_run_no(
            tables[table],
            check_numbers[table, _FRESHNESS_CHECK],
            lit(1).alias("rows"),
            ingested_ts,
        )


def _check_not_null_and_unique(
    df: DataFrame,
    not_null_checks: Mapping[str, Column],
    key: str | None,
    unique_check: Column | None,
    runs: int,
) -> DataFrame:
    """Compute a table's completeness and uniqueness counts in one pass, aggregating per key and then per run."""
    non_null_counts = {f"_filled_{name}": count(name) for name in not_null_checks}
    group_columns = ["run_no", key] if key else ["run_no"]
    key_counts = _select_with_run_no(
        df, *dict.fromkeys([*not_null_checks, *group_columns[1:]])
    ).groupBy(*group_columns)
    key_counts = key_counts.agg(
        count("*").alias("rows"),
        *(expr.alias(name) for name, expr in non_null_counts.items()),
    )
    checks = dict(zip(non_null_counts, not_null_checks.values(), strict=True))
    if key:
        first_run = F.min("run_no").over(Window.partitionBy(key)) if runs > 1 else 1
        key_counts, checks["_first"] = (
            key_counts.withColumn("_first", (col("run_no") == first_run).cast("int")),
            unique_check,
        )
    valid_counts = array(
        *(
            struct(check_no, F.sum(name).alias("good"))
            for name, check_no in checks.items()
        )
    )
    totals_df = key_counts.groupBy("run_no").agg(
        F.sum("rows").alias("rows"), valid_counts.alias("counts")
    )
    return totals_df.select("run_no", "rows", inline("counts"))


def _check_referential_integrity(
    tables: Tables, relationships: Sequence[Relationship]
) -> DataFrame:
    """Count each row as checked from its first run, and as valid from the first run that also has its parent."""
    row_count = col("rows")
    zero = lit(0).cast("bigint")
    matched_count = when(col("parent_run").isNotNull(), row_count).otherwise(zero)
    increments = array(
        struct(col("run_no"), row_count.alias("rows"), zero.alias("good")),
        struct(
            greatest("run_no", "parent_run").alias("run_no"),
            zero.alias("rows"),
            matched_count.alias("good"),
        ),
    )
    return count_foreign_key_usage(tables, relationships).select(
        col("link_no").alias("check_no"), inline(increments)
    )
