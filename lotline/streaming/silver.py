"""Streaming ingestion into append-only silver tables.

The first arrival of each key is stored permanently: in the silver table if it passes the drop rules, otherwise in
``<silver table>_quarantine``. A bucketed table of their keys serves as the deduplication state. Spark's streaming
deduplication would keep an arbitrary row within a micro-batch and shuffle all duplicates of a key to one task.
Here the result is independent of micro-batch boundaries, provided the micro-batches follow arrival order.

The per-feed functions write to a scratch warehouse unless one is provided.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from lotline.feeds import (
    ARRIVAL_ORDER_COLUMNS,
    BATCHES,
    CENTERS,
    EVENTS,
    INVENTORY,
    PRODUCTS,
    SHIPMENTS,
    SITES,
    Feed,
    to_ddl,
)
from lotline.operators.buckets import BucketedHistory
from lotline.operators.dedup import first_per_key_in_place
from lotline.operators.frames import union_by_name
from lotline.operators.joins import join_null_safe
from lotline.operators.rules import (
    failed_rules,
    passes_all_rules,
    count_failures_by_rule,
)
from lotline.session import compressed_writer, list_folder, make_folder
from lotline.silver.cleaning import (
    AUDIT_COLUMNS,
    select_with_audit_columns,
    cast_columns,
    cast_with_raw_rejects,
)
from lotline.sources.files import file_stream_reader
from lotline.sources.landed import stream_landed
from lotline.streaming.runner import INCREMENT_COLUMN, run_available_now
from lotline.warehouse import Warehouse

RULE_METRICS = "silver_rule_metrics"
VERDICT_COLUMN = "verdict"


def quarantine_table(feed: Feed) -> str:
    return f"{feed.silver_table}_quarantine"


def register_silver_tables(warehouse: Warehouse, feed: Feed) -> None:
    """Register a feed's silver and quarantine tables. They share a parent directory so one write populates both."""
    columns_ddl = f"{to_ddl(feed.columns)}, _source_system string, _valid_from timestamp, _source_file string, _line_no bigint"
    warehouse.declare(
        feed.silver_table,
        StructType.fromDDL(
            f"{columns_ddl}, _failed_rules string, {INCREMENT_COLUMN} bigint"
        ),
        f"The first arrival of each key of {feed.name}, typed and checked.",
        partition_by=[INCREMENT_COLUMN],
        properties={"quality": "silver"},
        path=_partition_path(warehouse, feed, "kept"),
    )
    if not feed.rules:
        return
    warehouse.declare(
        quarantine_table(feed),
        StructType.fromDDL(
            f"{columns_ddl}, _failed_rules string, _raw map<string, string>, {INCREMENT_COLUMN} bigint"
        ),
        f"First arrivals of {feed.name} that a drop rule keeps out of silver.",
        partition_by=[INCREMENT_COLUMN],
        path=_partition_path(warehouse, feed, "dropped"),
    )
    metrics_ddl = (
        "rule_name string, action string, rows_checked bigint, rows_failed bigint"
    )
    warehouse.declare(
        RULE_METRICS,
        StructType.fromDDL(
            f"{metrics_ddl}, table_name string, {INCREMENT_COLUMN} bigint"
        ),
        "Rows checked and failed by each rule in each increment.",
        partition_by=["table_name", INCREMENT_COLUMN],
    )


def tables_by_verdict(feed: Feed) -> dict[str, str]:
    """Map each validation verdict to the feed's target table."""
    return {"kept": feed.silver_table} | (
        {"dropped": quarantine_table(feed)} if feed.rules else {}
    )


def read_stored_arrivals(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the union of a feed's silver and quarantined rows."""
    return union_by_name(warehouse[table] for table in tables_by_verdict(feed).values())


def open_key_history(warehouse: Warehouse, feed: Feed) -> BucketedHistory:
    key_ddl = to_ddl({name: feed.columns[name] for name in feed.key})
    comment = f"The keys of {feed.name} seen so far."
    return BucketedHistory.open(
        warehouse, f"{feed.silver_table}_keys", key_ddl, feed.key, comment
    )


def validate_first_arrivals(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the first arrival of each key in the storage schema, with its validation ``verdict``."""
    first_arrivals = first_per_key_in_place(
        cast_with_raw_rejects(landed_df, feed), feed.key, ARRIVAL_ORDER_COLUMNS
    )
    verdict = when(passes_all_rules(feed.drop_rules), "kept").otherwise("dropped")
    return select_with_audit_columns(
        first_arrivals,
        feed,
        failed_rules(feed.rules).alias("_failed_rules"),
        "_raw",
        verdict.alias(VERDICT_COLUMN),
    )


def get_new_arrivals(
    warehouse: Warehouse, feed: Feed, landed_df: DataFrame, increment: int
) -> DataFrame:
    """Return the validated first arrivals whose keys do not appear in any earlier increment.

    The previous increment's keys are added to the key history first, so each key is shuffled once and the
    history is never reshuffled.
    """
    if increment == 0:
        return validate_first_arrivals(landed_df, feed)
    key_history = open_key_history(warehouse, feed)
    recorded_increments = set(map(int, warehouse.partitions(key_history.table))) - {
        increment - 1
    }
    for pending_increment in sorted(set(range(increment)) - recorded_increments):
        key_history.put(
            read_stored_arrivals(warehouse, feed)
            .filter(col(INCREMENT_COLUMN) == pending_increment)
            .select(*feed.key),
            pending_increment,
        )
    # Avoid an anti join: Spark would push it below the deduplication and shuffle every row twice.
    seen_keys = key_history.meeting(
        cast_columns(landed_df, feed), increment
    ).withColumn("_seen", lit(True))
    return (
        join_null_safe(
            validate_first_arrivals(landed_df, feed), seen_keys, feed.key, "left"
        )
        .filter("_seen IS NULL")
        .drop("_seen")
    )


def write_increment(
    warehouse: Warehouse, feed: Feed, landed_df: DataFrame, increment: int
) -> None:
    """Write the first arrivals of new keys in ``landed_df`` and record rule metrics.

    Increments are numbered from 0. Each partition is committed by an atomic rename and left unchanged on replay,
    so a crash at any point is safe, even for a reader that has already consumed those files.
    """
    tables = tables_by_verdict(feed)
    partition = f"{INCREMENT_COLUMN}={increment}"
    pending_verdicts = [
        verdict
        for verdict in tables
        if not list_folder(
            warehouse.spark, _partition_path(warehouse, feed, verdict, partition)
        )
    ]
    new_arrivals = get_new_arrivals(warehouse, feed, landed_df, increment).filter(
        col(VERDICT_COLUMN).isin(pending_verdicts)
    )
    writer = compressed_writer(
        new_arrivals.withColumn(INCREMENT_COLUMN, lit(increment))
    ).option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        warehouse.path(feed.silver_table),
        mode="overwrite",
        partitionBy=[VERDICT_COLUMN, INCREMENT_COLUMN],
    )
    for table in tables.values():
        warehouse.add_partition(table, {INCREMENT_COLUMN: increment})
    write_rule_metrics(
        warehouse, feed, read_stored_arrivals(warehouse, feed), increment
    )


def write_rule_metrics(
    warehouse: Warehouse, feed: Feed, arrivals: DataFrame, increment: int
) -> None:
    """Write per-rule failure counts for one increment of ``arrivals``."""
    if feed.rules:
        failure_counts = count_failures_by_rule(
            arrivals.filter(col(INCREMENT_COLUMN) == increment),
            feed.rules,
            col("_failed_rules"),
        )
        warehouse.put_partition(
            RULE_METRICS,
            failure_counts,
            {"table_name": feed.silver_table, INCREMENT_COLUMN: increment},
        )


def update_silver(warehouse: Warehouse, feed: Feed, landed_df: DataFrame) -> None:
    """Incrementally update a feed's silver table from a stream of landed rows."""

    def process_batch(batch_df: DataFrame, increment: int) -> None:
        # Use concurrent writers to avoid sorting rows by verdict. This only affects the stream's own session.
        batch_df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "4")
        write_increment(warehouse, feed, batch_df, increment)

    register_silver_tables(warehouse, feed)
    run_available_now(
        landed_df.writeStream.foreachBatch(process_batch), warehouse, feed.silver_table
    )


def stream_silver(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a silver table's committed increments as a stream."""
    table = feed.silver_table
    replacement_paths = warehouse.replaced_partitions(table)
    partition_names = [f"{INCREMENT_COLUMN}={n}" for n in warehouse.partitions(table)]
    folders = [
        replacement_paths.get(name, _partition_path(warehouse, feed, "kept", name))
        for name in partition_names
    ]
    # The glob must match at least one path, even when the table is empty.
    folders.append(make_folder(warehouse.spark, f"{warehouse.root}/_nothing"))
    pattern = ",".join(folder.removeprefix(f"{warehouse.root}/") for folder in folders)
    reader = file_stream_reader(warehouse.spark).schema(
        warehouse[table].drop(INCREMENT_COLUMN).schema
    )
    return reader.parquet(f"{warehouse.root}/{{{pattern}}}", recursiveFileLookup=True)


def load_silver(
    spark: SparkSession, folder: str, feed: Feed, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream a landed table into silver and return the whole silver table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    update_silver(warehouse, feed, stream_landed(spark, folder, feed.name))
    return warehouse[feed.silver_table].select(*feed.columns, *AUDIT_COLUMNS)


def silver_sites(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream trial sites into silver, casting columns and keeping the first version of each site."""
    return load_silver(spark, folder, SITES, warehouse)


def silver_products(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream drug products into silver, casting columns and keeping the first version of each product."""
    return load_silver(spark, folder, PRODUCTS, warehouse)


def silver_distribution_centers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream distribution centers into silver, casting columns and keeping the first version of each center."""
    return load_silver(spark, folder, CENTERS, warehouse)


def silver_batches(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream batches into silver, keeping those with an ID and a known quality status."""
    return load_silver(spark, folder, BATCHES, warehouse)


def silver_shipments(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream shipments into silver, keeping those with both IDs and a positive quantity."""
    return load_silver(spark, folder, SHIPMENTS, warehouse)


def silver_adverse_events(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream adverse events into silver, keeping those with an ID and a known severity."""
    return load_silver(spark, folder, EVENTS, warehouse)


def silver_inventory_snapshots(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream inventory snapshots into silver, keeping each day's first unless its quantity is negative or null."""
    return load_silver(spark, folder, INVENTORY, warehouse)


def _partition_path(
    warehouse: Warehouse, feed: Feed, verdict: str, *partition: str
) -> str:
    return "/".join(
        [warehouse.path(feed.silver_table), f"{VERDICT_COLUMN}={verdict}", *partition]
    )
