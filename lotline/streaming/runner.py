"""Helpers for running streaming queries with the ``availableNow`` trigger."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from lotline.session import list_folder
from lotline.warehouse import Warehouse

# Partition column for incremental tables. A replayed micro-batch overwrites its own partition.
INCREMENT_COLUMN = "increment_no"

# RocksDB keeps state on disk and off-heap. Changelog checkpointing uploads only the changes on commit, and
# disabling row count tracking avoids a read before each write.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


def run_available_now(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    stream_name: str,
    stateful: bool = False,
) -> None:
    """Process all data available since the stream's last checkpoint, then stop."""
    writer = writer.option(
        "checkpointLocation", warehouse.checkpoint(stream_name)
    ).trigger(availableNow=True)
    with _apply_state_defaults(warehouse.spark) if stateful else nullcontext():
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_committed_watermark(warehouse: Warehouse, stream_name: str) -> int:
    """Return the watermark the stream will resume from in epoch milliseconds, or 0 if it has no commits."""
    commits_dir = f"{warehouse.checkpoint(stream_name)}/commits"
    batch_ids = [
        int(file)
        for file in list_folder(warehouse.spark, commits_dir)
        if file.isdigit()
    ]
    if not batch_ids:
        return 0
    latest_commit = warehouse.spark.read.json(
        f"{commits_dir}/{max(batch_ids)}", "nextBatchWatermarkMs long"
    )
    return latest_commit.dropna().first()[0]


def register_incremental_table(
    warehouse: Warehouse, table: str, columns_ddl: str, comment: str, **properties: str
) -> None:
    """Register a table with one partition per micro-batch."""
    schema = StructType.fromDDL(columns_ddl).add(INCREMENT_COLUMN, LongType())
    warehouse.declare(
        table, schema, comment, partition_by=[INCREMENT_COLUMN], properties=properties
    )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies the session config at startup."""
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
