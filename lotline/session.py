"""Spark session utilities: recommended settings, shared scratch storage and concurrent jobs."""

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A run consists of many short queries and streams, so reuse generated code and reduce planning overhead.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

COMPRESSION = "zstd"

# During a sort or aggregation, rows take roughly 20x their Parquet size in memory.
MAX_SPLIT_BYTES = 16 << 20
# Approximate ratio of shuffle size to Parquet file size.
_SHUFFLE_EXPANSION_FACTOR = 4

_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HIGH_CARDINALITY_SETTINGS = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
}

_sizing_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Cluster sizing is left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("lotline")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def limit_split_size(spark: SparkSession) -> None:
    """Cap the input split size at ``MAX_SPLIT_BYTES``, so larger tables produce more tasks rather than larger ones.

    The setting is not restored, because Spark has no per-reader option and only splits files at execution time.
    """
    _cap_size_setting(spark, _SPLIT_SIZE_KEY)


def limit_shuffle_partition_size(spark: SparkSession, location: str) -> None:
    """Target shuffle partitions of about ``MAX_SPLIT_BYTES`` for the table at ``location``, regardless of its size.

    AQE coalesces small partitions but never splits those of an aggregate or window, so the initial partition count
    must be high enough. The count is a multiple of the session's shuffle partitions, which keeps each partition
    within one bucket of a bucketed table. As with the split size, these settings are not restored.
    """
    fs, path = _get_filesystem_and_path(spark, location)
    table_bytes = sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(path) or ()
    )
    base_partitions = get_shuffle_partitions(spark)
    num_partitions = base_partitions * math.ceil(
        table_bytes * _SHUFFLE_EXPANSION_FACTOR / MAX_SPLIT_BYTES / base_partitions
    )
    with _sizing_lock:
        if num_partitions > int(
            spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or base_partitions
        ):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)
    _cap_size_setting(spark, _ADVISORY_PARTITION_SIZE_KEY)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotline-"))
    return sc.getCheckpointDir()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder on any Hadoop file system if it does not exist, and return its fully qualified URI."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder on any Hadoop file system. Return an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def flatten_partition_folders(spark: SparkSession, folder: str, column: str) -> None:
    """Move newly written files from the ``column`` partition subfolders up into ``folder``."""
    fs, path = _get_filesystem_and_path(spark, folder)
    for index, partition in enumerate(
        sorted(
            name for name in list_folder(spark, folder) if name.startswith(f"{column}=")
        )
    ):
        for name in list_folder(spark, f"{folder}/{partition}"):
            source, target = (
                path.suffix(f"/{subpath}")
                for subpath in (f"{partition}/{name}", f"{index:04}-{name}")
            )
            if not fs.rename(source, target):
                raise OSError(f"Could not move {source} to {target}.")


def make_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    folder = make_folder(
        spark, f"{get_shared_folder(spark)}/lotline-{uuid.uuid4().hex}"
    )
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(path)
    return folder


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for ``rows`` with the compression codec used for all stored tables."""
    return rows.write.option("compression", COMPRESSION)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files when it finishes, so a job only needs disk space for its largest step."""
    return _override_settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


def tune_for_high_cardinality(spark: SparkSession) -> AbstractContextManager[None]:
    """Raise the capacity of the aggregation fast hash map above the default 65,536 groups per task."""
    return _override_settings(spark, _HIGH_CARDINALITY_SETTINGS)


def disable_parquet_dictionary(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable Parquet dictionary encoding. For hash columns, the writer builds a dictionary only to discard it."""
    return _override_settings(spark, {"parquet.enable.dictionary": "false"})


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{make_scratch_folder(spark)}/rows"
    compressed_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently, so small tables use the task slots that a large one leaves idle.

    Wait for all jobs to finish before raising the first failure.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _cap_size_setting(spark: SparkSession, setting: str) -> None:
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    if int(size) * 1024 ** "bkmgtp".index(unit or "b") > MAX_SPLIT_BYTES:
        spark.conf.set(setting, MAX_SPLIT_BYTES)


def _get_filesystem_and_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
