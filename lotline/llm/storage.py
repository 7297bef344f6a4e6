"""Storage helpers for input tables, intermediate tables, broadcast models and task output files."""

import os
import pickle
import uuid
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from lotline.session import (
    compressed_writer,
    enable_shuffle_cleanup,
    make_scratch_folder,
    get_shuffle_partitions,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary file's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss."""
    spark = rows.sparkSession
    path = f"{make_scratch_folder(spark)}/rows"
    with enable_shuffle_cleanup(spark):
        compressed_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, key: str, buckets_per_partition: int = 1
) -> DataFrame:
    """Write rows just grouped by ``key`` to a bucketed table, so later joins and aggregations on it avoid a shuffle.

    Each shuffle partition is split into ``buckets_per_partition`` buckets, each of which becomes one downstream task.
    """
    spark = rows.sparkSession
    table_name = f"lotline_{uuid.uuid4().hex}"
    num_buckets = buckets_per_partition * get_shuffle_partitions(spark)
    writer = (
        compressed_writer(rows)
        .bucketBy(num_buckets, key)
        .option("parquet.enable.dictionary", False)
    )
    with enable_shuffle_cleanup(spark):
        writer.saveAsTable(
            table_name, "parquet", path=f"{make_scratch_folder(spark)}/rows"
        )
    bucketed_df = spark.table(table_name)
    # The table is external, so dropping it leaves the files, and the DataFrame retains their metadata.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, model: object):
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


class SharedTable:
    """A table of bounded size that tasks load in full from shared storage.

    Collecting it for a broadcast would take several times its size in driver memory.
    """

    def __init__(self, rows: DataFrame):
        self.files = [unquote(file) for file in store(rows).inputFiles()]

    def load(self) -> pa.Table:
        tables = []
        for filesystem, path in map(file_system, self.files):
            with filesystem.open_input_file(path) as file:
                tables.append(pq.ParquetFile(file).read(use_threads=False))
        return pa.concat_tables(tables)


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow file system and path, for use inside a task."""
    return fs.FileSystem.from_uri(quote(location, safe=":/@"))
