"""Approximate nearest neighbour search using random projection forests.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause task skew. Each
shard builds a forest, calibrates the number of leaves to search, and processes a stream of queries. The per-shard
results are then merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from lotline.llm.arrays import mark_run_starts
from lotline.llm.projection_forest import RandomProjectionForest
from lotline.llm.storage import read_table

_TASK_KEYS = ("dimensions", "shard", "lane")


@dataclass(frozen=True)
class ForestSearchConfig:
    """Forest parameters, target ``recall`` and task sizing for the search.

    A shard holds about ``shard_values`` vector components, and a task handles about ``queries_per_task`` queries.
    """

    trees: int = 16
    leaf_size: int = 64
    recall: float = 0.98
    shard_values: int = 1 << 20
    queries_per_task: int = 50_000


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` approximate nearest neighbours.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact Euclidean
    distance in double precision, with ties broken by lowest id. A query never matches its own id, and only matches
    vectors of the same dimension. Rows are dropped if their id is null, or if their vector is null, empty, zero, or
    has a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    The result is empty if either input is empty.
    """
    num_shards = (
        1
        + (vectors.agg(F.sum(array_size("embedding"))).first()[0] or 0)
        // search.shard_values
    )
    num_lanes = 1 + queries.count() // search.queries_per_task
    index_df = _partition_and_replicate(
        vectors, "shard", num_shards, "lane", num_lanes
    ).withColumn("is_query", lit(0))
    query_df = _partition_and_replicate(
        queries, "lane", num_lanes, "shard", num_shards
    ).withColumn("is_query", lit(1))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_task_key = None
        for (*task_key, is_query), groups in groupby(
            _iter_vector_groups(batches), itemgetter(0)
        ):
            if not is_query:
                _, ids, values = zip(*groups)
                forest = RandomProjectionForest(
                    np.concatenate(ids),
                    np.concatenate(values),
                    search.trees,
                    search.leaf_size,
                )
                indexed_task_key, max_leaves = task_key, forest.leaves_needed(
                    k, search.recall
                )
            elif task_key == indexed_task_key:
                for _, ids, values in groups:
                    neighbours, scores = zip(
                        *(forest.nearest(query, k + 1, max_leaves) for query in values)
                    )
                    columns = [
                        np.repeat(ids, list(map(len, neighbours))),
                        np.concatenate(neighbours),
                        np.concatenate(scores),
                    ]
                    yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    tasks = (
        index_df.unionByName(query_df)
        .repartition(2 * num_shards * num_lanes, *_TASK_KEYS)
        .sortWithinPartitions(*_TASK_KEYS, "is_query")
    )
    candidates = tasks.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    ).filter("query_id <> vec_id")
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def neighbours_of_every_hundredth(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Deduplicate valid vectors by id, hash the id into ``partition_col``, and replicate across ``replica_col``."""
    df = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("vector", lambda value: value != 0)
    deduplicated = (
        df.dropna()
        .filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    return deduplicated.select(
        "*",
        size("vector").alias("dimensions"),
        pmod(F.hash("vec_id"), lit(num_partitions)).alias(partition_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )


def _iter_vector_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield the keys, ids and vector matrix for each run of a batch's rows with equal task keys and ``is_query``."""
    for batch in batches:
        keys = np.array([batch[name].to_numpy() for name in (*_TASK_KEYS, "is_query")])
        for start, stop in pairwise(
            [*np.flatnonzero(mark_run_starts(*keys)), len(batch)]
        ):
            group = batch[start:stop]
            vectors = group["vector"].flatten().to_numpy().reshape(len(group), -1)
            yield keys[:, start].tolist(), group["vec_id"].to_numpy(), vectors
