import numpy as np
import pytest

from lotline.llm.nearest_neighbours import (
    ForestSearchConfig,
    find_nearest_neighbours,
    neighbours_of_every_hundredth,
)
from lotline.llm.projection_forest import RandomProjectionForest
from lotline.llm.storage import read_table
from lotline.operators.frames import create_literal_df
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted


def table(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    )


def recall(results, vectors):
    """Return recall@10, asserting that scores are exact distances and ranks are correctly ordered."""
    hits = 0
    for query_id, rank, neighbour_id, score in results:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert score == pytest.approx(distances[neighbour_id], rel=1e-12)
        assert rank == 1 + sum(
            (row[3], row[2]) < (score, neighbour_id)
            for row in results
            if row[0] == query_id
        )
        hits += neighbour_id in np.argsort(distances, kind="stable")[:10]
    return hits / len(results)


def test_recall_across_shards_with_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(0).standard_normal((6000, 24))
    vectors[::3] = vectors[0]
    df = table(spark, enumerate(vectors.tolist()))
    config = ForestSearchConfig(leaf_size=16, shard_values=60_000, queries_per_task=40)
    results = collect_sorted(
        find_nearest_neighbours(df, df.filter("vec_id % 100 = 0"), search=config)
    )
    assert len(results) == 600 and recall(results, vectors) >= 0.95
    assert [row[2] for row in results if row[0] == 0] == list(range(3, 33, 3))


def test_recall_on_sample_embeddings(spark, sample):
    vectors = np.array(
        [
            row[1]
            for row in collect_sorted(
                read_table(spark, sample, "embeddings"), "vec_id", "embedding"
            )
        ]
    )
    assert (
        recall(collect_sorted(neighbours_of_every_hundredth(spark, sample)), vectors)
        >= 0.9
    )


def test_low_rank_vectors_require_searching_few_leaves():
    rng = np.random.default_rng(1)
    forest = RandomProjectionForest(
        np.arange(8000),
        rng.standard_normal((8000, 4)) @ rng.standard_normal((4, 64)),
        8,
        16,
    )
    assert forest.leaves_needed(10, 0.98) < forest.leaves / 10


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (3, [1.0, -2.0]),
        (3, [9.0, 9.0]),
        (4, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])]
    )
    assert collect_sorted(
        find_nearest_neighbours(df, df.filter("vec_id NOT IN (2, 3)"))
    ) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]
    assert (
        find_nearest_neighbours(df, df.limit(0)).collect()
        == find_nearest_neighbours(df.limit(0), df).collect()
        == []
    )
