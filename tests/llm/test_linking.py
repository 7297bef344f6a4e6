import random
from itertools import pairwise

from pyspark.sql import functions as F

from lotline.llm import linking
from lotline.llm.linking import link_buckets, find_shared_buckets, union_find
from lotline.operators.frames import create_literal_df
from tests.support import (
    measure_max_task_shuffle_rows,
    measure_shuffle_bytes,
    collect_sorted,
)


def test_union_find_merges_chain_and_star_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(linking, "_LINKS_PER_TASK", 100)
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *pairwise(range(100, 140)),
        *((999, leaf) for leaf in range(800, 999)),
        (801, 999),
    ]
    forest = union_find(create_literal_df(spark, edges, "node long, other long"))
    components = [range(60), range(100, 140), range(800, 1000)]
    assert collect_sorted(forest) == [
        (node, component[0]) for component in components for node in component[1:]
    ]


def test_finds_non_pivot_matches_with_bounded_tile_size(spark, monkeypatch):
    """A single bucket holds 40 clusters of three nodes. In this test, nodes match if their texts are equal."""
    monkeypatch.setattr(linking, "TILE_SIDE", 10)
    texts = spark.range(120).selectExpr("id AS node", "id % 40 AS text")
    members = find_shared_buckets(
        texts.selectExpr("node", "7L AS bucket", "1 AS copies")
    )

    def verify_tiles(tiles, texts):
        tiles = tiles.join(texts, "node")
        assert tiles.groupBy("tile").count().agg(F.max("count")).first()[0] < 45
        build_side = tiles.filter("NOT is_probe").selectExpr(
            "tile", "text", "node AS other", "side AS lower"
        )
        return (
            tiles.filter("is_probe")
            .join(build_side, ["tile", "text"])
            .filter("lower < side")
        )

    forest = link_buckets(
        members, texts, lambda pairs: pairs.filter("text = other_text"), verify_tiles
    )
    assert collect_sorted(forest) == [(node, node % 40) for node in range(40, 120)]


def test_bands_are_shuffled_only_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bands = spark.range(30_000).selectExpr(
        "id AS node", "xxhash64(id % 29990) AS bucket", "1 AS copies"
    )
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, bands.repartition("bucket").toArrow
    )
    assert (
        measure_shuffle_bytes(spark, lambda: find_shared_buckets(bands))
        < 1.4 * single_shuffle_bytes
    )


def test_splits_skewed_bucket_across_tasks_without_losing_members(
    spark, configure, monkeypatch
):
    """Skew handling is limited to one bucket (bucket 0). Bucket 1 is also skewed, bucket 2 has two nodes, and the rest have one."""
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.files.minPartitionNum": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    monkeypatch.setattr(linking, "_MAX_CROWDS", 1)
    bucket_expr = "CASE WHEN node < 8000 THEN 0 WHEN node < 9000 THEN 1 WHEN node < 9002 THEN 2 ELSE node END AS bucket"
    nodes = spark.range(9100).selectExpr(
        "id AS node", "IF(id IN (5, 8005, 9001), 2, 1) AS copies"
    )
    results = []
    bands = nodes.selectExpr("node", bucket_expr)
    assert (
        measure_max_task_shuffle_rows(
            spark, lambda: results.append(find_shared_buckets(bands, nodes))
        )
        < 4000
    )
    buckets = [(range(8000), 5), (range(8000, 9000), 8005), (range(9000, 9002), 9001)]
    expected = [
        (bucket_id, node, pivot)
        for bucket_id, (members, pivot) in enumerate(buckets)
        for node in members
    ]
    assert collect_sorted(results[0], "bucket", "node", "pivot") == expected
