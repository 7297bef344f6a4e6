"""Build connected components of verified links from LSH buckets, without enumerating all pairs in a bucket.

1. Each member of a bucket is compared with the bucket's pivot. This connects a cluster of near duplicates with
   one comparison per member.
2. If a bucket's other members still span several components, those outside the largest one are compared
   with the members of the other components, in tiles of bounded size.

Any two members of a bucket are thus either compared or already connected, so the components are identical to those
from an all-pairs comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from lotline.llm.storage import store
from lotline.operators.joins import join_lookup

# A tile holds about this many probe rows and this many build rows to compare them with.
TILE_SIDE = 128
# Links are far smaller than the texts that the session's partitions are sized for, so size their partitions separately.
_LINKS_PER_TASK = 250_000
# Sample one in this many nodes to detect skewed buckets.
_SKEW_SAMPLE_STEP = 64
# Maximum number of skewed bucket IDs to broadcast.
_MAX_CROWDS = 1 << 16


def find_shared_buckets(bands: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Return ``bucket``, ``node``, ``pivot`` and bucket ``size`` for each member of a bucket with multiple members.

    ``bands`` must have ``bucket`` and ``node``, plus ``copies`` unless ``nodes`` provides it. The member with the most
    copies is the pivot, as it tends to be the original that the others derive from.
    """
    pivot_priority = shiftleft(log2("copies").cast("long"), 56) + shiftrightunsigned(
        xxhash64("node"), 8
    )
    members = store(_drop_singleton_buckets(bands.dropna(subset="bucket")))
    with_copies = (
        members
        if nodes is None
        else nodes.select("node", "copies").join(members.hint("shuffle_hash"), "node")
    )
    pivots = with_copies.groupBy("bucket").agg(
        max_by("node", pivot_priority).alias("pivot"), count("*").alias("size")
    )
    return store(
        join_lookup(
            members.drop("copies"), pivots.hint("shuffle_hash"), "bucket", "inner"
        )
    )


def _drop_singleton_buckets(bands: DataFrame) -> DataFrame:
    """Keep the rows of ``bands`` whose bucket has more than one row, using a single shuffle.

    A bucket with many rows even in a sample is skewed. Its rows need no count, so they are salted by node to spread
    them across tasks. All other buckets are counted exactly, so sampling never changes the result.
    """
    sample_counts = (
        bands.filter(F.hash("node") % _SKEW_SAMPLE_STEP == 0).groupBy("bucket").count()
    )
    skewed_buckets = store(
        sample_counts.filter("count > 3")
        .orderBy(desc("count"))
        .limit(_MAX_CROWDS)
        .selectExpr("bucket AS crowd")
    )
    flagged = bands.join(
        broadcast(skewed_buckets), col("bucket") == col("crowd"), "left"
    )
    # A single key lets Spark use radix sort.
    salted_key = when(col("crowd").isNull(), col("bucket")).otherwise(
        xxhash64("bucket", "node")
    )
    with_size = flagged.withColumn("bucket", salted_key).withColumn(
        "size", count("*").over(Window.partitionBy("bucket"))
    )
    shared = with_size.filter("size > 1 OR crowd IS NOT NULL")
    return shared.withColumn("bucket", coalesce("crowd", "bucket")).select(
        bands.columns
    )


def link_buckets(
    members: DataFrame,
    texts: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    verify_tiles: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return ``node`` and ``root`` (the lowest node in its connected component) for every non-root node.

    ``members`` comes from ``find_shared_buckets``, and ``texts`` has each member's ``node`` and the columns that the
    verifiers need. Both verifiers return links as ``node`` and ``other``. ``verify_pairs`` receives these two columns
    joined to both rows of ``texts``, the second with its columns prefixed by ``other_``. ``verify_tiles`` receives
    rows of ``tile``, ``bucket``, ``is_probe``, ``node`` and ``side``, along with ``texts``. It must compare each probe
    row with the build (non-probe) rows in the same tile that have a lower ``side``.
    """
    non_pivots = members.filter("node <> pivot")
    pairs = join_lookup(
        non_pivots.select("node", col("pivot").alias("other")).distinct(),
        texts,
        "node",
        "inner",
    )
    pivot_texts = texts.toDF(
        *(f"other_{name}" for name in texts.columns)
    ).withColumnRenamed("other_node", "other")
    forest = union_find(verify_pairs(join_lookup(pairs, pivot_texts, "other", "inner")))
    unresolved = non_pivots.filter("size > 2").select("bucket", "node")
    tiles = store(
        _tile_unresolved_buckets(store(find(unresolved, forest, "node", "root")))
    )
    if tiles.isEmpty():
        return forest
    return union_find(verify_tiles(tiles, texts), forest)


def _tile_unresolved_buckets(members: DataFrame) -> DataFrame:
    """For each bucket that spans several components, distribute its members over a grid of tiles."""
    component_sizes = members.groupBy("bucket", "root").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"), F.max(struct("count", "root")).alias("largest")
    )
    grids = buckets.filter("size > largest.count").select(
        "bucket",
        col("largest.root").alias("largest"),
        ceil(col("size") / TILE_SIDE).alias("rows"),
        ceil((col("size") - col("largest.count")) / TILE_SIDE).alias("columns"),
    )
    is_outside_largest = col("root") != col("largest")
    is_probe = explode(
        when(is_outside_largest, lit([False, True])).otherwise(lit([False]))
    )
    replicated = join_lookup(members, grids, "bucket", "inner").withColumn(
        "is_probe", is_probe
    )
    replicated = replicated.withColumn(
        "step", explode(sequence(lit(0), _select_by_role("rows", "columns") - 1))
    )
    replicated = replicated.withColumn(
        "own", pmod(xxhash64("node"), _select_by_role("columns", "rows"))
    )
    tile = xxhash64(
        "bucket", _select_by_role("step", "own"), _select_by_role("own", "step")
    )
    side = struct(is_outside_largest.alias("outside"), "root")
    return replicated.select(
        tile.alias("tile"), "bucket", "is_probe", "node", side.alias("side")
    )


def _select_by_role(probe_column: str, build_column: str) -> Column:
    return when(col("is_probe"), col(probe_column)).otherwise(col(build_column))


def find(rows: DataFrame, forest: DataFrame, node: str, root: str) -> DataFrame:
    """Look up the root of column ``node`` and store it in column ``root``. A node not in ``forest`` is its own root."""
    parents = forest.select(col("node").alias(node), col("root").alias("_parent"))
    return (
        join_lookup(rows, parents, node)
        .withColumn(root, coalesce("_parent", node))
        .drop("_parent")
    )


def union_find(links: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Merge the sets connected by ``links`` (``node``, ``other``) into ``forest``, and return the new forest.

    A forest has ``node`` and ``root`` for every non-root node, where the root is the lowest node in its set.
    Each iteration hooks every root under the lowest root it is linked to, then applies path compression. The number
    of linked roots halves within at most two iterations.
    """
    links = store(links.select("node", "other"))
    num_tasks = (
        1
        + (links if forest is None else links.union(forest)).count() // _LINKS_PER_TASK
    )

    def checkpoint(rows: DataFrame) -> DataFrame:
        return store(rows.coalesce(num_tasks)).coalesce(num_tasks)

    links = links.coalesce(num_tasks)
    forest = (
        _compress_paths(_hook_to_min_neighbour(links), checkpoint)
        if forest is None
        else forest
    )
    while True:
        links = checkpoint(
            find(find(links, forest, "node", "node"), forest, "other", "other").filter(
                "node <> other"
            )
        )
        if links.isEmpty():
            return forest
        forest = _compress_paths(
            forest.union(_hook_to_min_neighbour(links)).coalesce(num_tasks), checkpoint
        )


def _hook_to_min_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy(greatest("node", "other").alias("node")).agg(
        F.min(least("node", "other")).alias("root")
    )


def _compress_paths(
    forest: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repeatedly point each node at its great-grandparent (pointer jumping) until all nodes point at roots."""
    while True:
        ancestors = checkpoint(
            find(
                find(forest, forest, "root", "grandparent"),
                forest,
                "grandparent",
                "root",
            )
        )
        forest = ancestors.select("node", "root")
        if ancestors.filter("grandparent <> root").isEmpty():
            return forest
