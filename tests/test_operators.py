"""Tests for the generic operators: correctness against brute-force results and behaviour under data skew."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    row_number,
    xxhash64,
)

from lotline.operators.buckets import BucketedHistory
from lotline.operators.components import find_component_roots
from lotline.operators.dedup import first_per_key
from lotline.operators.frames import create_literal_df, compute_table_totals
from lotline.operators.joins import join_null_safe, join_lookup
from lotline.operators.sequence import (
    SLICE_COLUMN,
    assign_range_slices,
    with_lag_and_lead,
)
from lotline.operators.similarity import find_fuzzy_matches
from tests.support import (
    SMALL_CLUSTER_SETTINGS,
    edit_distance,
    get_executed_plan,
    sort_rows,
    collect_sorted,
    make_skewed_df,
)


def test_first_per_key_prunes_duplicates_before_shuffle(spark):
    deduplicated_df = first_per_key(
        make_skewed_df(spark, 30_000), ["key"], [desc("id")]
    )
    pre_shuffle_plan = get_executed_plan(deduplicated_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert collect_sorted(deduplicated_df.filter("key = 0"), "id") == [(29_997,)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_lookup_on_deduplicated_table_uses_skew_join(spark, configure, how):
    configure(SMALL_CLUSTER_SETTINGS)
    lookup_df = first_per_key(
        spark.range(2000).selectExpr("id % 1000 AS key", "id AS label"),
        ["key"],
        ["label"],
    )
    joined_df = join_lookup(
        make_skewed_df(spark, 200_000).withColumn("load", xxhash64("id")),
        lookup_df,
        "key",
        how,
    )
    totals_df = joined_df.agg(
        count("*"), bit_xor("load"), F.max("label" if how != "left_semi" else "key")
    )
    assert "skew=true" in get_executed_plan(totals_df)
    assert totals_df.first()[0] == 200_000


def test_join_lookup_matches_int_and_bigint_keys(spark):
    lookup_df = create_literal_df(
        spark, [(1, "one"), (2**40, "large")], "key bigint, label string"
    )
    assert collect_sorted(
        join_lookup(create_literal_df(spark, [(1,), (0,)], "key int"), lookup_df, "key")
    ) == [(0, None), (1, "one")]


def test_null_keys_match_only_in_null_safe_join(spark):
    df = create_literal_df(spark, [("a",), (None,)], "key string")
    lookup_df = create_literal_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert collect_sorted(join_lookup(df, lookup_df, "key")) == [(None, None), ("a", 1)]
    assert collect_sorted(join_null_safe(df, lookup_df, ["key"], "left")) == [
        (None, 2),
        ("a", 1),
    ]


def test_bucketed_history_is_filtered_to_incoming_keys(spark, warehouse):
    history = BucketedHistory.open(
        warehouse, "history", "key bigint", ["key"], "A table for the test."
    )
    for increment in (0, 0, 1):
        history.put(spark.range(1000).selectExpr("nullif(id, 0) AS key"), increment)
    assert collect_sorted(
        history.meeting(
            create_literal_df(spark, [(None,), (7,), (7,)], "key bigint"), 1
        )
    ) == [(None,), (7,)]


def test_lag_and_lead_across_slices_match_single_window(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    df = make_skewed_df(spark, 6000).withColumn("value", expr("nullif(id % 7, 0)"))
    sliced_df = assign_range_slices(df, "key", ["id"])
    assert sliced_df.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0] < 600

    gap_filter = "id NOT BETWEEN 1000 AND 4000"
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.filter(gap_filter).select(
        "id",
        row_number().over(window),
        lag("value").over(window),
        lead("value").over(window),
    )
    actual_df = with_lag_and_lead(
        sliced_df.filter(gap_filter), "key", ["id"], col("value")
    )
    assert collect_sorted(
        actual_df, "id", "position", "previous", "next"
    ) == collect_sorted(expected_df)


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1999, leaf) for leaf in range(1000, 1200)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)),
        *[(5000, 5000), (5001, None), (6000, 6001), (6001, 6000)],
    ]
    components = {node: {node} for edge in edges for node in edge if node is not None}
    for src, dst in edges:
        if dst is not None:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted(
        find_component_roots(create_literal_df(spark, edges, "a int, b int"), "a", "b")
    ) == sort_rows(expected)


def assert_all_near_matches_are_found(spark, probes, references, **options):
    distances = [
        (country, probe, reference, edit_distance(probe, reference))
        for (country, probe), (reference_country, reference) in product(
            probes, references
        )
        if country == reference_country
    ]
    rows_with_nulls = [(None, "a"), ("x", None)]
    input_dfs = [
        create_literal_df(
            spark, [*rows, *rows_with_nulls], "country string, name string"
        )
        for rows in (probes, references)
    ]
    expected = [pair for pair in distances if pair[-1] <= 2]
    assert len(expected) > 50
    assert collect_sorted(
        find_fuzzy_matches(*input_dfs, "country", "name", **options)
    ) == sort_rows(expected)


def test_fuzzy_matching_handles_short_and_repetitive_strings(spark):
    rng = random.Random(5)

    def generate_names():
        return {
            (rng.choice("xy"), "".join(rng.choices("aab😀", k=rng.randrange(14))))
            for _ in range(250)
        }

    assert_all_near_matches_are_found(spark, generate_names(), generate_names())


def test_fuzzy_matching_handles_high_frequency_signatures(spark):
    rng = random.Random(6)

    def generate_names():
        return {
            ("x", f"regional trial site {rng.randrange(3000)} of the general hospital")
            for _ in range(45)
        }

    assert_all_near_matches_are_found(
        spark, generate_names(), generate_names(), crowd=30
    )


def test_table_totals_include_empty_tables(spark):
    totals_df = compute_table_totals(
        {"none": spark.range(0), "some": spark.range(4)}, ids=lambda df: df.id
    )
    assert collect_sorted(totals_df) == [("none", 0, 0), ("some", 4, 6)]
