"""Test line deduplication against a brute-force all-pairs comparison. The texts are synthetic."""

import random
import re

from lotline.llm import line_dedup, linking, storage
from lotline.llm.line_dedup import LineSimilarity, remove_repeated_lines
from lotline.operators.frames import create_literal_df
from tests.llm.support import (
    assert_other_columns_untouched,
    brute_force_components,
    make_documents,
    random_text,
    replace_words,
)
from tests.support import sort_rows, collect_sorted


def shingles(line):
    return (
        {line[start : start + 8] for start in range(max(len(line) - 7, 1))}
        if line.strip()
        else set()
    )


def make_repetitive_line(seed, length):
    """Return a long line with few distinct shingles: a heading between two runs of "="."""
    return (
        f"{'=' * (7 * length // 10)} {random_text(seed, 4)} {'=' * (3 * length // 10)}"
    )


def get_buckets(spark, texts):
    lines = create_literal_df(
        spark,
        [(node, 1, text) for node, text in enumerate(texts)],
        "node long, copies long, text string",
    )
    buckets = [set() for _ in texts]
    for row in LineSimilarity().signatures(lines).collect():
        buckets[row.node] |= set(row.buckets) - {None}
    return buckets


def brute_force_dedup(texts):
    lines = [
        (doc_id, line)
        for doc_id, text in enumerate(texts)
        if text is not None
        for line in text.split("\n")
    ]
    roots = brute_force_components([shingles(line) for _, line in lines])
    retained_lines = [[] for _ in texts]
    for i, (doc_id, line) in enumerate(lines):
        retained_lines[doc_id] += [line] * (roots[i] == i)
    return [
        (
            (doc_id, None, 0)
            if text is None
            else (
                doc_id,
                "\n".join(retained_lines[doc_id]),
                text.count("\n") + 1 - len(retained_lines[doc_id]),
            )
        )
        for doc_id, text in enumerate(texts)
    ]


def test_keeps_one_line_per_component_without_python_udfs(spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return storage.store(df)

    for module in (line_dedup, linking):
        monkeypatch.setattr(module, "store", record_plan_and_materialize)
    rng = random.Random(0)
    original = random_text(0, 60)
    chain_text = random_text(1, 200)
    long_line = random_text(2, 15_000)
    lines = [
        *(
            replace_words(original, *rng.sample(range(60), rng.randrange(7)))
            for _ in range(120)
        ),
        *(chain_text[start : start + 400] for start in range(0, 400, 25)),
        *(random_text(seed, rng.randrange(1, 30)) for seed in range(10, 90)),
        *["Accept cookies"] * 60,
        *[
            "",
            " ",
            "\r",
            "",
            "ok",
            "ok",
            "Ok",
            "la " * 100,
            "la " * 300,
            long_line,
            replace_words(long_line, 9),
        ],
        *(
            make_repetitive_line(seed, 3000 + extra)
            for seed in range(100, 110)
            for extra in (0, 1, 200)
        ),
        *(
            "".join(chr(0x4E00 + 7 * n) for n in range(60)) + suffix
            for suffix in "。！"
        ),
    ]
    rng.shuffle(lines)
    texts = [
        *("\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)),
        None,
        "",
        "ok",
        "ok\n",
    ]
    expected = brute_force_dedup(texts)
    expected += [expected[0], (None, "ok\nok", 0)]

    result = record_plan_and_materialize(
        remove_repeated_lines(
            make_documents(spark, [*enumerate(texts), (0, texts[0]), (None, "ok\nok")])
        )
    )
    assert collect_sorted(result, "doc_id", "text", "n_lines_removed") == sort_rows(
        expected
    )
    assert_other_columns_untouched(result)
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_lsh_recall_for_pairs_just_above_threshold(spark):
    rng, texts = random.Random(1), []
    while len(texts) < 2000:
        n_words = rng.choice([25, 60, 150])
        line = random_text(rng.getrandbits(32), n_words)
        variant = replace_words(line, *rng.sample(range(n_words), 1 + n_words // 30))
        if (
            0.8
            <= len(shingles(line) & shingles(variant))
            / len(shingles(line) | shingles(variant))
            < 0.85
        ):
            texts += [line, variant]
    buckets = get_buckets(spark, texts)
    assert (
        sum(bool(left & right) for left, right in zip(buckets[::2], buckets[1::2]))
        >= 975
    )


def test_repetitive_near_duplicates_share_a_bucket_regardless_of_length(spark):
    buckets = get_buckets(
        spark,
        [
            make_repetitive_line(seed, length)
            for seed in range(100)
            for length in (30, 50 + 50 * seed)
        ],
    )
    assert all(buckets)
    assert (
        sum(bool(left & right) for left, right in zip(buckets[::2], buckets[1::2]))
        >= 98
    )


def test_identical_shingle_sets_hash_to_same_buckets(spark):
    buckets = get_buckets(
        spark,
        [
            f"{random_text(seed, 40)} " * repeats
            for seed in range(50)
            for repeats in (2, 3)
        ],
    )
    assert buckets[::2] == buckets[1::2]


def test_removes_extended_and_doubled_lines(spark):
    lines = [random_text(seed, 60) for seed in range(400)]
    pairs = [
        (line, line + random_text(1000 + i, 30)[: len(line) // 4 - 4])
        for i, line in enumerate(lines[:200])
    ]
    pairs += [(line, f"{line} {line}") for line in lines[200:]]
    assert all(
        brute_force_components([shingles(line), shingles(extended)]) == [0, 0]
        for line, extended in pairs
    )
    result = remove_repeated_lines(
        make_documents(spark, enumerate(map("\n".join, pairs)))
    )
    assert collect_sorted(result.where("n_lines_removed <> 1"), "doc_id") == []
    assert collect_sorted(result, "doc_id", "text") == sort_rows(enumerate(lines))


def test_verify_tiles_codegen_stays_below_jit_method_size_limit(spark, configure):
    """The JVM does not JIT-compile methods of 8,000 bytes or more."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    similarity = LineSimilarity()
    text = random_text(0, 60)
    lines = create_literal_df(
        spark,
        [(0, 1, text), (1, 1, replace_words(text, 9))],
        "node long, copies long, text string",
    )
    lines = similarity.comparable(
        lines.drop("copies").join(similarity.signatures(lines), "node")
    )
    tiles = lines.selectExpr(
        "node",
        "explode(buckets) AS bucket",
        "node = 1 AS is_probe",
        "struct(node) AS side",
    )
    edges = similarity.verify_tiles(
        storage.store(tiles.selectExpr("*", "bucket AS tile")), lines
    )
    generated_code = spark._jvm.PythonSQLUtils.explainString(
        edges._jdf.queryExecution(), "codegen"
    )
    assert collect_sorted(edges, "node", "other") == [(1, 0)]
    assert (
        0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
    )


def test_preserves_session_config(spark, configure):
    configure({"parquet.enable.dictionary": "true"})
    original_conf = spark.conf.getAll
    assert collect_sorted(
        remove_repeated_lines(make_documents(spark, [(0, "ok\nok")])), "text"
    ) == [("ok",)]
    assert spark.conf.getAll == original_conf


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []
