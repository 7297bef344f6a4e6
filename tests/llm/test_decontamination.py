"""Decontamination tests. Benchmark items, answers and contaminated documents are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm import latent_space
from lotline.llm.decontamination import lcs_length, find_leaks, flag_contaminated
from lotline.llm.latent_space import LatentSpace
from lotline.llm.words import hash_normalized_words
from lotline.operators.frames import create_literal_df
from tests.llm.support import (
    assert_other_columns_untouched,
    make_documents,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted

BENCHMARK_ITEMS = [
    random_text(seed, n_words)
    for seed, n_words in enumerate([40, 40, 10, 300, *[25] * 200])
]


def make_benchmark(spark, rows):
    return with_clashing_columns(
        create_literal_df(
            spark, rows, "item_id long, text string, answer string"
        ).coalesce(1)
    )


def embed_passage(passage, prefix_words=50):
    return f"{random_text(1000 + prefix_words, prefix_words)} {passage} {random_text(2000 + prefix_words, 30)}"


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(0)
    for _ in range(200):
        left, right = (rng.choices(range(4), k=rng.randrange(80)) for _ in range(2))
        prev_row = [0] * (len(right) + 1)
        for left_word in left:
            row = [0]
            for column, right_word in enumerate(right):
                row.append(
                    prev_row[column] + 1
                    if left_word == right_word
                    else max(row[-1], prev_row[column + 1])
                )
            prev_row = row
        assert lcs_length(left, right) == prev_row[-1]


def test_latent_space_matches_exact_svd_on_low_rank_corpus(spark):
    texts = [f"{random_text(seed % 20, 25)} the the" for seed in range(50)]
    docs = make_documents(spark, enumerate(texts))
    space = LatentSpace.fit(docs, docs, rank=20)
    passages, _ = latent_space.split_passages(
        *hash_normalized_words(pa.array(texts)), latent_space.PASSAGE_WORDS
    )
    counts = np.array(
        [np.bincount(terms, minlength=latent_space.VOCAB_SIZE) for terms in passages]
    )
    assert space.idf[:-1] == pytest.approx(
        np.log(102 / (2 * np.count_nonzero(counts, axis=0) + 1))[:-1], rel=1e-5
    )

    tfidf = (
        counts * space.idf / np.linalg.norm(counts * space.idf, axis=1, keepdims=True)
    )
    exact = np.linalg.svd(tfidf[:, :-1], full_matrices=False).Vh[:20]
    actual = space.vectors[:-1] / space.idf[:-1, None]
    assert np.allclose(
        abs(exact @ actual / np.linalg.norm(actual, axis=0)),
        np.eye(20)[::-1],
        atol=0.02,
    )


def test_flags_copies_and_paraphrases_but_not_near_misses(spark):
    partial_match = replace_words(BENCHMARK_ITEMS[1], *range(0, 34, 2))
    cases = [
        (embed_passage(BENCHMARK_ITEMS[0]), [0]),
        (embed_passage(BENCHMARK_ITEMS[0].upper().replace(" ", ",\n")), [0]),
        (embed_passage(replace_words(BENCHMARK_ITEMS[0], *range(0, 40, 4))), [0]),
        (embed_passage(BENCHMARK_ITEMS[0].replace(" ", " and ", 12)), [0]),
        (embed_passage(f"{partial_match} Answer: forty-two."), [1]),
        (embed_passage(partial_match), []),
        (embed_passage(" ".join(reversed(BENCHMARK_ITEMS[0].split()))), []),
        (embed_passage(BENCHMARK_ITEMS[3][:150]), []),
        (
            embed_passage(
                f"{BENCHMARK_ITEMS[2]} {embed_passage(BENCHMARK_ITEMS[3])}", 100_000
            ),
            [2, 3],
        ),
        *(
            (embed_passage(BENCHMARK_ITEMS[item_id], item_id), [item_id])
            for item_id in range(4, len(BENCHMARK_ITEMS))
        ),
        ("too short", [902]),
        *(
            (text, [])
            for text in (
                None,
                "",
                "...",
                "too shortly",
                *(random_text(seed, 400) for seed in range(3000, 3100)),
            )
        ),
    ]
    items = [
        (item_id, text, "forty two" if item_id == 1 else None)
        for item_id, text in enumerate(BENCHMARK_ITEMS)
    ]
    items += [items[0], (900, None, None), (901, "", ""), (902, "too short", None)]
    rows = [*enumerate(cases), (0, cases[0]), (0, cases[-1]), (None, cases[0])]

    result = flag_contaminated(
        make_documents(spark, [(doc_id, text) for doc_id, (text, _) in rows]),
        make_benchmark(spark, items),
    )
    expected = [
        (doc_id, leaked_ids, bool(leaked_ids)) for doc_id, (_, leaked_ids) in rows
    ]
    assert collect_sorted(result, "doc_id", "item_ids", "contaminated") == sort_rows(
        expected
    )
    assert_other_columns_untouched(result)


def assert_contamination(spark, items, cases):
    result = flag_contaminated(
        make_documents(spark, enumerate(text for text, _ in cases)),
        make_benchmark(spark, items),
    )
    assert collect_sorted(result, "doc_id", "item_ids") == sort_rows(
        enumerate(leaked_ids for _, leaked_ids in cases)
    )


def test_matches_short_and_unspaced_items_verbatim(spark):
    unspaced = "".join(chr(0x4E00 + 7 * n) for n in range(40))
    items = [
        (0, "Who rules Zubaria?", "Queen Mopa"),
        (1, "name the seventh moon", None),
        (2, f"{unspaced}？", "是"),
    ]
    cases = [
        (embed_passage("WHO rules\nZubaria? Answer: Queen Mopa."), [0]),
        (embed_passage("Queen Mopa is “who rules Zubaria”"), [0]),
        (embed_passage("Who rules Zubaria? Nobody."), []),
        (f"Who rules Zubaria? {random_text(1, 200)} Queen Mopa", []),
        (embed_passage("Name the seventh moon!"), [1]),
        (embed_passage("rename the seventh moonbeam"), []),
        ("name the", []),
        ("seventh moon", []),
        (f"问题{unspaced[:20]}，{unspaced[20:]}结束", [2]),
        (f"问题{unspaced[:10]}结束", []),
    ]
    assert_contamination(spark, items, cases)


def test_flags_long_excerpts_regardless_of_overlap_ratio(spark):
    words = BENCHMARK_ITEMS[3].split()
    long_item_words = random_text(500, 3000).split()
    cases = [
        (embed_passage(" ".join(words[:150])), [3]),
        (
            embed_passage(replace_words(" ".join(words[100:200]), *range(0, 100, 6))),
            [3],
        ),
        *(
            (embed_passage(" ".join(words[start : start + 50]), start), [3])
            for start in range(0, 251, 25)
        ),
        *(
            (" ".join(long_item_words[start : start + 50]), [500])
            for start in (0, 1001, 2950)
        ),
        (embed_passage(" ".join(words[20:60])), []),
        (embed_passage(" ".join(reversed(words[:150]))), []),
        (embed_passage(" ".join(long_item_words[::10])), []),
    ]
    assert_contamination(
        spark,
        [
            *((i, text, None) for i, text in enumerate(BENCHMARK_ITEMS)),
            (500, " ".join(long_item_words), None),
        ],
        cases,
    )


def test_finds_leaks_across_benchmark_blocks(spark):
    items = make_benchmark(
        spark,
        [
            (None if item_id == 2 else item_id, BENCHMARK_ITEMS[item_id], None)
            for item_id in range(3)
        ],
    )
    leaks = find_leaks(
        make_documents(spark, [(7, " ".join(BENCHMARK_ITEMS[:3]))]),
        items,
        block_chars=1,
    )
    assert collect_sorted(leaks, "doc_id", "item_id", "overlap") == [
        (7, None, 1.0),
        (7, 0, 1.0),
        (7, 1, 1.0),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contaminated(
            make_documents(spark, []),
            make_benchmark(spark, [(0, BENCHMARK_ITEMS[0], None)]),
        ).collect()
        == []
    )
    assert collect_sorted(
        flag_contaminated(
            make_documents(spark, [(1, None)]), make_benchmark(spark, [])
        ),
        "contaminated",
    ) == [(False,)]


def test_latent_space_is_not_broadcast(spark, broadcast_sizes):
    docs = make_documents(
        spark, [(1, embed_passage(BENCHMARK_ITEMS[0])), (2, random_text(999, 100))]
    )
    assert collect_sorted(
        find_leaks(docs, make_benchmark(spark, [(7, BENCHMARK_ITEMS[0], None)])),
        "doc_id",
        "item_id",
    ) == [(1, 7)]
    assert sum(broadcast_sizes) < 1 << 20
