"""Test near-duplicate detection against a brute-force all-pairs comparison. The texts are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm.near_dedup import (
    DocumentSimilarity,
    estimate_jaccard,
    expected_collisions,
    find_near_duplicate_components,
)
from tests.llm.support import (
    brute_force_components,
    make_documents,
    random_text,
    replace_words,
)
from tests.support import sort_rows, collect_sorted


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_brute_force(spark, width):
    rng = random.Random(width)
    original = random_text(0, 150)
    long_text = random_text(1, 40_000)
    unique_words = [f"w{i}" for i in range(200)]
    texts = [
        *(
            replace_words(original, *rng.sample(range(150), rng.randrange(12)))
            for _ in range(200)
        ),
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 100, 9)),
        *(
            " ".join(f"v{word}" for word in unique_words[: size + width - 1])
            for size in (100, 80, 63)
        ),
        *(random_text(seed, 30) for seed in range(10, 40)),
        *[
            long_text,
            replace_words(long_text, 5),
            None,
            None,
            "",
            " \n\t",
            "One",
            "one ",
            "É",
            "é",
            "a\xa0b",
            "a b",
            "b a",
            "x " * 50,
        ],
    ]
    rng.shuffle(texts)
    shingle_sets = [shingles(text, width) for text in texts]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(brute_force_components(shingle_sets))
    ]
    expected += [expected[3], (None, len(shingles(original, width)), None, True)]

    docs = make_documents(spark, [*enumerate(texts), (3, texts[3]), (None, original)])
    result = find_near_duplicate_components(
        docs, DocumentSimilarity(shingle_words=width)
    )
    assert collect_sorted(result.drop("text_hash")) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_components(make_documents(spark, [])).collect() == []


def test_jaccard_estimate_is_unbiased_and_corrects_for_random_collisions():
    texts = [
        " ".join(f"{number}" for number in range(start, start + 900))
        for start in range(0, 90_000, 300)
    ]
    sketches = DocumentSimilarity(shingle_words=1).sketch(pa.array(texts))
    indices = np.arange(len(texts))
    assert estimate_jaccard(
        sketches, indices[1:], indices[:-1]
    ).mean() == pytest.approx(0.5, abs=0.01)

    left, right = np.triu_indices(len(texts), 3)
    collisions = (sketches.registers[left] == sketches.registers[right]) & (
        sketches.registers[left] > 0
    )
    expected = expected_collisions(
        sketches.sizes[:1], sketches.sizes[:1], sketches.registers.shape[1]
    )[0]
    assert collisions.sum(axis=1).mean() == pytest.approx(expected, rel=0.2)
    assert abs(estimate_jaccard(sketches, left, right).mean()) < collisions.mean() / 4
