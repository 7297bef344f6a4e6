"""Test suffix arrays and substring deduplication against brute-force references. The texts are synthetic."""

import os
import random
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from pyarrow import fs

from lotline.llm.arrays import flatten_bytes
from lotline.llm.collection_bwt import build_suffix_index
from lotline.llm.storage import store
from lotline.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import (
    assert_other_columns_untouched,
    make_documents,
    random_text,
    replace_words,
)
from tests.support import sort_rows, collect_sorted


@pytest.mark.parametrize("block_entries", [3, 40, 10_000])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0\1ac\xff"])
def test_bwt_lcp_and_suffix_array_match_naive_sort(folder, alphabet, block_entries):
    rng, depth = random.Random(0), 6
    strings = [bytes(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(25)]
    suffixes = [text[start:] for text in strings for start in range(len(text) + 1)]
    index = build_suffix_index(
        *flatten_bytes(pa.array(strings)),
        depth,
        fs.LocalFileSystem(),
        f"{folder}/x",
        block_entries,
    )
    bwt, lcp, suffix_array = (column.tolist() for column in index)

    assert sorted(suffix_array) == list(range(len(suffixes)))
    assert [suffixes[start] for start in suffix_array] == sorted(suffixes)
    assert bwt == [b"\0".join([b"", *strings])[start] for start in suffix_array]
    assert lcp == [
        0,
        *(
            min(len(os.path.commonprefix(pair)), depth)
            for pair in pairwise(sorted(suffixes))
        ),
    ]
    assert os.listdir(folder) == []


def brute_force_dedup(texts, width):
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                sum(is_removed for is_removed, _ in groupby(removed_mask)),
                retained_bytes,
            )
        )
    return rows


@pytest.mark.parametrize(("width", "max_segments"), [(100, 1000), (20, 2)])
def test_removed_bytes_match_brute_force_including_split_anchors(
    spark, width, max_segments
):
    passage = random_text(0, 60)
    other_text = random_text(1, 80)
    long_text = random_text(2, 30_000)
    texts = [
        *[
            other_text[: width // 2],
            other_text[width // 2 : width],
            other_text[: width + 5],
            None,
            "",
            "short",
            "short",
        ],
        *[
            f"<{passage[:width]}>",
            f"[{passage[: width - 1]}]",
            f"({passage[:width]})",
            passage[:width] + other_text[:width],
        ],
        *[
            "a" * 3 * width,
            "é" * width,
            "ab" * width + "c",
            f"é{other_text[-width:]}é",
            f"©{other_text[-width:]}è",
        ],
        *(
            f"{random_text(seed, seed % 9)} {replace_words(passage, seed % 70)} {random_text(-seed, 8)}"
            for seed in range(10, 90)
        ),
        *[passage] * 20,
        *[long_text, replace_words(long_text, 7000, 20_000)],
    ]
    expected = brute_force_dedup(texts, width)
    expected += [expected[7], (None, len(passage), 0, 0, passage.encode())]

    docs = make_documents(
        spark, [*reversed([*enumerate(texts)]), (7, texts[7]), (None, passage)]
    )
    result = store(remove_repeated_substrings(docs, width, max_segments))
    assert collect_sorted(
        result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept"
    ) == sort_rows(expected)
    assert_other_columns_untouched(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).collect() == []
