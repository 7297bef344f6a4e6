"""Corpus pipeline tests. The documents targeting each stage are synthetic."""

import pytest

import corpus_pipeline
from lotline.llm.storage import read_table, store
from tests.llm.support import (
    assert_other_columns_untouched,
    make_documents,
    random_text,
    replace_words,
)
from tests.support import collect_sorted

pytestmark = pytest.mark.usefixtures("tokenizers")


def make_corpus(spark, texts):
    rows = [(doc_id, text, None, None, len(text or "")) for doc_id, text in texts]
    return make_documents(spark, rows, ", lang string, source string, n_chars long")


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, sample):
    first_text = random_text(1, 400)
    second_text = random_text(2, 200)
    footer = random_text(3, 40)
    benchmark_text = read_table(spark, sample, "benchmark").first().text
    expected_texts = {
        1: f"{first_text}\n{footer}",
        2: second_text,
        3: None,
        4: "",
        5: random_text(4, 20_000),
        None: "no id",
    }
    texts = expected_texts | {
        2: f"{second_text}\n{replace_words(footer, 3)}",
        10: f"{random_text(5, 50)} you 1d10t and m o r o n",
        11: footer,
        12: "\n".join(
            " ".join(replace_words(first_text, 9).split()[start : start + 50])
            for start in range(0, 400, 50)
        ),
        13: f"{random_text(6, 50)} {benchmark_text} {random_text(7, 50)}",
    }
    docs = make_corpus(spark, [*texts.items(), (1, texts[1])])
    expected_dtypes = docs.dtypes
    remaining_ids = [None, 1, 1, 2, 3, 4, 5, 10, 11, 12, 13]

    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, (10, 11, 12, 13)):
        docs = store(stage(spark, docs, sample))
        remaining_ids.remove(dropped_id)
        assert (
            docs.dtypes,
            [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")],
        ) == (expected_dtypes, remaining_ids)
    assert dict(collect_sorted(docs, "doc_id", "text")) == expected_texts
    assert docs.filter("n_chars <> char_length(text)").isEmpty()
    assert_other_columns_untouched(docs)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sample)
    assert collect_sorted(encoded, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in remaining_ids
    ]


def test_empty_input_tables_return_no_rows(spark, sample, folder):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample, name).limit(0).write.parquet(
            f"{folder}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, folder).collect() == []
