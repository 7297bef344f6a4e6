"""Toxicity tests. The texts, insults and deliberately obfuscated spellings are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm import deobfuscation
from lotline.llm.storage import read_table, store
from lotline.llm.toxicity import ToxicityModel, document_toxicity, score_toxicity
from lotline.operators.frames import create_literal_df
from tests.llm.support import (
    assert_other_columns_untouched,
    make_documents,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted

INSULTS = ["idiot", "loser", "stupid", "moron"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "L0S3R!": "loser!",
    "$tup!d": "stupid",
    "st*pid": "stupid",
    "m o r o n": "moron",
    "i.d.i.o.t": "idiot",
    "l-0-s-3-r": "loser",
    "stuuuupiiid": "stupid",
    "m\N{CYRILLIC SMALL LETTER O}r\N{ZERO WIDTH SPACE}on": "moron",
}


def make_labels(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        phrase = rng.choice(
            INSULTS if doc_id % 7 == 0 else ["good book", "in 2015", "well-known"]
        )
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, 30)} {phrase} {random_text(-doc_id - 1000, 10)}",
            )
        )
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(590)]
    return ToxicityModel.fit(
        make_documents(spark, [*rows, (None, None)]),
        make_labels(spark, [*labels, (595, None), (None, 1)]),
    )


def test_deobfuscates_insults_and_preserves_plain_text(model):
    plain_texts = ["a good book in 2015, well-known", "", "größe 😀\n\n\tx", "é" * 1000]
    restored = model.characters.restore(
        pa.array(
            [*(f"ba {text} ba" for text in OBFUSCATED_INSULTS), *plain_texts, None]
        )
    )
    assert restored.to_pylist() == [
        *(f"ba {text} ba" for text in OBFUSCATED_INSULTS.values()),
        *plain_texts,
        "",
    ]


def test_viterbi_finds_minimum_cost_path(model):
    def compute_path_cost(path):
        state, total = 0, sum(cost for _, cost in path)
        for symbol in (
            int(deobfuscation._SYMBOL_TABLE[code]) for code, _ in path if code >= 0
        ):
            ngram = state * deobfuscation._SYMBOLS + symbol
            state = symbol and ngram % deobfuscation._NUM_STATES
            total = total + (ngram and model.characters.costs[ngram])
        return total

    rng = random.Random(1)
    for _ in range(60):
        observed = np.array(
            [*map(ord, rng.choices("dlsooo01!$.-", k=6)), ord("\n")], np.int32
        )
        candidates, channel_costs = deobfuscation._build_lattice(observed)
        lattice = [
            {int(code): cost for code, cost in zip(*step) if cost < np.inf}
            for step in zip(candidates, channel_costs)
        ]
        decoded = model.characters._viterbi(
            candidates, channel_costs, np.array([0, len(observed)])
        )
        min_cost = min(
            map(compute_path_cost, product(*(step.items() for step in lattice)))
        )
        assert compute_path_cost(
            [(code, step[code]) for code, step in zip(decoded, lattice)]
        ) == pytest.approx(min_cost, 1e-5)


def test_flags_single_obfuscated_insult_regardless_of_text_length(spark, model):
    long_text = random_text(9000, 100_000)
    toxic_texts = [
        *(
            f"{random_text(1, 20)} {text} {random_text(2, 5)}"
            for text in OBFUSCATED_INSULTS
        ),
        f"{long_text} l0ser",
    ]
    clean_texts = [
        None,
        "",
        " ",
        "1337",
        long_text,
        "ab1" * 50_000,
        *(random_text(seed, 200) for seed in range(5000, 5050)),
    ]
    rows = [
        *((None, text, 1) for text in toxic_texts),
        *((1, text, 0) for text in clean_texts * 2),
    ]
    scored = score_toxicity(make_documents(spark, rows, ", wanted int"), model).filter(
        "score BETWEEN 0 AND 1"
    )
    assert collect_sorted(scored, "wanted", "predicted") == sort_rows(
        (label, label) for *_, label in rows
    )
    assert_other_columns_untouched(scored)


def fit_model(spark, toxic_texts, clean_texts):
    doc_ids = np.arange(len(toxic_texts) + len(clean_texts))
    training_data = pa.table(
        {
            "doc_id": doc_ids,
            "text": toxic_texts + clean_texts,
            "toxic": doc_ids < len(toxic_texts),
        }
    )
    training_data = store(spark.createDataFrame(training_data).coalesce(3))
    return ToxicityModel.fit(training_data.drop("toxic"), training_data.drop("text"))


def test_learns_all_insults_despite_near_duplicates_of_long_toxic_text(spark):
    clean_text = random_text(0, 5000, consonants="bcdfghjklmnpqrstvwxz")
    near_duplicates = [
        f"{replace_words(clean_text, position)} idiot moron" for position in range(200)
    ]
    other_toxic_texts = [
        f"{random_text(seed, 30)} {INSULTS[seed % 4]}" for seed in range(1, 81)
    ]
    model = fit_model(
        spark,
        near_duplicates + other_toxic_texts,
        [random_text(seed, 40) for seed in range(100, 700)],
    )
    assert (model.score(pa.array([*INSULTS, clean_text])) >= 0.5).tolist() == [
        True
    ] * len(INSULTS) + [False]


def test_learns_all_insults_in_large_vocabulary(spark):
    insults = [
        "".join(letters)
        for letters in product("chjqwx", "aeiou", "bcdfghjklmnpqrstvwxz", "aeiouhjqw")
    ]
    toxic_texts = [
        f"{insult} {suffix}"
        for insult in insults
        for suffix in ("ba", "de", "fi", "go", "ku", "la", "me", "ni")
    ]
    model = fit_model(
        spark, toxic_texts, [random_text(seed, 300) for seed in range(1500)]
    )
    assert (model.score(pa.array(insults)) >= 0.5).sum() == len(insults) == 5400


def test_predicts_non_toxic_without_training_data(spark):
    untrained = ToxicityModel.fit(make_documents(spark, []), make_labels(spark, []))
    assert collect_sorted(
        score_toxicity(make_documents(spark, [(1, "1diot")]), untrained),
        "score",
        "predicted",
    ) == [(0.0, 0)]
    assert score_toxicity(make_documents(spark, []), untrained).collect() == []


def test_predicts_held_out_labels(spark, sample):
    scored = (
        document_toxicity(spark, sample)
        .filter("held_out")
        .join(read_table(spark, sample, "labels"), "doc_id")
    )
    outcomes = collect_sorted(scored, "toxic", "predicted")
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) + 3 * outcomes.count((0, 1))
