"""Language identification tests. The languages are synthetic."""

import numpy as np
import pytest

from lotline.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    document_languages,
    identify_languages,
)
from lotline.llm.recurrent import PAD, Network
from lotline.llm.storage import read_table
from tests.llm.support import (
    assert_other_columns_untouched,
    make_documents,
    random_text,
)
from tests.support import sort_rows, collect_sorted

LANGUAGE_ALPHABETS = {
    "hard": ("ktpgr", "aou"),
    "soft": ("lmnsr", "aei"),
    "greek": ("λμνστ", "αεο"),
}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(weights.astype(np.float64) for weights in Network.random(3, 4, rng))
    )
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 2, PAD, PAD]]).T
    labels = np.array([2, 0])

    def compute_loss(step, directions):
        perturbed = Network(
            *(
                weights + step * direction
                for weights, direction in zip(network, directions)
            )
        )
        return -np.log(
            perturbed.probabilities(windows)[:, labels, [0, 1]][windows != PAD]
        ).mean()

    for param_index, gradient in enumerate(network.gradients(windows, labels)):
        directions = [
            rng.standard_normal(weights.shape) * (i == param_index)
            for i, weights in enumerate(network)
        ]
        slope = (
            compute_loss(1e-6, directions) - compute_loss(-1e-6, directions)
        ) / 2e-6
        assert np.vdot(gradient, directions[param_index]) == pytest.approx(
            slope, rel=1e-5
        )


def test_network_is_bidirectional_and_ignores_padding():
    network = Network.random(2, 4, np.random.default_rng(0))
    baseline, changed_start, changed_end, padded = (
        network.probabilities(np.array([window]).T)[1]
        for window in ([1, 2, 3], [9, 2, 3], [1, 2, 9], [1, 2, 3, PAD])
    )
    assert (
        np.allclose(baseline, padded)
        and not np.allclose(baseline, changed_start)
        and not np.allclose(baseline, changed_end)
    )


def test_pools_over_full_text_and_marks_text_without_letters_undetermined(spark):
    examples = [
        (seed, random_text(seed, 60, *LANGUAGE_ALPHABETS[lang]), lang)
        for seed in range(30)
        for lang in LANGUAGE_ALPHABETS
    ]
    examples += [(None, None, "none"), (1, "123", "digits"), (2, "unlabelled", None)]
    model = LanguageModel.fit(
        make_documents(spark, examples, ", lang string"), TrainingConfig(20, steps=60)
    )
    assert model.languages == sorted(LANGUAGE_ALPHABETS)

    mixed_text = random_text(1, 2000, *LANGUAGE_ALPHABETS["hard"]) + random_text(
        2, 50_000, *LANGUAGE_ALPHABETS["soft"]
    )
    rows = [
        (seed % 3, random_text(seed, 8, *LANGUAGE_ALPHABETS[lang]), lang)
        for seed in range(100, 140)
        for lang in LANGUAGE_ALPHABETS
    ]
    rows += [
        rows[0],
        (None, mixed_text, "soft"),
        *((5, text, "und") for text in (None, "", " 12 + 😀")),
    ]
    result = identify_languages(make_documents(spark, rows, ", wanted string"), model)
    assert collect_sorted(result, "wanted", "lang_pred") == sort_rows(
        (lang, lang) for *_, lang in rows
    )
    assert result.filter(
        "IF(lang_pred = 'und', score = 0, score BETWEEN 0.5 AND 1)"
    ).count() == len(rows)
    assert_other_columns_untouched(result)


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_documents(spark, [], ", lang string")
    model = LanguageModel.fit(empty_df)
    assert collect_sorted(
        identify_languages(make_documents(spark, [(1, "word")]), model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert identify_languages(empty_df, model).collect() == []


def test_accuracy_on_held_out_documents(spark, sample):
    result = (
        document_languages(spark, sample)
        .filter("held_out")
        .join(read_table(spark, sample, "documents"), "doc_id")
    )
    assert (
        np.mean(
            [
                expected == predicted
                for expected, predicted in collect_sorted(result, "lang", "lang_pred")
            ]
        )
        > 0.98
    )
