"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample and broadcast. Each text is then scored in full, in consecutive
windows, by averaging the per-byte probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from lotline.llm.arrays import flatten_bytes, lengths_to_offsets, parent_indices
from lotline.llm.documents import assign_fold, unique_column_name
from lotline.llm.recurrent import PAD, Network, train
from lotline.llm.storage import read_table, broadcast_model
from lotline.operators.dedup import first_per_key

UNDETERMINED = "und"
WINDOW_BYTES = 256
# Windows per inference batch, sized so that their hidden states fit in the CPU cache.
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    The training sample has up to ``documents_per_language`` excerpts per language, each of at most ``excerpt_bytes``
    bytes. Each step trains on ``batch`` random windows of ``unrolled_bytes`` bytes from the sample.
    """

    documents_per_language: int = 1000
    excerpt_bytes: int = 512
    units: int = 16
    steps: int = 200
    batch: int = 48
    unrolled_bytes: int = 48
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    network: Network

    @classmethod
    def fit(
        cls, docs_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``, weighting languages equally."""
        sample = _sample_excerpts(docs_df, config)
        rng = np.random.default_rng(config.seed)
        languages, counts = (
            column.to_pylist() for column in sample["lang"].value_counts().flatten()
        )
        network = Network.random(max(len(languages), 1), config.units, rng)
        (data, offsets), lang_offsets = flatten_bytes(
            sample["excerpt"].combine_chunks()
        ), lengths_to_offsets(counts)

        def sample_batch() -> tuple[np.ndarray, np.ndarray]:
            labels = rng.integers(len(languages), size=config.batch)
            rows = rng.integers(lang_offsets[labels], lang_offsets[labels + 1])
            begin, end = offsets[rows], offsets[rows + 1]
            starts = rng.integers(
                begin, np.maximum(end - config.unrolled_bytes, begin), endpoint=True
            )
            return _extract_windows(data, starts, end, config.unrolled_bytes), labels

        train(network, sample_batch, config.steps if languages else 0, config.rate)
        return cls(languages, network)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes. An empty text gets all zeros."""
        data, offsets = flatten_bytes(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_idx = parent_indices(window_counts)
        starts = (
            offsets[text_idx]
            + (np.arange(len(text_idx)) - lengths_to_offsets(window_counts)[text_idx])
            * WINDOW_BYTES
        )
        sums = np.zeros((len(texts), len(self.network.bias)))
        for batch_start in range(0, len(text_idx), _WINDOW_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _extract_windows(
                data,
                starts[batch_slice],
                offsets[text_idx[batch_slice] + 1],
                WINDOW_BYTES,
            )
            np.add.at(
                sums,
                text_idx[batch_slice],
                self.network.probabilities(windows).sum(axis=0).T,
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-30)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of the full ``text`` as ``lang_pred`` and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Predictions depend only on the text, so duplicate rows get
    the same result. Existing columns with the two output names are overwritten; all others are preserved.
    """
    model_broadcast = broadcast_model(docs_df.sparkSession, model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = model_broadcast.value.probabilities(texts)
        best_idx = probs.argmax(axis=1)
        score = probs.max(axis=1)
        labels = pa.array([UNDETERMINED, *model_broadcast.value.languages]).take(
            (best_idx + 1) * (score > 0)
        )
        return pa.StructArray.from_arrays([labels, score], ["lang_pred", "score"])

    input_bytes = when(
        _has_letter() & bool(model.languages), col("text").cast("binary")
    )
    prediction_col = unique_column_name(docs_df, "prediction")
    predictions_df = docs_df.withColumn(prediction_col, predict(input_bytes))
    return predictions_df.withColumns(
        {field: col(prediction_col)[field] for field in ("lang_pred", "score")}
    ).drop(prediction_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the third flagged as ``held_out`` from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold(3) == 1
    model = LanguageModel.fit(docs_df.filter(~is_held_out))
    return identify_languages(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_excerpts(docs_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample one excerpt per language and hash bucket, sorted by language.

    Bucketing avoids shuffling all of a language's documents to a single task.
    """
    text_bytes = col("text").cast("binary")
    doc_hash = xxhash64("doc_id", "text")
    start = (
        pmod(
            doc_hash, greatest(length(text_bytes) - config.excerpt_bytes, lit(1))
        ).cast("int")
        + 1
    )
    excerpts_df = docs_df.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang",
        doc_hash.alias("chance"),
        substring(text_bytes, start, config.excerpt_bytes).alias("excerpt"),
    )
    bucketed_df = excerpts_df.withColumn(
        "slot", pmod("chance", lit(config.documents_per_language))
    )
    sample = first_per_key(bucketed_df, ["lang", "slot"], ["chance"]).toArrow()
    return sample.sort_by([("lang", "ascending"), ("slot", "ascending")])


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    positions = starts + np.arange(width)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), np.int16(PAD))
