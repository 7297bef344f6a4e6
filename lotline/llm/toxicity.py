"""Deobfuscate texts and score them for toxicity.

The score is a noisy-OR over triggers, which are words or word prefixes: each trigger in a text makes it toxic with
a learned probability. Benign text around an insult therefore does not dilute the score, and length alone does not
raise it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    log,
    split,
    substring,
    xxhash64,
)

from lotline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    rebatch_by_size,
    iter_chunk_slices,
    mark_run_starts,
)
from lotline.llm.deobfuscation import CharacterModel
from lotline.llm.documents import assign_fold, sanitize_text
from lotline.llm.near_dedup import find_near_duplicate_components
from lotline.llm.storage import read_table, broadcast_model, store
from lotline.llm.words import split_normalized_words

THRESHOLD = 0.5
# Maximum number of labelled documents used to fit the classifier. The character model uses all documents.
MAX_LABELLED_EXAMPLES = 50_000
STEM_LENGTHS = range(4, 9)
# Minimum log-likelihood ratio for a term's association with toxic documents to be significant.
_MIN_EVIDENCE = 12.0
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier: ``strengths`` are per-trigger probabilities, and ``leak`` is the probability with no trigger."""

    characters: CharacterModel
    triggers: pa.Array
    strengths: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = MAX_LABELLED_EXAMPLES,
    ) -> "ToxicityModel":
        """Fit the model on ``docs`` and ``labels`` (``doc_id``, ``toxic``). Null labels are ignored.

        Duplicates and near-duplicates count once per distinct label. The number of triggers is unbounded.
        """
        character_model = CharacterModel.fit(docs)
        valid_labels = labels.select(
            "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
        ).dropna()
        sample = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_labelled)
        labelled = (
            docs.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .drop("doc_id")
            .distinct()
        )
        examples = _merge_near_duplicates(
            store(
                labelled.withColumn(
                    "text", deobfuscate_text(docs.sparkSession, character_model)
                )
            )
        )
        candidates = _candidates(store(_count_terms(examples)))
        triggers = candidates["term"].combine_chunks()
        doc_idx, trigger_idx, n_toxic = _find_trigger_occurrences(
            examples.filter("toxic"), triggers
        )
        doc_freq = candidates["documents"].to_numpy()
        precision = candidates["toxic"].to_numpy() / doc_freq
        initial_strengths = precision * _non_redundant_trigger_mask(
            doc_idx, trigger_idx, precision
        )
        strengths, leak = _fit_noisy_or(
            doc_idx, trigger_idx, n_toxic, initial_strengths, doc_freq, examples.count()
        )
        keep_mask = strengths > 0.01
        return cls(
            character_model, triggers.filter(keep_mask), strengths[keep_mask], leak
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        doc_terms = _extract_document_terms(
            self.characters.restore(texts), self.triggers
        )
        log_prob_benign = np.bincount(
            doc_terms.document, np.log1p(-self.strengths[doc_terms.term]), len(texts)
        )
        return 1 - (1 - self.leak) * np.exp(log_prob_benign)


def deobfuscate_text(
    spark: SparkSession, character_model: CharacterModel, text_col: str = "text"
) -> Column:
    """Return a column with the deobfuscated text of ``text_col``."""
    model_broadcast = broadcast_model(spark, character_model)

    @arrow_udf("string")
    def restore(texts: pa.Array) -> pa.Array:
        chunks = [
            model_broadcast.value.restore(texts[chunk])
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
        ]
        return pa.concat_arrays(chunks).cast(pa.string())

    return restore(sanitize_text(text_col))


def toxicity_score_column(
    spark: SparkSession, model: ToxicityModel, text_col: str = "text"
) -> Column:
    """Return a column with the toxicity score, from 0 to 1, of the full text in ``text_col``."""
    model_broadcast = broadcast_model(spark, model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model_broadcast.value.score(texts[chunk])
                    for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
                ]
            )
        )

    # Mark the UDF nondeterministic so that the optimizer does not duplicate the call in a filter on the score.
    return score.asNondeterministic()(sanitize_text(text_col))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``docs`` with a toxicity ``score`` for each ``text`` and ``predicted`` (1 if the score is at least 0.5).

    Texts may be of any length. Null and empty texts score the same as a text without triggers. A model fitted
    without toxic examples scores 0. The score depends only on the text, so duplicate rows get the same result.
    Existing ``score`` and ``predicted`` columns are overwritten; all others pass through.
    """
    scored = docs.withColumn("score", toxicity_score_column(docs.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model fitted without the labels of the ``held_out`` fold (one of five)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = assign_fold(5) == 0
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


class _DocumentTerms(NamedTuple):
    """Sparse document-term matrix over ``terms``; ``words`` counts distinct words per (``document``, ``term``) pair."""

    terms: pa.Array
    document: np.ndarray
    term: np.ndarray
    words: np.ndarray


def _extract_document_terms(
    texts: pa.Array, target_terms: pa.Array | None = None
) -> _DocumentTerms:
    """Build the document-term matrix for all terms, or only ``target_terms``. Whole-word terms end in a space."""
    words = split_normalized_words(texts)
    whole_words = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    lengths = pc.utf8_length(whole_words)
    stems = [
        pc.if_else(
            pc.greater(lengths, n), pc.utf8_slice_codeunits(whole_words, 0, n), None
        )
        for n in STEM_LENGTHS
    ]
    forms = pa.concat_arrays([whole_words, *stems])
    terms = forms.drop_null().unique() if target_terms is None else target_terms
    term_ids = (
        pc.index_in(forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(stems), len(whole_words))
    )
    positions = np.flatnonzero((term_ids >= 0).any(axis=0)[words.codes])
    doc_idx, word_idx, _ = _count_pairs(
        np.searchsorted(words.offsets, positions, "right") - 1, words.codes[positions]
    )
    form_idx, pair_idx = np.nonzero(term_ids[:, word_idx] >= 0)
    return _DocumentTerms(
        terms, *_count_pairs(doc_idx[pair_idx], term_ids[form_idx, word_idx[pair_idx]])
    )


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    run_starts = np.flatnonzero(mark_run_starts(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def _merge_near_duplicates(examples: DataFrame) -> DataFrame:
    """Merge near-duplicates that share a label into one example containing the union of their words.

    Counting them separately would make their benign words look toxic and insults elsewhere look insignificant.
    """
    examples = examples.withColumn("doc_id", xxhash64("text", "toxic"))
    components = store(find_near_duplicate_components(examples))
    duplicates = components.join(
        components.filter("NOT kept").select("component_id"),
        "component_id",
        "left_semi",
    )
    members = examples.join(
        broadcast(duplicates.select("doc_id", "component_id")), "doc_id", "left"
    )
    words = members.filter("component_id IS NOT NULL").withColumn(
        "word", explode(split("text", r"\s+"))
    )
    merged = words.groupBy("component_id", "toxic").agg(
        array_join(collect_set("word"), " ").alias("text")
    )
    return store(
        members.filter("component_id IS NULL")
        .select("text", "toxic")
        .union(merged.select("text", "toxic"))
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count each term's ``documents`` and matching ``words``, and their toxic subtotals ``toxic`` and ``toxic_words``."""
    count_cols = ["documents", "toxic", "words", "toxic_words"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES // 2):
            doc_terms = _extract_document_terms(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_terms.document]
            counts = [
                np.bincount(doc_terms.term, weight)
                for weight in (
                    None,
                    is_toxic,
                    doc_terms.words,
                    doc_terms.words * is_toxic,
                )
            ]
            yield pa.record_batch(
                [doc_terms.terms, *(values.astype(np.int64) for values in counts)],
                ["term", *count_cols],
            )

    partial_counts = examples.mapInArrow(
        count_partition,
        f"term string, {', '.join(f'{name} long' for name in count_cols)}",
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _candidates(counts: DataFrame) -> pa.Table:
    """Return the terms significantly overrepresented in toxic documents, by descending log-likelihood ratio.

    A rare word has little evidence of its own, so it also qualifies if it appears only in toxic documents and has a
    significant, mostly toxic stem.
    """
    total_words, toxic_words = counts.agg(F.sum("words"), F.sum("toxic_words")).first()
    base_rate = ((toxic_words or 0) + 1) / ((total_words or 0) + 2)
    toxic_rate = col("toxic_words") / col("words")
    log_likelihood_ratio = col("words") * (
        toxic_rate * log(toxic_rate / base_rate)
        + coalesce((1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0))
    )
    is_significant = (
        (toxic_rate > base_rate)
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
        & (col("toxic") > 1)
    )
    stems = counts.filter(is_significant & (toxic_rate > 0.5)).select(
        col("term").alias("stem")
    )
    stem = explode(array(*(substring("term", 1, n) for n in STEM_LENGTHS)))
    rare_words = counts.filter(
        ~is_significant & col("term").endswith(" ") & (toxic_rate == 1)
    ).withColumn("stem", stem)
    candidates = counts.filter(is_significant).unionByName(
        rare_words.join(stems, "stem", "left_semi").drop("stem").distinct()
    )
    return candidates.orderBy(
        log_likelihood_ratio.desc(), length("term").desc(), "term"
    ).toArrow()


def _find_trigger_occurrences(
    examples: DataFrame, triggers: pa.Array
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the example and trigger indices of each match as parallel arrays, and the number of examples."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            doc_terms = _extract_document_terms(batch["text"], triggers)
            offsets = lengths_to_offsets(
                np.bincount(doc_terms.document, minlength=len(batch))
            )
            yield pa.record_batch(
                {
                    "held": pa.ListArray.from_arrays(
                        offsets, doc_terms.term.astype(np.int32)
                    )
                }
            )

    matches = (
        examples.mapInArrow(match_partition, "held array<int>")
        .toArrow()["held"]
        .combine_chunks()
    )
    return (
        parent_indices(matches.value_lengths().to_numpy()),
        matches.flatten().to_numpy(),
        len(matches),
    )


def _non_redundant_trigger_mask(
    doc_idx: np.ndarray, trigger_idx: np.ndarray, precision: np.ndarray
) -> np.ndarray:
    """Mask out a candidate if a higher-ranked one of similar or better precision covers 90% of its toxic documents.

    This drops other forms of the same word, and the benign words of a toxic text with many near-duplicates.
    """
    keep_mask = np.ones(len(precision), bool)
    counts = np.bincount(trigger_idx, minlength=len(precision))
    triggers_by_doc = np.split(trigger_idx, np.cumsum(np.bincount(doc_idx)))
    docs_by_trigger = np.split(
        doc_idx[np.argsort(trigger_idx, kind="stable")], np.cumsum(counts)
    )
    for candidate in range(len(keep_mask)):
        if keep_mask[candidate]:
            others, cooccurrences = np.unique(
                np.concatenate(
                    [triggers_by_doc[i] for i in docs_by_trigger[candidate]]
                ),
                return_counts=True,
            )
            is_redundant = (cooccurrences >= 0.9 * counts[others]) & (
                precision[others] <= precision[candidate] + 0.01
            )
            keep_mask[others[is_redundant & (others > candidate)]] = False
    return keep_mask


def _fit_noisy_or(
    doc_idx: np.ndarray,
    trigger_idx: np.ndarray,
    n_toxic: int,
    strengths: np.ndarray,
    doc_freq: np.ndarray,
    n_examples: int,
) -> tuple[np.ndarray, float]:
    """Fit the trigger strengths and leak by expectation-maximization.

    Each iteration attributes toxic documents to their triggers and the leak, then normalizes by document frequency.
    """
    leak = 0.01
    for _ in range(50):
        strengths = np.minimum(strengths, 1 - 1e-9)
        prob_toxic = 1 - (1 - leak) * np.exp(
            np.bincount(doc_idx, np.log1p(-strengths[trigger_idx]), n_toxic)
        )
        strengths = (
            strengths
            * np.bincount(trigger_idx, 1 / prob_toxic[doc_idx], len(strengths))
            / doc_freq
        )
        leak = leak * np.sum(1 / prob_toxic) / (n_examples + 1)
    return strengths * doc_freq / (doc_freq + 1), float(leak)
