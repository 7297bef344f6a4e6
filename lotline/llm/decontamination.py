"""Detect documents that contain verbatim or lightly paraphrased benchmark items.

Documents and items are split into passages with 50% overlap and compared by cosine similarity in a latent semantic
space. The document window around each candidate is then verified against the whole item, using their longest common
subsequence (LCS) and whether the window contains the item's answer. Items too short for this are matched verbatim.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, lit, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from lotline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    rebatch_by_size,
    mix64,
)
from lotline.llm.documents import join_findings, document_key_columns, sanitize_text
from lotline.llm.latent_space import (
    PADDING_ID,
    PASSAGE_WORDS,
    LatentSpace,
    split_passages,
    sum_rows,
)
from lotline.llm.storage import read_table, broadcast_model, store
from lotline.llm.words import hash_normalized_words
from lotline.operators.frames import union_by_name

# The benchmark is broadcast in blocks of about this many characters. The corpus is scanned once per block.
BLOCK_CHARS = 4 << 20
_STRIDE = PASSAGE_WORDS // 2
_QUERY_BATCH_SIZE = 512
# Minimum fraction of an item passage's IDF weight that a candidate must share to be aligned with the item.
_SHARED_WEIGHT = 0.25
# Verbatim search looks up items by a prefix of this many words, then compares the rest.
_PREFIX_WORDS = 8
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\p{Yi}]"
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int32(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document window leaks a benchmark item.

    A window is a leak if its overlap with the item reaches ``overlap``, or ``overlap_with_answer`` if it contains
    the answer. Overlap is the smaller of the fraction of the item's words in the LCS and the fraction of its IDF
    weight in the window, so common words alone cannot match. If an item has no answer, its last ``answer_words``
    words are used instead.

    An item shorter than ``min_item_words`` must match verbatim, with its answer nearby if it has one. Verbatim
    search counts each character of an unspaced script as a word, so a long item in such a script needs no answer.

    A partial match of a long item is also a leak, regardless of total overlap: ``run_words`` of its words must
    appear in order, densely enough to make up the fraction ``overlap`` of that part.
    """

    cosine: float = 0.4
    overlap: float = 0.65
    overlap_with_answer: float = 0.5
    answer_words: int = 4
    min_item_words: int = 8
    run_words: int = 50


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-vector method of Crochemore et al. (2001)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for word in right:
        if matched := row & match_masks.get(word, 0):
            row = ((row + matched) | (row - matched)) & full_mask
    return len(left) - row.bit_count()


class _Passages(NamedTuple):
    """The hashed ``words`` of each text, plus each passage's text index, word offset, terms and latent unit vector."""

    words: list[np.ndarray]
    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, term_vectors: np.ndarray) -> "_Passages":
        """Build passages from pairs of adjacent segments, or a text's only segment. Each segment is projected once."""
        hashes, offsets = hash_normalized_words(texts)
        segments, counts = split_passages(hashes, offsets, _STRIDE)
        text_idx = parent_indices(counts)
        positions = np.arange(len(text_idx)) - lengths_to_offsets(counts)[text_idx]
        first = np.flatnonzero((positions == 0) | (positions < counts[text_idx] - 1))
        second = np.where(counts[text_idx[first]] > 1, first + 1, len(segments))
        segments = np.pad(segments, ((0, 1), (0, 0)), constant_values=PADDING_ID)
        projected = sum_rows(term_vectors, segments)
        vectors = projected[first] + projected[second]
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-30)[
            :, None
        ]
        terms = np.hstack([segments[first], segments[second]])
        return cls(
            np.split(hashes, offsets[1:-1]),
            text_idx[first],
            positions[first] * _STRIDE,
            terms,
            vectors,
        )


def _hash_verbatim_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and offsets, also splitting at non-ASCII punctuation and around unspaced-script characters."""
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]+", " ")
    return hash_normalized_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    )


def _iter_prefix_hashes(words: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of all word n-grams, for each n from 1 up to ``_PREFIX_WORDS``."""
    ngram_hashes = words
    for width in range(1, min(len(words), _PREFIX_WORDS) + 1):
        yield ngram_hashes
        ngram_hashes = mix64(ngram_hashes[:-1]) + words[width:]


class _VerbatimIndex:
    """Exact-match index of benchmark items, keyed by prefix hash."""

    def __init__(self, items: list[Row], rule: LeakRule):
        def hash_column_words(column: str) -> list[np.ndarray]:
            hashes, offsets = _hash_verbatim_words(
                pa.array([item[column] for item in items], pa.string())
            )
            return np.split(hashes, offsets[1:-1])

        self.rule, self.by_opening = rule, {}
        for item, words, answer in zip(
            items, hash_column_words("text"), hash_column_words("answer")
        ):
            if len(words):
                *_, prefix_hash = _iter_prefix_hashes(words[:_PREFIX_WORDS])
                self.by_opening.setdefault(prefix_hash.item(), []).append(
                    (item.item_id, words, answer)
                )

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        if not self.by_opening:
            return
        hashes, offsets = _hash_verbatim_words(texts)
        prefix_hashes = pa.array(list(self.by_opening), pa.uint64())
        for ngram_hashes in _iter_prefix_hashes(hashes):
            starts = np.flatnonzero(
                pc.is_in(pa.array(ngram_hashes), prefix_hashes).to_numpy(
                    zero_copy_only=False
                )
            )
            for start, row in zip(
                starts.tolist(),
                (np.searchsorted(offsets, starts, "right") - 1).tolist(),
            ):
                preceding = hashes[offsets[row] : start]
                remaining = hashes[start : offsets[row + 1]]
                for item_id, words, answer in self.by_opening[
                    ngram_hashes[start].item()
                ]:
                    if np.array_equal(remaining[: len(words)], words):
                        context_size = PASSAGE_WORDS + len(answer)
                        contexts = (
                            preceding[-context_size:],
                            remaining[len(words) : len(words) + context_size],
                        )
                        has_answer = any(
                            answer.tobytes() in context.tobytes()
                            for context in contexts
                        )
                        if has_answer or len(words) >= self.rule.min_item_words:
                            yield row, {
                                "item_id": item_id,
                                "overlap": 1.0,
                                "has_answer": has_answer,
                            }


class _ItemIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: list[Row], space: LatentSpace, rule: LeakRule):
        self.space = space
        self.rule = rule
        self.ids = [item.item_id for item in items]
        self.term_vectors = space.vectors
        self.passages = _Passages.of(
            pa.array([item.text for item in items], pa.string()), self.term_vectors
        )
        answer_hashes, offsets = hash_normalized_words(
            pa.array([item.answer for item in items], pa.string())
        )
        answers = zip(np.split(answer_hashes, offsets[1:-1]), self.passages.words)
        self.answers = [
            answer if len(answer) else words[-rule.answer_words :]
            for answer, words in answers
        ]
        # A short item covers only part of a passage, which lowers the cosine similarity even of an exact copy.
        lengths = np.array([len(words) for words in self.passages.words])[
            self.passages.text
        ]
        thresholds = rule.cosine * np.sqrt(np.minimum(lengths / (1.5 * _STRIDE), 1))
        self.bars = np.where(lengths >= rule.min_item_words, thresholds, np.inf).astype(
            np.float32
        )
        short_items = [
            item
            for item, words in zip(items, self.passages.words)
            if len(words) < rule.min_item_words
        ]
        self.verbatim = _VerbatimIndex(short_items, rule)

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """Yield a (row index, leak) pair for each leak found in ``texts``."""
        yield from self.verbatim.leaks(texts)
        passages = _Passages.of(texts, self.term_vectors)
        seen = set()
        for passage_idx, query_idx in self._candidates(passages):
            row = passages.text[passage_idx]
            item_idx = self.passages.text[query_idx]
            start = passages.start[passage_idx] - self.passages.start[query_idx]
            length = len(self.passages.words[item_idx])
            dedup_key = (row, item_idx, start // (1 + length // 4))
            has_run = (dedup_key, True) in seen or self._shares_run(
                query_idx, passages.words[row], start
            )
            if (dedup_key, has_run) not in seen:
                seen.add((dedup_key, has_run))
                margin = PASSAGE_WORDS + length // 2
                window = passages.words[row][
                    max(start - margin, 0) : start + length + margin
                ]
                if leak := self._judge(item_idx, window, has_run):
                    yield row, leak

    def _candidates(self, passages: _Passages) -> Iterator[tuple[int, int]]:
        """Yield passage index pairs that are similar in the latent space and share enough IDF weight to align."""
        for batch_start in range(0, len(self.bars), _QUERY_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            is_similar = (
                self.passages.vectors[batch_slice] @ passages.vectors.T
                >= self.bars[batch_slice, None]
            )
            hits = np.flatnonzero(is_similar)
            for chunk in (
                np.split(hits, range(4096, len(hits), 4096)) if len(hits) else ()
            ):
                query_idx = batch_start + chunk // is_similar.shape[1]
                passage_idx = chunk % is_similar.shape[1]
                query_terms = self.passages.terms[query_idx]
                passage_terms = passages.terms[passage_idx]
                weights = self.space.idf[query_terms]
                is_shared = (query_terms == passage_terms.T[:, :, None]).any(axis=0)
                is_candidate = (weights * is_shared).sum(
                    axis=1
                ) >= _SHARED_WEIGHT * weights.sum(axis=1)
                yield from zip(
                    passage_idx[is_candidate].tolist(), query_idx[is_candidate].tolist()
                )

    def _shares_run(self, query_idx: int, doc_words: np.ndarray, start: int) -> bool:
        """Check for a long partial match around the query passage, with the item aligned at ``start`` in the document."""
        words = self.passages.words[self.passages.text[query_idx]]
        query_start = self.passages.start[query_idx]
        width = int(self.rule.run_words / self.rule.overlap) + 1
        step = min(_STRIDE, width - self.rule.run_words)
        for offset in range(
            max(query_start - width, 0),
            min(query_start + PASSAGE_WORDS, len(words) - self.rule.run_words + 1),
            step,
        ):
            low = start + offset - PASSAGE_WORDS
            high = start + offset + width + PASSAGE_WORDS
            window = doc_words[max(low, 0) : max(high, 0)]
            if (
                lcs_length(words[offset : offset + width].tolist(), window.tolist())
                >= self.rule.run_words
            ):
                return True
        return False

    def _judge(self, item_idx: int, window: np.ndarray, has_run: bool) -> dict | None:
        words = self.passages.words[item_idx]
        window_words = set(window.tolist())
        weights = self.space.idf[words % PADDING_ID].astype(np.float64)
        idf_coverage = (
            weights[[word in window_words for word in words.tolist()]].sum()
            / weights.sum()
        )
        has_answer = self.answers[item_idx].tobytes() in window.tobytes()
        threshold = (
            0
            if has_run
            else self.rule.overlap_with_answer if has_answer else self.rule.overlap
        )
        if idf_coverage < threshold:
            return None
        overlap = min(
            idf_coverage, lcs_length(words.tolist(), window.tolist()) / len(words)
        )
        return (
            {
                "item_id": self.ids[item_idx],
                "overlap": overlap,
                "has_answer": has_answer,
            }
            if overlap >= threshold
            else None
        )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id``, ``overlap`` and ``has_answer`` per document and leaked item.

    ``benchmark_df`` has ``item_id``, ``text`` and an optional ``answer``. Matching ignores case and punctuation.
    """
    answer = sanitize_text("answer") if "answer" in benchmark_df.columns else lit("")
    items_df = benchmark_df.select(
        col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    space = LatentSpace.fit(docs_df, items_df)
    texts_df = docs_df.select(*document_key_columns(), sanitize_text().alias("text"))
    leaks_df = union_by_name(
        _search_item_block(texts_df, block, space, rule)
        for block in _iter_item_blocks(items_df, block_chars)
    )
    aggregations = [F.max(name).alias(name) for name in ("overlap", "has_answer")]
    return leaks_df.groupBy("doc_id", "text_hash", "item_id").agg(*aggregations)


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted leaked ``item_ids`` and their maximum ``overlap`` to ``docs_df``.

    A clean document has no item ids and an overlap of 0. Null and empty texts are clean, as are all documents if
    the benchmark is empty. Null or empty items never match. Texts and items may be of any length. Rows with null or
    duplicate ids are evaluated by their text as usual. Existing columns with the three output names are overwritten;
    all others are preserved.
    """
    grouped_leaks = find_leaks(docs_df, benchmark_df, rule).groupBy(
        "doc_id", "text_hash"
    )
    findings_df = grouped_leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    docs_df, finding_col = join_findings(docs_df, findings_df)
    output_columns = {
        "contaminated": col(finding_col).isNotNull(),
        "item_ids": coalesce(col(finding_col)["item_ids"], array()),
        "overlap": coalesce(col(finding_col)["overlap"], lit(0.0)),
    }
    return docs_df.withColumns(output_columns).drop(finding_col)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contamination flag and leaked benchmark items for every document."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs_df, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def _iter_item_blocks(items_df: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Yield at least one block of items. Each item's size includes an overhead of about one passage of characters."""
    block, size = [], 0
    for item in items_df.toLocalIterator():
        if size >= block_chars:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + len(item.answer) + 4 * PASSAGE_WORDS
    yield block


def _search_item_block(
    texts_df: DataFrame, items: list[Row], space: LatentSpace, rule: LeakRule
) -> DataFrame:
    items_broadcast = broadcast_model(texts_df.sparkSession, items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _ItemIndex(items_broadcast.value, space, rule)
        for batch in rebatch_by_size(batches, "text"):
            keys = batch.drop_columns("text").to_pylist()
            leaks = [keys[row] | leak for row, leak in index.leaks(batch["text"])]
            yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)

    leaks_df = store(
        texts_df.mapInArrow(search_partition, from_arrow_schema(_LEAK_SCHEMA))
    )
    items_broadcast.destroy()
    return leaks_df
