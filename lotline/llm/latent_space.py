"""Latent semantic analysis by randomised SVD of a passage-by-term TF-IDF matrix, without materialising the matrix.

The right singular vectors of a matrix A are the eigenvectors of A'A, and A'A times a thin test matrix is a sum
over passages. Each task computes a partial sum and Spark aggregates the results. The remaining small factorisation
is the single-pass Nystroem approximation of Tropp, Yurtsever, Udell and Cevher (2017).

A matrix with one row per term takes 18 MB regardless of corpus size. Tasks exchange these matrices through shared
storage, since collecting and broadcasting one takes several times its size in memory.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotline.llm.arrays import (
    lengths_to_offsets,
    rebatch_by_size,
    expand_ranges,
    mark_run_starts,
)
from lotline.llm.documents import sanitize_text
from lotline.llm.storage import SharedTable
from lotline.llm.words import hash_normalized_words

PASSAGE_WORDS = 32
# Words are hashed to this many term IDs. The last ID is reserved for padding and has zero weight.
VOCAB_SIZE = 1 << 15
PADDING_ID = VOCAB_SIZE - 1
RANK = 128
_OVERSAMPLING = 8
_NUM_ROW_BLOCKS = 256
_ROW_BLOCK_SCHEMA = "slab int, sums binary"
# Each task emits an 18 MB partial product, so coalesce this many input splits into one task.
_SPLITS_PER_TASK = 8


def split_passages(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded passages of ``width`` term IDs. Return the passages and their count per text."""
    lengths = np.diff(offsets)
    counts = -(-lengths // width)
    terms = np.full(counts.sum() * width, PADDING_ID, np.uint16)
    terms[expand_ranges(lengths_to_offsets(counts)[:-1] * width, lengths)] = (
        hashes % PADDING_ID
    )
    return terms.reshape(-1, width), counts


def _squared_norms(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return each passage's squared TF-IDF norm. A term's n-th occurrence adds 2n - 1 to its squared count."""
    terms = np.sort(passages, axis=1)
    positions = np.arange(terms.shape[1], dtype=np.int16)
    run_starts = np.maximum.accumulate(
        positions * (terms != np.roll(terms, 1, axis=1)), axis=1
    )
    return (np.square(idf)[terms] * (2 * (positions - run_starts) + 1)).sum(axis=1)


def sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the ``matrix`` rows selected by each row of ``indices``, in chunks that fit the CPU cache."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    chunk_size = 1 + 512 // indices.shape[1]
    ones = np.ones(indices.shape[1], matrix.dtype)
    for start in range(0, len(indices), chunk_size):
        gathered = matrix.take(indices[start : start + chunk_size].T, axis=0)
        np.dot(
            ones,
            gathered.reshape(len(ones), -1),
            out=sums[start : start + chunk_size].reshape(-1),
        )
    return sums


@dataclass(frozen=True)
class TermMatrix:
    """A matrix with one row per term, stored as row blocks (``slabs``). Missing blocks are read as zeros."""

    slabs: SharedTable
    width: int

    @classmethod
    def compute(
        cls, spark: SparkSession, matrix_fn: Callable[[], np.ndarray], width: int
    ) -> "TermMatrix":
        """Evaluate ``matrix_fn`` in a single Spark task and store the result."""

        def compute_blocks(
            _batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _row_blocks_to_batch(
                dict(enumerate(np.split(matrix_fn(), _NUM_ROW_BLOCKS)))
            )

        return cls(
            SharedTable(
                spark.range(1, numPartitions=1).mapInArrow(
                    compute_blocks, _ROW_BLOCK_SCHEMA
                )
            ),
            width,
        )

    def load(self) -> np.ndarray:
        table = self.slabs.load()
        blocks = np.zeros(
            (_NUM_ROW_BLOCKS, VOCAB_SIZE // _NUM_ROW_BLOCKS * self.width), np.float32
        )
        for block_id, values in zip(table["slab"].to_pylist(), table["sums"]):
            blocks[block_id] = np.frombuffer(values.as_buffer(), np.float32)
        return blocks.reshape(VOCAB_SIZE, self.width)


@dataclass(frozen=True)
class LatentSpace:
    """Per-term IDF weights and embedding vectors. A passage's vector is the sum of its term vectors."""

    idf: np.ndarray
    stored_vectors: TermMatrix

    @property
    def vectors(self) -> np.ndarray:
        """The term vectors, reloaded from storage on every access."""
        return self.stored_vectors.load()

    @classmethod
    def fit(
        cls, corpus: DataFrame, queries: DataFrame, rank: int = RANK, seed: int = 0
    ) -> "LatentSpace":
        """Fit the model on all passages in the ``text`` column of both inputs, giving each input equal total weight.

        Without this weighting, a few hundred components would capture the corpus but miss the queries. The random
        test matrix is biased towards ``queries`` by one power iteration over that small table. The top components
        are damped by at most half, so that language and common words do not dominate cosine similarity.
        """
        corpus, queries = (
            df.select(sanitize_text().alias("text")) for df in (corpus, queries)
        )
        idf = _compute_idf(corpus.union(queries))
        spark = corpus.sparkSession
        width = rank + _OVERSAMPLING
        init_matrix = partial(_random_matrix, idf, width, seed)
        power_step = _gram_product(queries, idf, init_matrix, width)
        test_matrix = TermMatrix.compute(
            spark, lambda: _build_test_matrix(init_matrix(), power_step, idf), width
        )
        products = [
            _gram_product(df, idf, test_matrix.load, width) for df in (corpus, queries)
        ]
        return cls(
            idf,
            TermMatrix.compute(
                spark,
                lambda: _compute_term_vectors(products, idf, test_matrix.load(), rank),
                rank,
            ),
        )


def _random_matrix(idf: np.ndarray, width: int, seed: int) -> np.ndarray:
    matrix = np.random.default_rng(seed).standard_normal(
        (VOCAB_SIZE, width), np.float32
    )
    matrix *= idf[:, None]
    return matrix


def _build_test_matrix(
    test_matrix: np.ndarray, power_step: TermMatrix, idf: np.ndarray
) -> np.ndarray:
    """Build an orthonormal basis, then scale its rows by IDF. Overwrites ``test_matrix`` to save memory."""
    subspace = np.zeros_like(test_matrix)
    _accumulate_mean(subspace, power_step)
    subspace *= idf[:, None]
    test_matrix *= 1e-2 * np.linalg.norm(subspace) / np.linalg.norm(test_matrix) or 1
    subspace += test_matrix
    np.matmul(subspace, _inverse_sqrt(subspace.T @ subspace), out=test_matrix)
    test_matrix *= idf[:, None]
    return test_matrix


def _compute_term_vectors(
    products: list[TermMatrix], idf: np.ndarray, test_matrix: np.ndarray, rank: int
) -> np.ndarray:
    factor, min_passages = _nystroem_factor(products, idf, test_matrix)
    projection = _inverse_sqrt(factor.T @ factor)[:, -rank:]
    singular_values = np.linalg.norm(factor.T @ factor @ projection, axis=0)
    # Damping a component that comes from one passage or its duplicates would make it dissimilar to all other passages.
    damping_threshold = max(
        singular_values.max() / 2, (1.5 / max(min_passages, 1)) ** 0.5
    )
    factor *= idf[:, None]
    return factor @ (
        projection
        * (damping_threshold / np.maximum(singular_values, damping_threshold))
    )


def _nystroem_factor(
    products: list[TermMatrix], idf: np.ndarray, test_matrix: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return F such that FF' approximates the sum of each input's mean A'A, and the smallest input's passage count."""
    product = np.zeros_like(test_matrix)
    min_passages = min(_accumulate_mean(product, sums) for sums in products)
    inv_sqrt = _inverse_sqrt(test_matrix.T @ product)
    product *= idf[:, None]
    return np.matmul(product, inv_sqrt, out=test_matrix), min_passages


def _accumulate_mean(total: np.ndarray, product: TermMatrix) -> float:
    """Divide a ``_gram_product`` result by its passage count, add it to ``total`` in place, and return the count."""
    sums = product.load()
    num_passages = float(sums[PADDING_ID, 0])
    sums /= max(num_passages, 1)
    total += sums
    return num_passages


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    """Return eigenvectors scaled by 1 / sqrt(eigenvalue), smallest eigenvalue first. Negligible ones are zeroed."""
    eigvals, eigvecs = np.linalg.eigh((gram + gram.T).astype(np.float64) / 2)
    return (
        eigvecs / np.sqrt(np.where(eigvals > 1e-6 * eigvals[-1], eigvals, np.inf))
    ).astype(np.float32)


def _iter_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in rebatch_by_size(batches, "text", 2 << 20):
        yield split_passages(*hash_normalized_words(batch["text"]), PASSAGE_WORDS)[0]


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(VOCAB_SIZE, np.int64)
        num_passages = 0
        for passages in _iter_passages(batches):
            terms = np.sort(passages, axis=1).ravel()
            is_first = mark_run_starts(terms)
            is_first[::PASSAGE_WORDS] = True
            doc_freq = doc_freq + np.bincount(terms[is_first], minlength=VOCAB_SIZE)
            num_passages = num_passages + len(passages)
        doc_freq[PADDING_ID] = num_passages
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freq), "passages": doc_freq[doc_freq > 0]}
        )

    totals = (
        texts.mapInArrow(count_doc_freq, "term long, passages long")
        .groupBy("term")
        .sum("passages")
        .toArrow()
    )
    doc_freq = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), VOCAB_SIZE)
    idf = np.log((doc_freq[PADDING_ID] + 2) / (doc_freq + 1)).astype(np.float32)
    idf[PADDING_ID] = 0
    return idf


def _accumulate_by_term(
    sums: np.ndarray, passages: np.ndarray, passage_vectors: np.ndarray
) -> None:
    """Add each passage's vector to the ``sums`` rows of its terms. Terms with equal counts are batched together."""
    counts = np.bincount(passages.ravel(), minlength=VOCAB_SIZE)[:PADDING_ID]
    postings = np.argsort(passages.ravel(), kind="stable") // passages.shape[1]
    offsets = lengths_to_offsets(counts)
    for count in np.flatnonzero(np.bincount(counts)[1:]) + 1:
        terms = np.flatnonzero(counts == count)
        sums[terms] += sum_rows(
            passage_vectors, postings[offsets[terms, None] + np.arange(count)]
        )


def _gram_product(
    texts: DataFrame, idf: np.ndarray, matrix_fn: Callable[[], np.ndarray], width: int
) -> TermMatrix:
    """Sum cc' times ``matrix_fn()`` over all passages, and store the passage count in the padding row.

    Here c is a passage's term count vector divided by its TF-IDF norm. The caller applies the IDF to both sides.
    """

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test_matrix = matrix_fn()
        sums, num_passages = np.zeros_like(test_matrix), 0
        for passages in _iter_passages(batches):
            _accumulate_by_term(
                sums,
                passages,
                sum_rows(test_matrix, passages)
                / _squared_norms(passages, idf)[:, None],
            )
            num_passages += len(passages)
        sums[PADDING_ID] = num_passages
        yield _row_blocks_to_batch(dict(enumerate(np.split(sums, _NUM_ROW_BLOCKS))))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = {}
        for batch in batches:
            for block_id, sums in zip(batch["slab"].to_pylist(), batch["sums"]):
                blocks[block_id] = blocks.get(block_id, 0) + np.frombuffer(
                    sums.as_buffer(), np.float32
                ).astype(np.float64)
        yield _row_blocks_to_batch(blocks)

    num_tasks = max(
        texts.rdd.getNumPartitions() // _SPLITS_PER_TASK,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    partials = texts.coalesce(num_tasks).mapInArrow(compute_partials, _ROW_BLOCK_SCHEMA)
    return TermMatrix(
        SharedTable(
            partials.repartition("slab").mapInArrow(merge_partials, _ROW_BLOCK_SCHEMA)
        ),
        width,
    )


def _row_blocks_to_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array(
        [values.astype(np.float32).tobytes() for values in blocks.values()], pa.binary()
    )
    return pa.record_batch({"slab": pa.array(list(blocks), pa.int32()), "sums": sums})
