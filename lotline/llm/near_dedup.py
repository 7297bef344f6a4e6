"""Find near-duplicate documents with HyperMinHash (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Each shingle is hashed to a bucket, and each bucket stores its minimum hash in a 16-bit register: the leading zero
count and the ten bits after the first set bit. LSH banding of these registers generates the candidates. A candidate
pair must pass the collision-corrected Jaccard estimate, and is then verified on its full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode_outer,
    monotonically_increasing_id,
    struct,
    when,
)

from lotline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    rebatch_by_size,
    expand_ranges,
    mark_run_starts,
    mix64,
    rebatch_by_group,
)
from lotline.llm.documents import DOCUMENT_KEYS, document_key_columns, sanitize_text
from lotline.llm.linking import TILE_SIDE, find, link_buckets, find_shared_buckets
from lotline.llm.storage import read_table, store
from lotline.llm.words import WHITESPACE, split_words
from lotline.operators.joins import join_lookup

MANTISSA_BITS = 10
EMPTY_REGISTER = 0
# Number of hash bits compared to find the minimum. A double represents them exactly.
_VALUE_BITS = 52
# A pair is verified unless its estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6


class Sketches(NamedTuple):
    """The sorted distinct shingle hashes, shingle count and row of registers for each text."""

    sets: list[np.ndarray]
    sizes: np.ndarray
    registers: np.ndarray


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's distinct ``width``-word shingles. A shorter text is one shingle."""
    words = split_words(pc.ascii_lower(texts), WHITESPACE)
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[expand_ranges(starts[:-1], lengths)] = words.hashes()
    hashes = mix64(padded)
    for shift in range(1, width):
        hashes = mix64(hashes[:-1] + padded[shift:])
    counts = np.maximum(lengths - width + 1, lengths > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [values[mark_run_starts(values)] for values in sorted_hashes]


def compress(values: np.ndarray) -> np.ndarray:
    """Encode 52-bit values as registers: the leading zero count plus one, followed by the mantissa."""
    fraction, bit_length = np.frexp(np.maximum(values, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return (_VALUE_BITS + 1 - bit_length).astype(np.uint16) << MANTISSA_BITS | mantissa


def expected_collisions(
    left_size: np.ndarray, right_size: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponential with rate ``size / num_buckets`` for a set of that size. The
    product of the two densities is integrated over each power-of-two interval and weighted by its mantissa step.
    """
    lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    rate = (left_size + right_size)[:, None] / num_buckets
    overlap = (
        (np.exp(-rate * lower_bounds) - np.exp(-rate * 2 * lower_bounds))
        @ lower_bounds
        / (1 << MANTISSA_BITS)
    )
    return left_size * right_size / np.maximum(left_size + right_size, 1) * overlap


def estimate_jaccard(
    sketches: Sketches, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Estimate each pair's Jaccard similarity as the collision-corrected fraction of non-empty registers that match."""
    left = sketches.registers[left_idx]
    right = sketches.registers[right_idx]
    matches = np.count_nonzero((left == right) & (left != EMPTY_REGISTER), axis=1)
    collisions = expected_collisions(
        sketches.sizes[left_idx], sketches.sizes[right_idx], left.shape[1]
    )
    return (matches - collisions) / np.maximum(
        np.count_nonzero(left | right, axis=1), 1
    )


@dataclass(frozen=True)
class DocumentSimilarity:
    """Similarity threshold and LSH settings for finding near-duplicate documents.

    A pair of similarity ``s`` is missed with a probability of about ``(1 - s ** rows) ** bands``: by default 3 in
    a million at 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5

    def sketch(self, texts: pa.Array) -> Sketches:
        shingle_sets = hash_shingles(texts, self.shingle_words)
        sizes = np.array([len(values) for values in shingle_sets], np.int64)
        hashes = np.concatenate(shingle_sets)
        num_buckets = self.bands * self.rows
        bucket = ((hashes >> _VALUE_BITS) * num_buckets >> (64 - _VALUE_BITS)).astype(
            np.int64
        )
        minima = np.full(len(shingle_sets) * num_buckets, 1 << _VALUE_BITS, np.uint64)
        np.minimum.at(
            minima,
            parent_indices(sizes) * num_buckets + bucket,
            hashes & ((1 << _VALUE_BITS) - 1),
        )
        return Sketches(
            shingle_sets,
            sizes,
            compress(minima).reshape(len(shingle_sets), num_buckets),
        )

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per band for each row of ``registers``.

        Rows are densified first: each empty register copies the first non-empty one in its own probe order.
        """
        num_buckets = registers.shape[1]
        probe_orders = (
            mix64(np.arange(num_buckets**2, dtype=np.uint64))
            .reshape(num_buckets, num_buckets)
            .argsort(axis=0)
        )
        dense = registers.astype(np.uint64)
        row, bucket = np.nonzero(
            (registers == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
        )
        for source_buckets in probe_orders:
            dense[row, bucket] = fill_values = registers[row, source_buckets[bucket]]
            row = row[fill_values == EMPTY_REGISTER]
            bucket = bucket[fill_values == EMPTY_REGISTER]
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for band_values in np.split(dense, self.rows, axis=1):
            keys = mix64(keys + band_values)
        return keys.view(np.int64)

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each ``text`` with its shingle count, a 128-bit digest of its shingle set, and its registers."""
        for batch in rebatch_by_size(batches, "text"):
            sketches = self.sketch(batch["text"])
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sketches.sets)), np.int64
            )
            registers = [row.tobytes() for row in sketches.registers]
            columns = {
                "n_shingles": sketches.sizes,
                "high": digests[::2],
                "low": digests[1::2],
                "registers": registers,
            }
            yield pa.record_batch({key: batch[key] for key in DOCUMENT_KEYS} | columns)

    def bands_of(self, nodes: DataFrame) -> DataFrame:
        @arrow_udf("array<long>")
        def compute_buckets(registers: pa.Array) -> pa.Array:
            keys = self.band_keys(
                np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(
                    len(registers), -1
                )
            )
            return pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * self.bands, keys.ravel()
            )

        return nodes.select(
            "node",
            "copies",
            explode_outer(compute_buckets("registers")).alias("bucket"),
        )

    def verify_pairs(self, pairs: DataFrame) -> DataFrame:
        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(
                rebatch_by_size(batches, "text"), "other_text"
            ):
                texts = pa.concat_arrays(
                    [batch["text"], batch["other_text"]]
                ).dictionary_encode()
                is_similar = self._alike(
                    self.sketch(texts.dictionary),
                    *np.split(texts.indices.to_numpy(), 2)
                )
                yield batch.select(["node", "other"]).filter(is_similar)

        return pairs.mapInArrow(verify, "node long, other long")

    def verify_tiles(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_group(
                rebatch_by_size(batches, "text"), "tile", TILE_SIDE
            ):
                encoded = batch["text"].dictionary_encode()
                sketches = self.sketch(encoded.dictionary)
                text_ids = encoded.indices.to_numpy()
                probe_idx, build_idx = _get_candidate_pairs(batch)
                unique_idx = np.unique(
                    text_ids[probe_idx].astype(np.int64) * len(text_ids)
                    + text_ids[build_idx],
                    return_index=True,
                )[1]
                match_idx = unique_idx[
                    self._alike(
                        sketches,
                        text_ids[probe_idx[unique_idx]],
                        text_ids[build_idx[unique_idx]],
                    )
                ]
                nodes = batch["node"].to_numpy()
                yield pa.record_batch(
                    {
                        "node": nodes[probe_idx[match_idx]],
                        "other": nodes[build_idx[match_idx]],
                    }
                )

        tiles = join_lookup(tiles, texts, "node", "inner").repartition("tile")
        return tiles.sortWithinPartitions("tile", "side").mapInArrow(
            verify, "node long, other long"
        )

    def _alike(
        self, sketches: Sketches, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        num_filled = np.maximum(np.count_nonzero(sketches.registers, axis=1), 1)[
            left_idx
        ]
        margin = (
            _STANDARD_ERRORS
            * np.sqrt(self.threshold * (1 - self.threshold) / num_filled)
            + 1 / num_filled
        )
        is_similar = (
            estimate_jaccard(sketches, left_idx, right_idx) >= self.threshold - margin
        )
        for pair in np.flatnonzero(is_similar):
            left = sketches.sets[left_idx[pair]]
            right = sketches.sets[right_idx[pair]]
            intersection_size = int(
                np.count_nonzero(
                    left.take(left.searchsorted(right), mode="clip") == right
                )
            )
            is_similar[pair] = (
                intersection_size / (len(left) + len(right) - intersection_size)
                >= self.threshold
            )
        return is_similar


def _get_candidate_pairs(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices pairing each probe row with the build rows in its tile that have a lower ``side``.

    ``tiles`` must be sorted by ``tile`` and ``side``.
    """
    is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
    side_rank = np.cumsum(mark_run_starts(tiles["side"].field("root").to_numpy()))
    tile_offsets = [
        *np.flatnonzero(mark_run_starts(tiles["tile"].to_numpy())),
        len(tiles),
    ]
    pairs = []
    for start, stop in pairwise(tile_offsets):
        probe_rows, build_rows = (
            start + np.flatnonzero(is_probe[start:stop] == role)
            for role in (True, False)
        )
        probe_idx, build_idx = np.nonzero(
            side_rank[probe_rows, None] > side_rank[build_rows]
        )
        pairs.append([probe_rows[probe_idx], build_rows[build_idx]])
    return tuple(np.concatenate(pairs, axis=1))


def find_near_duplicate_components(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their word shingle sets.

    Text is split into words on ASCII whitespace, with A-Z lowercased. For each row of ``docs`` the result has
    ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the lowest ID in the component) and ``kept`` (whether
    that is the row's own ID). Other columns are ignored.

    Texts that are null or have no words are never linked. Rows with a null ID are excluded from matching and are kept
    with a null component. Duplicate rows get the same result, and different texts with the same ID are evaluated
    separately. Identical shingle sets are deduplicated before banding, so exact duplicates need no comparisons. There
    is no limit on text length.
    """
    schema = "doc_id long, text_hash int, n_shingles long, high long, low long, registers binary"
    signatures = store(
        docs.select(*document_key_columns(), sanitize_text().alias("text")).mapInArrow(
            similarity.describe, schema
        )
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    first_doc = F.min(struct(*DOCUMENT_KEYS, "registers")).alias("first")
    nodes = (
        signatures.filter(is_eligible)
        .groupBy("high", "low")
        .agg(first_doc, F.count("*").alias("copies"))
    )
    nodes = store(
        nodes.select(
            "high",
            "low",
            "first.*",
            "copies",
            monotonically_increasing_id().alias("node"),
        )
    )

    members = find_shared_buckets(similarity.bands_of(nodes))
    candidates = (
        nodes.join(members.select("node").distinct(), "node")
        .select("node", *DOCUMENT_KEYS)
        .hint("shuffle_hash")
    )
    texts = (
        docs.select(*document_key_columns(), sanitize_text().alias("text"))
        .join(candidates, list(DOCUMENT_KEYS))
        .select("node", "text")
    )
    forest = link_buckets(
        members,
        store(texts.distinct()),
        similarity.verify_pairs,
        similarity.verify_tiles,
    )

    node_roots = store(
        find(nodes.select("high", "low", "doc_id", "node"), forest, "node", "root")
    )
    min_doc_ids = node_roots.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    labels = join_lookup(node_roots, min_doc_ids, "root").select(
        "high", "low", "lowest"
    )
    component_id = when(is_eligible, col("lowest")).otherwise(col("doc_id"))
    return join_lookup(signatures, labels, ["high", "low"]).select(
        *DOCUMENT_KEYS,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept")
    )


def documents_alike_in_word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component, using two-word shingles and a Jaccard threshold of 0.8."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicate_components(
        docs, DocumentSimilarity(shingle_words=2)
    ).drop("text_hash")
