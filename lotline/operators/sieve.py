"""Use a Bloom filter to avoid shuffling rows that a join or deduplication cannot affect.

The filter is a table of 64-bit words, and each key sets three bits in one word. The number of words bounds the
broadcast size. Around ten million keys give a false positive rate of a few percent. The rate grows with more
keys, but there are never false negatives.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit

from lotline.operators.joins import join_lookup

_WORD_BITS = 20
_BIT_INDEX_BITS = 3 * 6


class BloomSplit(NamedTuple):
    """Definite non-matches (``clear``) and possible matches (``suspects``). Rows with the same key stay together."""

    clear: DataFrame
    suspects: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> BloomSplit:
    """Split ``rows`` by whether they may match ``keys_df``. The ``on`` columns must have the same types in both."""
    return _split_by_fingerprints(
        rows, on, keys_df.select(expr(_fingerprint(on)).alias("fingerprint"))
    )


def split_duplicate_candidates(rows: DataFrame, key: Sequence[str]) -> BloomSplit:
    """Split ``rows`` by whether their key may be duplicated. Null keys are treated as equal."""
    counts = rows.groupBy(expr(_fingerprint(key)).alias("fingerprint")).count()
    return _split_by_fingerprints(rows, key, counts.filter("count > 1"))


def bloom_anti_join(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti join ``rows`` against ``keys_df``, shuffling only possible matches. Null keys never match."""
    unmatched_df, candidates_df = split_by_bloom_filter(rows, keys_df, on)
    # Use a left join: Spark would push an anti join below the Bloom filter and shuffle every row.
    joined = join_lookup(
        candidates_df,
        keys_df.select(*on).distinct().withColumn("_found", lit(True)),
        on,
    )
    return unmatched_df.unionByName(joined.filter("_found IS NULL").drop("_found"))


def _fingerprint(key: Sequence[str]) -> str:
    columns = ", ".join(f"`{name}`" for name in key)
    return (
        f"shiftrightunsigned(xxhash64({columns}), {64 - _WORD_BITS - _BIT_INDEX_BITS})"
    )


def _word_index_and_mask(fingerprint: str) -> tuple[Column, Column]:
    bit_masks = (
        f"shiftleft(1L, int(shiftright({fingerprint}, {shift}) & 63))"
        for shift in range(0, _BIT_INDEX_BITS, 6)
    )
    return expr(f"shiftright({fingerprint}, {_BIT_INDEX_BITS})"), expr(
        " | ".join(bit_masks)
    )


def _split_by_fingerprints(
    rows: DataFrame, key: Sequence[str], fingerprints: DataFrame
) -> BloomSplit:
    word_index, mask = _word_index_and_mask("fingerprint")
    bloom_filter = broadcast(
        fingerprints.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_marks")
        )
    )
    word_index, mask = _word_index_and_mask(_fingerprint(key))
    may_match = (word_index == col("_word")) & (mask.bitwiseAND(col("_marks")) == mask)
    return BloomSplit(
        rows.join(bloom_filter, may_match, "left_anti"),
        rows.join(bloom_filter, may_match).drop("_word", "_marks"),
    )
