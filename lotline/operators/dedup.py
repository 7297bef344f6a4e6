"""Deduplicate rows by key, using an explicit sort order for deterministic results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from lotline.operators.sieve import split_duplicate_candidates

Dedup = Callable[[DataFrame, Sequence[str], Sequence[Column | str]], DataFrame]


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``. Null keys are treated as equal.

    Spark plans ``row_number() = 1`` as a group limit on both sides of the shuffle. Each input task
    emits at most one row per key, so even a key with billions of duplicates causes no skew.
    Unlike an aggregate over a struct of the whole row, this lets unused columns be pruned from the scan.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def first_per_key_in_place(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like ``first_per_key``, but sort and shuffle only rows whose key may be duplicated.

    This pays off when writing full rows. ``rows`` is scanned three times and must be deterministic.
    """
    unique_df, candidates_df = split_duplicate_candidates(rows, key)
    return unique_df.unionByName(first_per_key(candidates_df, key, order))
