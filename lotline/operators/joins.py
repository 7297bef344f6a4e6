"""Many-to-one joins for tables with potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on the join keys. Null keys never match.

    No broadcast is forced: Spark broadcasts ``lookup_df`` when its size is under the threshold, and otherwise
    splits skewed partitions of ``df`` across tasks. Skew join optimization needs a dedicated shuffle on each
    side, but a table that was just deduplicated or aggregated by the key retains its partitioning. Also
    comparing the key hashes forces both shuffles. The hash is not stored as a column, because that would
    inflate partitions with many distinct keys and mask the partition with a single hot key.
    """
    key_aliases = {
        name: f"_other_{name}" for name in ([on] if isinstance(on, str) else on)
    }
    conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    cast_keys = [
        col(alias).try_cast(df.schema[name].dataType.simpleString())
        for name, alias in key_aliases.items()
    ]
    hashes_match = xxhash64(*key_aliases) == xxhash64(*cast_keys)
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), [hashes_match, *conditions], how
    ).drop(*key_aliases.values())


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the key columns from ``left_df``."""
    key_aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
