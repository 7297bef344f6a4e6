"""Bucketed history tables that can be joined with an incoming batch without shuffling the history."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from lotline.session import (
    COMPRESSION,
    list_folder,
    make_folder,
    get_shuffle_partitions,
)
from lotline.streaming.runner import INCREMENT_COLUMN
from lotline.warehouse import Warehouse, sql_text

_KEY_HASH_COLUMN = "_key_hash"


@dataclass(frozen=True)
class BucketedHistory:
    """A table partitioned by increment and bucketed by a null-safe hash of the key."""

    warehouse: Warehouse
    table: str
    key: Sequence[str]
    buckets: int

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        table: str,
        schema_ddl: str,
        key: Sequence[str],
        comment: str,
    ) -> Self:
        """Open the table, creating it if needed.

        A new table gets one bucket per shuffle partition. The bucket count is persisted in its folder name.
        """
        spark = warehouse.spark
        name = warehouse.name(table)
        num_buckets = int(
            min(
                list_folder(spark, warehouse.path(table)),
                default=get_shuffle_partitions(spark),
            )
        )
        if table not in warehouse:
            location = make_folder(spark, f"{warehouse.path(table)}/{num_buckets}")
            spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}, {_KEY_HASH_COLUMN} bigint, {INCREMENT_COLUMN} bigint) USING parquet "
                f"OPTIONS (compression {sql_text(COMPRESSION)}) "
                f"PARTITIONED BY ({INCREMENT_COLUMN}) CLUSTERED BY ({_KEY_HASH_COLUMN}) INTO {num_buckets} BUCKETS "
                f"COMMENT {sql_text(comment)} LOCATION {sql_text(location)}"
            )
            spark.catalog.recoverPartitions(name)
        return cls(warehouse, table, key, num_buckets)

    def put(self, df: DataFrame, increment: int) -> None:
        """Overwrite the partition for ``increment`` with ``df``. The write is idempotent."""
        bucketed = df.repartition(self.buckets, self._hash()).withColumn(
            _KEY_HASH_COLUMN, self._hash()
        )
        target = f"{self.warehouse.name(self.table)} PARTITION ({INCREMENT_COLUMN} = {increment})"
        df.sparkSession.sql(
            f"INSERT OVERWRITE {target} BY NAME SELECT * FROM {{rows}}", rows=bucketed
        )

    def meeting(self, incoming_df: DataFrame, increment: int) -> DataFrame:
        """Return rows from before ``increment`` whose key hash matches a key in ``incoming_df``.

        Only the incoming hashes are shuffled, to match the buckets. The hash join avoids sorting the history.
        """
        hashes = (
            incoming_df.select(self._hash().alias(_KEY_HASH_COLUMN))
            .distinct()
            .repartition(self.buckets, _KEY_HASH_COLUMN)
        )
        history_df = self.warehouse[self.table].filter(
            col(INCREMENT_COLUMN) < increment
        )
        return history_df.join(
            hashes.hint("shuffle_hash"), _KEY_HASH_COLUMN, "left_semi"
        ).drop(_KEY_HASH_COLUMN, INCREMENT_COLUMN)

    def _hash(self) -> Column:
        return xxhash64(*self.key)
