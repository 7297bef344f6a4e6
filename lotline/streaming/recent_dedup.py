"""Streaming deduplication with bounded state, for streams that can tolerate very late duplicates."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit, timestamp_millis

from lotline.feeds import SHIPMENTS
from lotline.sources.landed import stream_landed
from lotline.streaming.runner import run_available_now, get_committed_watermark
from lotline.warehouse import Warehouse

DEDUPLICATED_SHIPMENTS = "shipments_deduplicated"


def drop_recent_duplicates(
    df: DataFrame, key: Sequence[str], hours: int, watermark_ms: int
) -> DataFrame:
    """Emit one row when a key is first seen, and drop its duplicates for at least ``hours`` of landing time.

    Spark would discard rows older than the watermark, so their event time is clamped to just after
    ``watermark_ms``. Late data can therefore let a duplicate through, but never causes a key to be lost.

    Streaming deduplication has no map-side combine, so all rows of a hot key would be shuffled to one task. To
    limit skew, the input is first deduplicated within each Arrow batch of a few thousand rows.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.Table.from_batches([batch.select(key)]).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_rows = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    pre_deduped_df = df.mapInArrow(deduplicate_batches, df.schema)
    timestamped_df = pre_deduped_df.withColumn(
        "_seen_ts", greatest("landed_ts", timestamp_millis(lit(watermark_ms + 1)))
    )
    return (
        timestamped_df.withWatermark("_seen_ts", f"{hours} hours")
        .dropDuplicatesWithinWatermark(key)
        .drop("_seen_ts")
    )


def shipment_lines_passed(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    hours: int = 168,
) -> DataFrame:
    """Append new shipment rows to a table, dropping recent duplicates, and return its row count per shipment ID."""
    warehouse = warehouse or Warehouse.scratch(spark)
    landed_df = stream_landed(spark, folder, SHIPMENTS.name).filter(
        col("shipment_id") != ""
    )
    deduped_df = drop_recent_duplicates(
        landed_df,
        SHIPMENTS.key,
        hours,
        get_committed_watermark(warehouse, DEDUPLICATED_SHIPMENTS),
    )
    warehouse.declare(
        DEDUPLICATED_SHIPMENTS,
        deduped_df.schema,
        f"Shipment lines whose id had not been seen for {hours} hours.",
    )
    writer = deduped_df.writeStream.format("parquet").option(
        "path", warehouse.path(DEDUPLICATED_SHIPMENTS)
    )
    run_available_now(writer, warehouse, DEDUPLICATED_SHIPMENTS, stateful=True)
    return (
        warehouse[DEDUPLICATED_SHIPMENTS]
        .groupBy("shipment_id")
        .agg(count("*").alias("lines_passed"))
    )
