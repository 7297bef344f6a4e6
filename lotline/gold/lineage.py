"""Data lineage from gold metrics back to their source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, struct

from lotline.functions.business import is_serious
from lotline.functions.dates import month_start
from lotline.operators.joins import join_lookup
from lotline.plans.tables import Source, open_tables


def safety_summary_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source systems, files and load timestamps for each product and month in the safety summary.

    Each event is counted under its own source file and, if its batch is found, under the batch's source file.
    """
    tables = open_tables(spark, source)
    source_metadata = struct(
        col("_source_system").alias("source_system"),
        col("_source_file").alias("source_file"),
        col("_valid_from").alias("landed_ts"),
    )
    events = tables["silver_adverse_events"].select(
        "batch_id",
        month_start("report_date").alias("report_month"),
        is_serious(col("severity")).alias("is_serious"),
        source_metadata.alias("event_origin"),
    )
    batches = tables["silver_batches"].select(
        "batch_id", "product_id", source_metadata.alias("batch_origin")
    )
    return (
        join_lookup(events, batches, "batch_id")
        .select(
            "product_id",
            "report_month",
            "is_serious",
            inline(array("event_origin", "batch_origin")),
        )
        .dropna(subset=["source_system"])
        .groupBy(
            "product_id", "report_month", "source_system", "source_file", "landed_ts"
        )
        .agg(
            count("*").alias("events_total"), count_if("is_serious").alias("sae_total")
        )
    )
