"""Maintain the ERP batch master, and combine and reconcile it with manufacturing (MES) batches."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from lotline.feeds import BATCHES, to_ddl
from lotline.functions.dates import utc_date
from lotline.functions.parsing import empty_to_null
from lotline.operators.dedup import first_per_key
from lotline.operators.frames import union_by_name
from lotline.operators.rules import passes_all_rules
from lotline.operators.upsert import upsert
from lotline.silver.cleaning import clean, cast_columns
from lotline.sources.landed import (
    LAST_DELIVERY_START,
    split_into_deliveries,
    read_landed,
)
from lotline.warehouse import Warehouse

BATCH_MASTER_TABLE = "batch_master_current"
COMBINED_BATCHES_TABLE = "silver_batches_two_sources"

_EXTRACT_NAME = "erp_batch_master"
_HASH_BUCKETS = 1 << 23
_VALUE_COLUMNS = [name for name in BATCHES.columns if name != "batch_id"]
_LAST_ARRIVAL_COLUMNS = {
    "landed_ts": "last_landed_ts",
    "source_file": "_source_file",
    "line_no": "_line_no",
}


def get_latest_versions(extracts: DataFrame) -> DataFrame:
    """Return the latest record for each batch, preserving nulls, with its first and last arrival timestamps."""
    return (
        extracts.filter(col("batch_id") != "")
        .groupBy("batch_id")
        .agg(
            F.max(struct(*_LAST_ARRIVAL_COLUMNS, *_VALUE_COLUMNS)).alias("last"),
            F.min("landed_ts").alias("first_landed_ts"),
        )
        .select("batch_id", "last.*", "first_landed_ts")
        .withColumnsRenamed(_LAST_ARRIVAL_COLUMNS)
    )


def merge_extract(warehouse: Warehouse, extract: DataFrame) -> None:
    """Upsert an ERP extract into the batch master table.

    The latest record by arrival order is kept regardless of load order, so loads can be replayed or run out of
    order. A batch stays in the partition for the quarter in which it was first seen. Most changes affect recent
    batches, so a daily load does not rewrite older partitions, and a replayed load writes nothing.
    """
    audit_ddl = "first_landed_ts timestamp, last_landed_ts timestamp, _source_file string, _line_no bigint, cohort date"
    schema = StructType.fromDDL(f"{to_ddl(BATCHES.columns)}, {audit_ddl}")
    warehouse.declare(
        BATCH_MASTER_TABLE,
        schema,
        "The latest version of each batch in the ERP.",
        partition_by=["cohort"],
    )

    version = struct(*_LAST_ARRIVAL_COLUMNS.values(), *_VALUE_COLUMNS)
    incoming = get_latest_versions(extract).select(
        "batch_id", version.alias("incoming"), "first_landed_ts"
    )
    stored = _prefilter_master(warehouse[BATCH_MASTER_TABLE], extract).select(
        "batch_id",
        version.alias("stored"),
        col("first_landed_ts").alias("stored_first"),
        "cohort",
    )
    changes = (
        incoming.join(stored, "batch_id", "left")
        .filter("stored IS NULL OR incoming > stored OR first_landed_ts < stored_first")
        .select(
            "batch_id",
            greatest("incoming", "stored").alias("current"),
            least("first_landed_ts", "stored_first").alias("first_landed_ts"),
            coalesce("cohort", trunc(utc_date("first_landed_ts"), "quarter")).alias(
                "cohort"
            ),
        )
        .select("batch_id", "current.*", "first_landed_ts", "cohort")
    )
    upsert(warehouse, BATCH_MASTER_TABLE, changes, ["batch_id"], "cohort")


def current_batch_master(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = (LAST_DELIVERY_START,),
) -> DataFrame:
    """Upsert the landed extracts, one load per interval between cutoffs, and return the batch master."""
    warehouse = warehouse or Warehouse.scratch(spark)
    for extract in split_into_deliveries(
        read_landed(spark, folder, _EXTRACT_NAME), cutoffs
    ):
        merge_extract(warehouse, extract)
    return warehouse[BATCH_MASTER_TABLE].select(
        *BATCHES.columns, "first_landed_ts", "last_landed_ts"
    )


def build_combined_batches(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a silver table that combines MES and ERP batches, recording each row's source system.

    Deduplication keeps the earliest arrival and runs before the drop rules. MES takes precedence on timestamp ties.
    """
    mes_batches = cast_columns(read_landed(spark, folder, BATCHES.name), BATCHES)
    erp_batches = _nullify_empty_strings(read_landed(spark, folder, _EXTRACT_NAME))
    batches_by_system = {BATCHES.system: mes_batches, "ERP": erp_batches}
    combined = union_by_name(
        df.withColumn("_source_system", lit(system))
        for system, df in batches_by_system.items()
    )
    order_by = ["landed_ts", col("_source_system") == "ERP", "source_file", "line_no"]
    valid_batches = first_per_key(combined, BATCHES.key, order_by).filter(
        passes_all_rules(BATCHES.drop_rules)
    )
    silver_batches = valid_batches.select(
        *BATCHES.columns, "_source_system", col("landed_ts").alias("_valid_from")
    )
    comment = "The first arrival of each batch from either the manufacturing system or the ERP."
    return (warehouse or Warehouse.scratch(spark)).overwrite(
        COMBINED_BATCHES_TABLE, silver_batches, comment, {"quality": "silver"}
    )


def reconcile_with_manufacturing(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the landed ERP extracts with the landed MES batches."""
    master = get_latest_versions(read_landed(spark, folder, _EXTRACT_NAME))
    return reconcile(master, clean(read_landed(spark, folder, BATCHES.name), BATCHES))


def reconcile(master: DataFrame, mes_batches: DataFrame) -> DataFrame:
    """Compare the ERP master with silver MES batches, returning each batch's match status and differing columns."""
    erp_batches = _nullify_empty_strings(master)
    value_struct = struct(*_VALUE_COLUMNS)
    joined = erp_batches.select("batch_id", value_struct.alias("erp")).join(
        mes_batches.select("batch_id", value_struct.alias("mes")), "batch_id", "full"
    )
    outcome = (
        when(col("mes").isNull(), "erp_only")
        .when(col("erp").isNull(), "mes_only")
        .when(col("erp") == col("mes"), "match")
        .otherwise("mismatch")
    )
    differing_columns = concat_ws(
        ",",
        *(when(~expr(f"erp.{name} <=> mes.{name}"), name) for name in _VALUE_COLUMNS),
    )
    return joined.select(
        "batch_id",
        outcome.alias("outcome"),
        when(outcome == "mismatch", differing_columns).alias("differing_columns"),
    )


def _prefilter_master(master: DataFrame, extract: DataFrame) -> DataFrame:
    """Filter the master to the extract's hash buckets without shuffling it. Bucketing caps the broadcast size."""
    bucket = pmod(F.hash("batch_id"), lit(_HASH_BUCKETS))
    return master.join(
        broadcast(extract.select(bucket.alias("_slot")).distinct()),
        bucket == col("_slot"),
        "left_semi",
    )


def _nullify_empty_strings(batches: DataFrame) -> DataFrame:
    string_columns = [
        name for name, data_type in BATCHES.columns.items() if data_type == "string"
    ]
    return batches.withColumns(
        {name: empty_to_null(col(name)) for name in string_columns}
    )
