"""Land raw, unparsed registry responses as line-delimited text files partitioned by landing date.

Each line contains only the document. Its landing timestamp and source are stored in a separate arrivals
manifest, which references each document by its SHA-256 digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, sha2, spark_partition_id

from lotline.feeds import ARRIVAL_ORDER_COLUMNS, LANDING_COLUMNS, to_ddl
from lotline.functions.dates import utc_date
from lotline.operators.joins import join_lookup
from lotline.operators.upsert import partition_values
from lotline.session import (
    list_folder,
    make_folder,
    make_scratch_folder,
    get_shuffle_partitions,
)
from lotline.sources.landed import read_landed

LANDING_FOLDER = "clinical_registry"
ARRIVALS_FOLDER = "clinical_registry_arrivals"


def land_documents(responses_df: DataFrame, landing_root: str) -> None:
    """Write each non-empty ``doc`` as one line, partitioned by the UTC date of its ``landed_ts``.

    Line breaks within a document are replaced with spaces. Writes are append-only and idempotent: new arrivals are
    recorded in the manifest, then documents in the manifest but missing from the files are appended. Multiple loads
    on the same day are all preserved, and rerunning a completed or interrupted load creates no duplicates.
    """
    spark = responses_df.sparkSession
    folder = f"{landing_root}/{LANDING_FOLDER}"
    incoming_df = responses_df.withColumn("doc", regexp_replace("doc", r"[\r\n]", " "))
    incoming_df = incoming_df.withColumns(
        {"landed_date": utc_date("landed_ts"), "digest": _document_digest()}
    )
    new_arrivals_df = incoming_df.select(*ARRIVAL_ORDER_COLUMNS, "digest").join(
        _read_arrivals(spark, landing_root), list(ARRIVAL_ORDER_COLUMNS), "left_anti"
    )
    new_arrivals_df.write.parquet(f"{landing_root}/{ARRIVALS_FOLDER}", mode="append")

    documents_df = incoming_df.filter(col("doc") != "")
    existing_partitions = set(list_folder(spark, folder))
    incoming_partitions = (
        [f"landed_date={day}" for day in partition_values(incoming_df, "landed_date")]
        if existing_partitions
        else []
    )
    if overlapping_paths := [
        f"{folder}/{partition}"
        for partition in incoming_partitions
        if partition in existing_partitions
    ]:
        existing_df = (
            spark.read.option("basePath", folder)
            .text(overlapping_paths, lineSep="\n")
            .withColumnRenamed("value", "doc")
        )
        expected_df = _read_arrivals(spark, landing_root).select(
            utc_date("landed_ts").alias("landed_date"), "digest"
        )
        missing_df = expected_df.exceptAll(
            existing_df.select("landed_date", _document_digest())
        )
        documents_df = join_lookup(
            missing_df,
            documents_df.select("landed_date", "digest", "doc").distinct(),
            expected_df.columns,
            "inner",
        )
    # Range-partition by date and input partition to balance tasks: low-volume days get one file, high-volume days many.
    repartitioned_df = documents_df.repartitionByRange(
        get_shuffle_partitions(spark), "landed_date", spark_partition_id()
    )
    repartitioned_df.select("doc", "landed_date").write.partitionBy("landed_date").mode(
        "append"
    ).text(folder)


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder with one response per file as a landed table, using file modification time as ``landed_ts``."""
    return spark.read.text(folder, wholetext=True).select(
        col("value").alias("doc"),
        col("_metadata.file_modification_time").alias("landed_ts"),
        col("_metadata.file_path").alias("source_file"),
        lit(1).cast("bigint").alias("line_no"),
    )


def read_responses(spark: SparkSession, landing_root: str) -> DataFrame:
    """Read all landed responses as ``doc`` with landing metadata. ``doc`` is null for null or empty responses."""
    documents_df = (
        read_documents(spark, landing_root)
        .select("doc", _document_digest().alias("digest"))
        .distinct()
    )
    return join_lookup(
        _read_arrivals(spark, landing_root), documents_df, "digest"
    ).drop("digest")


def read_documents(spark: SparkSession, landing_root: str) -> DataFrame:
    """Return ``landed_date`` and the raw line as ``doc`` for every landed document."""
    make_folder(spark, folder := f"{landing_root}/{LANDING_FOLDER}")
    lines_df = spark.read.text(folder, lineSep="\n")
    landed_date = col("landed_date") if "landed_date" in lines_df.columns else lit(None)
    return lines_df.select(
        landed_date.cast("date").alias("landed_date"), col("value").alias("doc")
    )


def land_registry(
    spark: SparkSession, folder: str, landing_root: str | None = None
) -> DataFrame:
    """Land all registry responses, in a scratch folder by default, and read them back as raw documents."""
    landing_root = landing_root or make_scratch_folder(spark)
    land_documents(read_landed(spark, folder, "clinical_registry"), landing_root)
    return read_documents(spark, landing_root)


def _document_digest() -> Column:
    return sha2("doc", 256)


def _read_arrivals(spark: SparkSession, landing_root: str) -> DataFrame:
    make_folder(spark, folder := f"{landing_root}/{ARRIVALS_FOLDER}")
    return spark.read.schema(f"{to_ddl(LANDING_COLUMNS)}, digest string").parquet(
        folder
    )
