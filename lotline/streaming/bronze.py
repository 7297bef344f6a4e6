"""Bronze ingestion: raw CSV rows with lineage columns for ingestion time, source file and load number.

A line with too few or too many fields is parsed as far as possible, and its full text is kept in ``_malformed_line``.
"""

import re
from collections.abc import Iterable
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    inline,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from lotline.feeds import FEEDS, LANDING_COLUMNS, Feed, to_ddl
from lotline.functions.business import total
from lotline.operators.frames import create_literal_df, union_by_name
from lotline.sources.files import (
    MALFORMED_LINE,
    file_stream_reader,
    read_csv,
    stream_csv,
)
from lotline.sources.landed import to_landed_schema
from lotline.streaming.runner import (
    INCREMENT_COLUMN,
    run_available_now,
    register_incremental_table,
)
from lotline.warehouse import Warehouse, sql_name

LOAD_LOG = "load_log"

_LINEAGE_COLUMNS = (
    "_source_file string, _line_no bigint, _ingested_ts timestamp, _load_no int"
)

# Caps the number of file names that ``ingest_by_header`` collects per micro-batch.
_FILES_PER_INCREMENT = 10_000

# The file open cost fills a whole partition, so Spark never packs two files into one task.
_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


class Load(NamedTuple):
    """A single ingestion run. Its rows share one ingestion timestamp across all micro-batches."""

    number: int
    started: datetime


def start_load(warehouse: Warehouse) -> Load:
    """Log the start of a load. Loads are numbered from 1, including those that find no files."""
    comment = "One row per load of the bronze tables."
    schema = "load_no int, started_ts timestamp"
    warehouse.declare(LOAD_LOG, StructType.fromDDL(schema), comment)
    load = Load(
        (warehouse[LOAD_LOG].agg(F.max("load_no")).first()[0] or 0) + 1,
        datetime.now(UTC),
    )
    warehouse.append(
        LOAD_LOG, create_literal_df(warehouse.spark, [load], schema), comment
    )
    return load


def ingest(
    warehouse: Warehouse,
    feed: Feed,
    folder: str,
    load: Load,
    has_landing_columns: bool = False,
) -> None:
    """Append the folder's new CSV files to the feed's bronze table, each file exactly once.

    Files must contain the feed's columns in order, followed by the landing columns if ``has_landing_columns`` is set.
    Nothing is cast, trimmed, filtered or deduplicated. CRLF files with a newline inside a value are re-read with an
    explicit line separator, which is required to preserve the embedded newline.
    """
    columns = {
        **feed.text_columns,
        **(LANDING_COLUMNS if has_landing_columns else {}),
        MALFORMED_LINE: "string",
    }
    spark = _create_file_per_task_session(warehouse.spark)
    table = feed.bronze_table
    register_incremental_table(
        warehouse,
        table,
        f"{to_ddl(columns)}, {_LINEAGE_COLUMNS}",
        _table_comment(feed),
        quality="bronze",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        has_newline = concat_ws("", *feed.columns).contains("\n")
        observed_df = batch_df.observe(
            observation,
            collect_set(when(has_newline, col("_source_file"))).alias("files"),
        )
        warehouse.put_partition(
            table, _with_lineage(observed_df, load), {INCREMENT_COLUMN: batch_id}
        )
        if crlf_files := _find_crlf_files(spark, observation.get["files"]):
            crlf_df = _with_source_file(
                read_csv(
                    spark,
                    [*map(_uri_to_escaped_path, crlf_files)],
                    to_ddl(columns),
                    "\r\n",
                )
            )
            dfs = [batch_df.filter(~col("_source_file").isin(crlf_files)), crlf_df]
            warehouse.put_partition(
                table,
                union_by_name(_with_lineage(df, load) for df in dfs),
                {INCREMENT_COLUMN: batch_id},
            )

    stream_df = _with_source_file(stream_csv(spark, folder, to_ddl(columns)))
    run_available_now(stream_df.writeStream.foreachBatch(write_batch), warehouse, table)


def ingest_by_header(warehouse: Warehouse, feed: Feed, folder: str, load: Load) -> None:
    """Like ``ingest``, but handle schema drift (added, removed or reordered columns) using each file's header.

    All headers are stored in ``<bronze table>_headers``. New columns are added to the bronze schema and
    are null for existing rows, which are not reprocessed. Extracting the headers takes an extra pass
    over the new files.
    """
    spark = _create_file_per_task_session(warehouse.spark)
    table = feed.bronze_table
    header_table = f"{table}_headers"
    header_schema = "header array<string>, line_end string, file string"
    register_incremental_table(
        warehouse, header_table, header_schema, "The header of each loaded file."
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.put_partition(
            header_table, _parse_headers(batch_df, feed), {INCREMENT_COLUMN: batch_id}
        )
        headers_df = warehouse[header_table].filter(col(INCREMENT_COLUMN) == batch_id)
        layouts = (
            headers_df.groupBy("header", "line_end").agg(collect_list("file")).collect()
        )
        for header, _, files in layouts:
            if not set(feed.key) <= set(header or ()):
                raise ValueError(
                    f"{files[0]} has no header that names {', '.join(feed.key)}."
                )
        if layouts:
            dfs = [
                read_csv(
                    spark,
                    [*map(_uri_to_escaped_path, files)],
                    _build_string_schema(header),
                    line_sep,
                )
                for header, line_sep, files in layouts
            ]
            bronze_df = union_by_name(
                _with_lineage(_with_source_file(df), load) for df in dfs
            )
            register_incremental_table(
                warehouse,
                table,
                bronze_df.schema.toDDL(),
                _table_comment(feed),
                quality="bronze",
            )
            warehouse.put_partition(table, bronze_df, {INCREMENT_COLUMN: batch_id})

    known_columns = _get_known_columns(warehouse[header_table]) or feed.key
    register_incremental_table(
        warehouse,
        table,
        f"{_build_string_schema(known_columns)}, {_LINEAGE_COLUMNS}",
        _table_comment(feed),
        quality="bronze",
    )
    text_df = (
        file_stream_reader(spark)
        .option("maxFilesPerTrigger", _FILES_PER_INCREMENT)
        .text(folder, lineSep="\n")
    )
    first_splits_df = text_df.filter("_metadata.file_block_start = 0").select(
        "value", col("_metadata.file_path").alias("file")
    )
    run_available_now(
        first_splits_df.writeStream.foreachBatch(write_batch), warehouse, table
    )


def stream_bronze(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Stream a bronze table's new rows using the landed table schema."""
    reader = file_stream_reader(warehouse.spark).schema(
        warehouse[feed.bronze_table].schema
    )
    return to_landed_schema(reader.parquet(warehouse.path(feed.bronze_table)), feed)


def profile_columns(warehouse: Warehouse) -> DataFrame:
    """Count rows, nulls and characters per bronze source column, as control totals for source reconciliation."""

    def profile_feed(feed: Feed) -> DataFrame:
        row_count = count("*")
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                row_count.alias("row_count"),
                (row_count - count(name)).alias("null_count"),
                total(length(name)).alias("total_chars"),
            )
            for name in feed.columns
        ]
        totals_df = warehouse[feed.bronze_table].agg(
            array(*column_stats).alias("columns")
        )
        return totals_df.select(lit(feed.name).alias("entity"), inline("columns"))

    return union_by_name(map(profile_feed, FEEDS))


def _table_comment(feed: Feed) -> str:
    return f"Lines of the {feed.name} feed as received from {feed.system}."


def _create_file_per_task_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the current settings but reads each file in its own task."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _FILE_PER_TASK_SETTINGS
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def _find_crlf_files(spark: SparkSession, files: list[str]) -> list[str]:
    """Return the files whose first line ends in CRLF. The session must read one file per task."""
    if not files:
        return []
    text_df = spark.read.text([*map(_uri_to_escaped_path, files)], lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    headers_df = _with_source_file(text_df).filter(_row_index_in_partition() == 0)
    return [
        file
        for (file,) in headers_df.filter(col("value").endswith("\r"))
        .select("_source_file")
        .collect()
    ]


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id() % (1 << 33)


def _with_source_file(df: DataFrame) -> DataFrame:
    return df.withColumn("_source_file", col("_metadata.file_path"))


def _with_lineage(df: DataFrame, load: Load) -> DataFrame:
    """Add lineage columns. Line numbers assume one file per partition and count the header as line 1."""
    line_no = _row_index_in_partition() + 2
    return df.withColumns(
        {
            "_line_no": line_no,
            "_ingested_ts": lit(load.started),
            "_load_no": lit(load.number),
        }
    )


def _parse_headers(text_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse column names from each file's first line. Text is only shuffled for lines containing the key name."""
    indexed_df = text_df.withColumn("place", monotonically_increasing_id())
    header_candidate = when(col("value").contains(feed.key[0]), col("value"))
    candidates_df = indexed_df.groupBy("file", header_candidate.alias("line")).agg(
        F.min("place").alias("place")
    )
    column_names = transform(
        split(min_by("line", "place"), ","), lambda name: btrim(name, lit('" \r'))
    )
    line_sep = when(min_by("line", "place").endswith("\r"), "\r\n")
    return candidates_df.groupBy("file").agg(
        column_names.alias("header"), line_sep.alias("line_end")
    )


def _get_known_columns(headers_df: DataFrame) -> list[str]:
    """Return all column names from the stored headers, in order of first appearance."""
    names_df = headers_df.select(
        INCREMENT_COLUMN, posexplode("header").alias("place", "name")
    )
    first_seen_df = names_df.groupBy("name").agg(
        F.min(struct(INCREMENT_COLUMN, "place")).alias("seen")
    )
    return [
        row.name for row in sorted(first_seen_df.collect(), key=lambda row: row.seen)
    ]


def _build_string_schema(column_names: Iterable[str]) -> str:
    return ", ".join(
        f"{sql_name(name)} string" for name in (*column_names, MALFORMED_LINE)
    )


def _uri_to_escaped_path(uri: str) -> str:
    """Decode a file URI and escape glob characters, so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
