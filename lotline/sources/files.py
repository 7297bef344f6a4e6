"""I/O helpers for CSV folders and line-delimited text files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

# Corrupt record column. If a schema includes this string column, it captures the full text of malformed lines.
MALFORMED_LINE = "_malformed_line"

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and a quoted value may span lines.
# Multiline CSV is not splittable, so parallelism is limited to one task per file.
CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "columnNameOfCorruptRecord": MALFORMED_LINE,
    "escape": '"',
    # This defaults to NUL, which would strip NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
}

_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(
    df: DataFrame,
    folder: str,
    mode: str,
    rows_per_file: int = 1_000_000,
    codec: str = "none",
) -> None:
    """Write CSV files with headers. Values round-trip unchanged, except that empty strings become null."""
    df.write.options(**_CSV_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        folder, mode=mode, compression=codec
    )


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: str,
    line_sep: str | None = None,
) -> DataFrame:
    """Read CSV files with any extension, skipping each header and mapping columns by position.

    Without ``line_sep``, Spark detects the line ending per file, but converts quoted CRLF to LF in CRLF files.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .csv(paths, lineSep=line_sep)
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for new files of any age. By default Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "365000d")


def stream_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream new CSV files from a folder. A header mismatch fails the stream rather than misaligning columns."""
    return (
        file_stream_reader(spark)
        .schema(schema)
        .options(**CSV_READ_OPTIONS, enforceSchema=False)
        .csv(folder)
    )


def read_numbered_lines(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Return ``line_text``, ``source_file`` and ``line_no`` for every line in the files matching ``pattern``.

    Large files are read in splits. A first pass counts the lines per split, so each line number is the
    position within its split plus the line count of the preceding splits.
    """
    lines_df = spark.read.text(folder, pathGlobFilter=pattern).select(
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    splits_df = lines_df.groupBy("source_file", "split").agg(
        count("*").alias("lines"), F.max("place").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("split")
    )
    offsets_df = splits_df.select(
        "source_file", "split", (cumulative_lines - col("last")).alias("offset")
    )
    return lines_df.join(offsets_df, ["source_file", "split"]).select(
        "line_text", "source_file", (col("place") + col("offset")).alias("line_no")
    )
