"""Strict CSV parsing for the one-time extract of legacy batches, whose data quality is inconsistent.

Spark's CSV reader silently repairs lines with missing fields, extra fields or bad quoting. For regulated records
that is worse than rejecting them, so each line is validated against the exact expected format.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotline.feeds import BATCHES
from lotline.functions.parsing import parse_sql
from lotline.sources.files import read_numbered_lines
from lotline.sources.landed import read_landed
from lotline.warehouse import Warehouse

logger = logging.getLogger(__name__)

SEED_FOLDER = "erp_seed"
REJECTS_TABLE = "erp_legacy_rejects"
EXTENSION = ".csv"
MAX_TEXT_LENGTH = 20

# A field is fully quoted (inner quotes doubled) or has no quotes. Possessive quantifiers avoid stack overflow on long fields.
_FIELD_PATTERN = r'"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+'
_LINE_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),){{{len(BATCHES.columns)}}}\z"


def build_parse_query(table_name: str) -> str:
    """Build a query that parses ``line_text`` into typed columns by position. ``problem`` holds any rejection reason.

    The ``explode`` generator prevents downstream filters from re-splitting the line for every column.
    """
    terminated_line = "concat(line_text, ',')"
    column_list = ", ".join(BATCHES.columns)
    fields_expr = f"IF({terminated_line} RLIKE r'{_LINE_PATTERN}', regexp_extract_all({terminated_line}, r'({_FIELD_PATTERN}),'), NULL)"
    string_columns = ", ".join(
        f"{_unquote_sql(f'get(fields, {i})')} AS {name}"
        for i, name in enumerate(BATCHES.columns)
    )
    typed_columns = ", ".join(
        f"{parse_sql(name, dtype)} AS {name}" for name, dtype in BATCHES.columns.items()
    )
    validation_clauses = " ".join(
        (
            f"WHEN length({name}) > {MAX_TEXT_LENGTH} THEN '{name} is too long'"
            if dtype == "string"
            else f"WHEN {name} <> '' AND {parse_sql(name, dtype)} IS NULL THEN '{name} is no valid {dtype}'"
        )
        for name, dtype in BATCHES.columns.items()
    )
    return f"""
        SELECT * EXCEPT (fields, {column_list}), {typed_columns},
            CASE WHEN fields IS NULL THEN 'not {len(BATCHES.columns)} well-formed fields' {validation_clauses} END AS problem
        FROM (SELECT *, {string_columns} FROM (SELECT *, explode(array({fields_expr})) AS fields FROM {table_name}))
    """


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines using ``build_parse_query``, skipping each file's header."""
    statement = (
        build_parse_query("_lines")
        .replace("{", "{{")
        .replace("}", "}}")
        .replace("_lines", "{lines}")
    )
    return lines.sparkSession.sql(statement, lines=lines.filter("line_no > 1"))


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("problem").isNull()).select(*BATCHES.columns)


def read_seed_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Read the valid rows from ``<landing_root>/erp_seed/*.csv``."""
    return filter_valid_rows(
        parse_lines(
            read_numbered_lines(spark, f"{landing_root}/{SEED_FOLDER}", f"*{EXTENSION}")
        )
    )


def load_legacy_extract(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the landed extract's valid rows and write rejects to ``erp_legacy_rejects`` with file, line and reason.

    Only ``*.csv`` files are loaded, which excludes stale backups. Logs a warning if there are none.
    """
    lines = read_landed(spark, folder, "erp_legacy_lines").filter(
        col("source_file").endswith(EXTENSION)
    )
    if lines.isEmpty():
        logger.warning("No file of the legacy ERP extract matches *%s.", EXTENSION)
    parsed = parse_lines(lines)
    rejects = parsed.dropna(subset=["problem"]).select(
        "source_file", "line_no", "line_text", "problem"
    )
    (warehouse or Warehouse.scratch(spark)).overwrite(
        REJECTS_TABLE, rejects, "Unusable lines of the legacy ERP extract."
    )
    return filter_valid_rows(parsed)


def _unquote_sql(field: str) -> str:
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""
