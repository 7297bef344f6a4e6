"""Strict parsing of raw strings. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, regexp_replace, trim, when

# Spark's casts also accept strings such as "2025", "1.5" or "yes", so validate the format first.
_TYPE_PATTERNS = {
    "date": r"\A *(?!0000)\d\d\d\d-\d\d-\d\d *\z",
    "int": r"\A *[+-]?\d+ *\z",
    "boolean": r"(?i)\A *(?:true|false) *\z",
}


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def parse(column: str, data_type: str) -> Column:
    """Parse ``column`` as a ``string``, ``date``, ``int`` or ``boolean``.

    Non-empty strings are unchanged and empty ones become null. Other types ignore surrounding spaces and accept
    valid yyyy-MM-dd dates, optionally signed 32-bit integers, and case-insensitive true or false.
    """
    return F.expr(parse_sql(column, data_type))


def parse_sql(column: str, data_type: str) -> str:
    """Return the SQL expression for ``parse``, for use in persistent views."""
    quoted_column = f"`{column}`"
    if data_type == "string":
        return f"CASE WHEN {quoted_column} <> '' THEN {quoted_column} END"
    expr = f"CASE WHEN {quoted_column} RLIKE r'{_TYPE_PATTERNS[data_type]}' THEN try_cast({quoted_column} AS {data_type}) END"
    if data_type == "boolean":
        # Fast path for the common spellings: an equality check is much cheaper than the regex.
        expr = f"CASE {quoted_column} WHEN 'False' THEN false WHEN 'True' THEN true ELSE {expr} END"
    return expr


def normalize_name(text: Column) -> Column:
    """Normalize a name for cross-system matching: lowercase, trim and collapse spaces. Return null if empty."""
    return empty_to_null(lower(trim(regexp_replace(text, " +", " "))))
