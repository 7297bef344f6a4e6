"""Helpers for reading document text and joining operator results back to the source rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

# Rows with the same id and text are treated as one document and get the same result.
DOCUMENT_KEYS = ("doc_id", "text_hash")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often lambdas in ``body`` reference it."""
    return transform(array(value), body)[0]


def assign_fold(num_folds: int) -> Column:
    """Assign each document a fold for held-out evaluation, using the CRC-32 of its id cast to a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEYS`` columns, derived from ``doc_id`` and ``text``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("text_hash"),
    ]


def select_keyed_documents(docs_df: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEYS`` columns and ``text`` from rows with a non-null id."""
    return docs_df.filter(col("doc_id").isNotNull()).select(
        *document_key_columns(), "text"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_findings(docs_df: DataFrame, findings_df: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``findings_df`` to ``docs_df`` as one struct column, and return the result and that column's name.

    The struct is null for documents without findings. A shuffle hash join streams the texts to avoid sorting them.
    """
    finding_col = unique_column_name(docs_df, "finding")
    key_col = unique_column_name(docs_df, "identity")
    struct_df = findings_df.select(struct("*").alias(finding_col)).hint("shuffle_hash")
    join_conditions = [
        col(key_col)[key].eqNullSafe(col(finding_col)[key]) for key in DOCUMENT_KEYS
    ]
    return (
        docs_df.withColumn(key_col, struct(*document_key_columns()))
        .join(struct_df, join_conditions, "left")
        .drop(key_col),
        finding_col,
    )
