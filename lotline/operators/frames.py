"""Small helpers for combining DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, get, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.functions.business import total


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of config or status rows. Uses Arrow so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def select_choice_columns(
    choices: Sequence[Sequence], index_col: str, *names: str
) -> list[Column]:
    """Return the leading values of the choice indexed by ``index_col`` as columns aliased to ``names``."""
    return [
        get(lit([choice[i] for choice in choices]), index_col).alias(name)
        for i, name in enumerate(names)
    ]


def compute_table_totals(
    tables: Mapping[str, DataFrame], **metrics: Callable[[DataFrame], Column]
) -> DataFrame:
    """Return ``table_name``, ``row_count`` and the sum of each row-level metric per table, with zeros if it is empty.

    Each table is aggregated separately, so a count-only query on a Parquet table reads no columns.
    """
    return union_by_name(
        df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            *(
                total(metric_fn(df)).alias(metric_name)
                for metric_name, metric_fn in metrics.items()
            ),
        )
        for table_name, df in tables.items()
    )


def null_cells(rows: DataFrame) -> Column:
    """Return a column expression that counts the nulls in each row."""
    return expr(" + ".join(f"int(`{column}` IS NULL)" for column in rows.columns))


def count_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``column_count`` for each table."""
    spark = next(iter(tables.values())).sparkSession
    counts = [(table_name, len(df.columns)) for table_name, df in tables.items()]
    return create_literal_df(spark, counts, "table_name string, column_count int")
