"""Join fact tables to related tables using the star schema relationships."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from lotline.gold.star import RELATIONSHIPS, Relationship, Tables
from lotline.operators.joins import join_lookup


def star_join(tables: Tables, fact_table: str, *related_tables: str) -> DataFrame:
    """The fact's rows with one struct column per related table, so that ``dim_site.region`` is a column.

    Tables on the way are joined too: a shipment reaches its product through its batch. Where a link is null or
    unknown the struct is null and the row stays. Only the fields that a query uses are read and shuffled.
    """
    depths = {}
    for table in related_tables:
        join_path = _find_join_path(fact_table, table)
        if not join_path:
            raise ValueError(f"No relationship leads from {fact_table} to {table}.")
        depths.update({rel: depth for depth, rel in enumerate(join_path)})

    df = tables[fact_table]
    for rel in sorted(depths, key=lambda rel: (depths[rel], RELATIONSHIPS.index(rel))):
        join_key = col(
            rel.column if rel.table == fact_table else f"{rel.table}.{rel.column}"
        )
        parent_df = tables[rel.parent].select(
            col(rel.parent_key).alias("_link"), struct("*").alias(rel.parent)
        )
        df = join_lookup(df.withColumn("_link", join_key), parent_df, "_link").drop(
            "_link"
        )
    return df


def _find_join_path(table: str, target_table: str) -> list[Relationship]:
    """Return the relationships leading from ``table`` to ``target_table``, or an empty list if there is no path."""
    for rel in RELATIONSHIPS:
        if rel.table != table:
            continue
        if rel.parent == target_table:
            return [rel]
        if remaining_path := _find_join_path(rel.parent, target_table):
            return [rel, *remaining_path]
    return []
