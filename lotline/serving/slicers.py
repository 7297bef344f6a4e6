"""Dashboard slicers and filter propagation through the star schema."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotline.gold.star import (
    GOLD_TABLES,
    RELATIONSHIPS,
    SUMMARIES,
    Relationship,
    Tables,
)
from lotline.operators.joins import join_lookup
from lotline.plans.tables import Source, open_tables
from lotline.session import materialize


@dataclass(frozen=True)
class Slicers:
    """Dashboard filters. ``product``, ``center`` and ``site`` are SQL predicates on dimensions. Dates are inclusive."""

    product: str | None = None
    center: str | None = None
    site: str | None = None
    first_day: date | None = None
    last_day: date | None = None
    severities: Sequence[str] | None = None

    def condition_on(self, table: str) -> str | None:
        return {
            "dim_product": self.product,
            "dim_distribution_center": self.center,
            "dim_site": self.site,
        }.get(table)

    def reach(self, table: str) -> bool:
        """Return whether any dimension predicate filters ``table``, directly or through its parent tables."""
        return bool(self.condition_on(table)) or any(
            self.reach(rel.parent) for rel in _get_relationships(table)
        )


@dataclass(frozen=True)
class _SlicedTables:
    spark: SparkSession
    tables: Tables
    slicers: Slicers
    selections: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in GOLD_TABLES:
            raise KeyError(f"Slicers apply to gold tables only, not to {table}.")
        if table in SUMMARIES:
            return SUMMARIES[table].build(self.spark, self)
        if not (
            self.slicers.reach(table)
            and any(rel.parent == table for rel in RELATIONSHIPS)
        ):
            return self._narrowed(table)
        # Several facts may join to the same filtered parent. Materialize it so it is computed once and its size is known.
        if table not in self.selections:
            self.selections[table] = materialize(self._narrowed(table))
        return self.selections[table]

    def _narrowed(self, table: str) -> DataFrame:
        df, slicers = self.tables[table], self.slicers
        if condition := slicers.condition_on(table):
            df = df.filter(condition)
        if table == "fact_adverse_event" and slicers.severities is not None:
            df = df.filter(col("severity").isin(*slicers.severities))
        # Join the small parent tables first, so fewer rows are shuffled when joining the large ones.
        for rel in reversed(_get_relationships(table)):
            if rel.parent == "dim_date":
                df = _filter_date_range(df, rel.column.removesuffix("_key"), slicers)
            elif slicers.reach(rel.parent):
                parent_keys = self[rel.parent].select(
                    col(rel.parent_key).alias(rel.column)
                )
                df = join_lookup(df, parent_keys, rel.column, "left_semi")
        return df


def apply_slicers(spark: SparkSession, source: Source, slicers: Slicers) -> Tables:
    """Return the gold tables filtered by ``slicers``.

    Filters propagate one way, from a table to the facts that reference it and from batches to their shipments and
    events. They exclude fact rows with a null or unmatched foreign key. Batches have no relationship to ``dim_date``.
    """
    return _SlicedTables(spark, open_tables(spark, source), slicers)


def filter_selected_months(
    df: DataFrame, month_column: str, slicers: Slicers
) -> DataFrame:
    """Keep rows whose month overlaps the selected date range. ``month_column`` holds the first day of the month."""
    return _filter_date_range(
        df,
        month_column,
        replace(
            slicers, first_day=slicers.first_day and slicers.first_day.replace(day=1)
        ),
    )


def _get_relationships(table: str) -> list[Relationship]:
    return [rel for rel in RELATIONSHIPS if rel.table == table]


def _filter_date_range(df: DataFrame, date_column: str, slicers: Slicers) -> DataFrame:
    """Filter directly on ``date_column`` instead of joining ``dim_date``, to allow predicate pushdown."""
    if slicers.first_day:
        df = df.filter(col(date_column) >= slicers.first_day)
    return df.filter(col(date_column) <= slicers.last_day) if slicers.last_day else df
