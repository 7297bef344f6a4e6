"""Gold table policy definitions. SQL functions, governed views, reports and exports are all derived from these."""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from lotline.gold.star import Tables

ADMIN_GROUP = "admins"
REDACTED = "REDACTED"


@dataclass(frozen=True)
class Restriction:
    """An access policy. ``rule`` is SQL over ``column``, with an ``{is_admin}`` placeholder for the admin check."""

    table: str
    column: str
    function: str
    rule: str

    def for_viewer(self) -> Column:
        return expr(self.rule.format(is_admin="false"))


class Mask(Restriction):
    """A column mask whose rule returns the value shown to the reader."""

    kind: ClassVar[str] = "mask"
    returns: ClassVar[str] = "STRING"

    def restrict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self.for_viewer())

    def affects(self) -> Column:
        return ~self.for_viewer().eqNullSafe(col(self.column))


class RowFilter(Restriction):
    """A row filter that exposes only the rows for which the rule is true."""

    kind: ClassVar[str] = "row_filter"
    returns: ClassVar[str] = "BOOLEAN"

    def restrict(self, df: DataFrame) -> DataFrame:
        return df.filter(self.for_viewer())

    def affects(self) -> Column:
        return ~self.for_viewer().eqNullSafe(True)


@dataclass(frozen=True)
class Tag:
    """A column classification tag. Tags are metadata only and do not restrict access."""

    kind: ClassVar[str] = "tag"

    table: str
    column: str
    key: str
    value: str

    @property
    def table_property(self) -> str:
        return f"tag.{self.column}.{self.key}"


RESTRICTIONS = (
    Mask(
        table="dim_site",
        column="principal_investigator",
        function="shown_investigator",
        rule=f"IF({{is_admin}}, principal_investigator, '{REDACTED}')",
    ),
    RowFilter(
        table="fact_adverse_event",
        column="severity",
        function="event_is_visible",
        rule="{is_admin} OR severity <> 'SAE'",
    ),
)

# Classification tags for sensitive and regulated columns.
TAGS = (
    Tag("dim_site", "principal_investigator", "sensitivity", "confidential"),
    Tag("fact_adverse_event", "severity", "sensitivity", "safety_signal"),
    Tag(
        "fact_adverse_event",
        "patient_age_band",
        "sensitivity",
        "deidentified_phi_adjacent",
    ),
    Tag("fact_batch_release", "qc_status", "domain", "gxp_quality"),
)

POLICIES = (*RESTRICTIONS, *TAGS)


def viewer_row_filter(table: str) -> Column:
    """Return a predicate that selects the rows of a gold table visible to non-admins."""
    filters = [
        rule.for_viewer()
        for rule in RESTRICTIONS
        if isinstance(rule, RowFilter) and rule.table == table
    ]
    return reduce(and_, filters, lit(True))


@dataclass(frozen=True)
class ViewerTables:
    """Gold tables with non-admin restrictions applied. Summaries are unrestricted and still count serious events."""

    tables: Tables

    def __getitem__(self, table: str) -> DataFrame:
        df = self.tables[table]
        for restriction in RESTRICTIONS:
            if restriction.table == table:
                df = restriction.restrict(df)
        return df
