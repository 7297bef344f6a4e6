"""Apply governance policies to a warehouse.

Each restriction becomes a SQL function, and each restricted table gets a view ``governed_<table>`` that calls
it. The functions look up the session user in the ``group_members`` view. Spark itself cannot restrict access
to the underlying tables or files: grant readers access to the governed views only, through a SQL gateway.
"""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from lotline.gold.publish import publish, publish_all
from lotline.governance.policies import (
    ADMIN_GROUP,
    POLICIES,
    RESTRICTIONS,
    TAGS,
    Mask,
    Restriction,
    Tag,
)
from lotline.operators.frames import create_literal_df, union_by_name
from lotline.plans.tables import Source
from lotline.streaming.runner import INCREMENT_COLUMN
from lotline.warehouse import Warehouse, sql_name, sql_text

logger = logging.getLogger(__name__)

APPLIED, SKIPPED = "applied", "skipped"
GROUP_MEMBERS_VIEW = "group_members"


def governed_view_name(table: str) -> str:
    return f"governed_{table}"


def set_admins(warehouse: Warehouse, users: Sequence[str]) -> None:
    """Replace the admin group's members. Membership is a view, so every session sees the change on its next query."""
    users_sql = f"CAST(array({', '.join(map(sql_text, users))}) AS ARRAY<STRING>)"
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.name(GROUP_MEMBERS_VIEW)} AS "
        f"SELECT {sql_text(ADMIN_GROUP)} AS group_name, explode({users_sql}) AS user_name"
    )


def create_governed_view(warehouse: Warehouse, table: str) -> None:
    """Create or replace a table's policy functions and governed view. The admin group is empty by default."""
    spark = warehouse.spark
    if GROUP_MEMBERS_VIEW not in warehouse:
        set_admins(warehouse, [])
    membership_function = warehouse.name("is_group_member")
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {membership_function}(wanted STRING) RETURNS BOOLEAN RETURN array_contains("
        f"(SELECT collect_set(group_name) FROM {warehouse.name(GROUP_MEMBERS_VIEW)} WHERE user_name = session_user()), wanted)"
    )
    select_exprs = {
        column: sql_name(column)
        for column in warehouse[table].columns
        if column != INCREMENT_COLUMN
    }
    row_filters = ["true"]
    for restriction in (
        restriction for restriction in RESTRICTIONS if restriction.table == table
    ):
        function, column = warehouse.name(restriction.function), sql_name(
            restriction.column
        )
        rule_sql = restriction.rule.format(
            is_admin=f"{membership_function}({sql_text(ADMIN_GROUP)})"
        )
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {function}({column} STRING) RETURNS {restriction.returns} RETURN {rule_sql}"
        )
        if isinstance(restriction, Mask):
            select_exprs[restriction.column] = f"{function}({column}) AS {column}"
        else:
            row_filters.append(f"{function}({column})")
    spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.name(governed_view_name(table))} AS "
        f"SELECT {', '.join(select_exprs.values())} FROM {warehouse.name(table)} WHERE {' AND '.join(row_filters)}"
    )


def apply_governance(
    warehouse: Warehouse, admins: Sequence[str] | None = None
) -> dict[Restriction | Tag, str]:
    """Apply every policy and report each as applied or skipped. Table data is never modified.

    A tag that cannot be set is skipped. A restriction that cannot be applied raises an error, so the job
    cannot succeed while leaving data unprotected. ``admins=None`` keeps the current admins.
    """
    if admins is not None:
        set_admins(warehouse, admins)
    for table in dict.fromkeys(restriction.table for restriction in RESTRICTIONS):
        create_governed_view(warehouse, table)
    statuses = dict.fromkeys(RESTRICTIONS, APPLIED) | {
        tag: _set_tag(warehouse, tag) for tag in TAGS
    }
    for policy, status in statuses.items():
        logger.info("%s on %s.%s: %s", policy.kind, policy.table, policy.column, status)
    return statuses


def list_active_policies(warehouse: Warehouse) -> DataFrame:
    """Return one row per policy in the catalog, with the number of rows it masks or filters out for non-admins."""
    restriction_stats = [
        warehouse[restriction.table].agg(
            lit(restriction.kind).alias("policy"),
            lit(restriction.table).alias("table_name"),
            lit(restriction.column).alias("column_name"),
            count_if(restriction.affects()).alias("rows_affected"),
        )
        for restriction in RESTRICTIONS
        if governed_view_name(restriction.table) in warehouse
    ]
    tag_values = {
        tag: warehouse.properties(tag.table).get(tag.table_property)
        for tag in TAGS
        if tag.table in warehouse
    }
    tag_rows = [
        (tag.kind, tag.table, tag.column, f"{tag.key}={value}", 0)
        for tag, value in tag_values.items()
        if value
    ]
    schema = "policy string, table_name string, column_name string, tag string, rows_affected bigint"
    return union_by_name(
        [create_literal_df(warehouse.spark, tag_rows, schema), *restriction_stats]
    )


def governance_report(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the gold tables that have policies, apply the policies and report their effect."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_all(warehouse, source, {policy.table for policy in POLICIES})
    apply_governance(warehouse)
    return list_active_policies(warehouse)


def preview_access(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Return a table's governed view as seen by an admin and by a viewer, labeled by ``reader_role``.

    The view is created in a scratch warehouse, so switching roles does not affect real group membership.
    """
    warehouse = Warehouse.scratch(spark)
    publish(spark, source, table, warehouse)
    create_governed_view(warehouse, table)
    user = spark.sql("SELECT session_user()").first()[0]

    def read_as(role: str, admins: Sequence[str]) -> DataFrame:
        set_admins(warehouse, admins)
        return spark.table(warehouse.name(governed_view_name(table))).select(
            lit(role).alias("reader_role"), "*"
        )

    return union_by_name([read_as("admin", [user]), read_as("viewer", [])])


def sites_by_role(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the site dimension for both roles. Only admins see the investigator's name."""
    return preview_access(spark, source, "dim_site")


def adverse_events_by_role(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the adverse event fact table for both roles. Only admins see serious events."""
    return preview_access(spark, source, "fact_adverse_event")


def _set_tag(warehouse: Warehouse, tag: Tag) -> str:
    try:
        warehouse.set_properties(tag.table, {tag.table_property: tag.value})
    except AnalysisException as error:
        logger.warning("Could not tag %s.%s: %s", tag.table, tag.column, error)
        return SKIPPED
    return APPLIED
