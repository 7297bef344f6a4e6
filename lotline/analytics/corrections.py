"""Reports on source-system corrections that arrive after a record is first ingested.

Silver permanently keeps the first record per key, so follow-up reports, late quality decisions and late receipt
confirmations never reach gold. These jobs reread the landed records and list the significant cases.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, trim, when

from lotline.feeds import ARRIVAL_ORDER_COLUMNS, BATCHES, EVENTS, SHIPMENTS, Feed
from lotline.functions.business import days_between, is_serious, total
from lotline.functions.dates import CALENDAR_END, utc_date
from lotline.functions.parsing import parse
from lotline.operators.joins import join_lookup
from lotline.operators.rules import passes_all_rules
from lotline.plans.tables import Source, read_landed_lines, open_tables
from lotline.session import materialize
from lotline.silver.cleaning import cast_columns


def get_first_and_latest_versions(
    lines: DataFrame, feed: Feed, *columns: str
) -> DataFrame:
    """Return the ``first`` and ``latest`` version of each key in silver, as structs of landing metadata and ``columns``.

    Records with identical typed values are deduplicated to their earliest arrival, so a redelivered record does
    not count as a correction. Neither does a record that fails a drop rule.
    """
    versions = (
        cast_columns(lines, feed)
        .groupBy(*feed.columns)
        .agg(F.min(struct(*ARRIVAL_ORDER_COLUMNS)).alias("arrival"))
    )
    version = struct(
        "arrival.*", passes_all_rules(feed.drop_rules).alias("_valid"), *columns
    )
    return (
        versions.select(*feed.key, version.alias("version"))
        .groupBy(*feed.key)
        .agg(
            F.min("version").alias("first"),
            F.max(when(col("version._valid"), col("version"))).alias("latest"),
        )
        .filter("first._valid")
    )


def severity_upgrades(spark: SparkSession, source: Source) -> DataFrame:
    """Return events that are non-serious in gold but serious in their latest report. Intended for admins.

    These events are missing from the serious-event rates and are not hidden from viewers.
    """
    lines = read_landed_lines(spark, source, EVENTS)
    events = get_first_and_latest_versions(
        lines, EVENTS, "batch_id", "site_id", "report_date", "severity"
    )
    return events.filter(
        is_serious(col("latest.severity")) & ~is_serious(col("first.severity"))
    ).select(
        "event_id",
        "first.batch_id",
        "first.site_id",
        "first.report_date",
        col("first.severity").alias("stored_severity"),
        col("latest.landed_ts").alias("follow_up_ts"),
        col("latest.source_file").alias("follow_up_file"),
    )


def withdrawn_releases(spark: SparkSession, source: Source) -> DataFrame:
    """Return batches that are released in gold but quarantined or rejected in their latest version.

    Each row includes the total units shipped and the units shipped after the day that version landed.
    """
    withdrawn_batches = (
        get_first_and_latest_versions(
            read_landed_lines(spark, source, BATCHES),
            BATCHES,
            "product_id",
            "qc_status",
        )
        .filter("first.qc_status = 'Released' AND latest.qc_status <> 'Released'")
        .select(
            "batch_id",
            "first.product_id",
            col("latest.qc_status").alias("latest_status"),
            utc_date("latest.landed_ts").alias("withdrawn_date"),
        )
    )
    shipments = open_tables(spark, source)["fact_shipment"]
    daily_shipments = shipments.groupBy("batch_id", "ship_date").agg(
        F.sum("quantity_units").alias("units")
    )
    units = col("units")
    is_after_withdrawal = col("ship_date") > col("withdrawn_date")
    return (
        withdrawn_batches.join(daily_shipments, "batch_id", "left")
        .groupBy(*withdrawn_batches.columns)
        .agg(
            total(units).alias("units_shipped"),
            total(when(is_after_withdrawal, units)).alias("units_shipped_since"),
        )
    )


def overdue_shipments(
    spark: SparkSession, source: Source, as_of: date = CALENDAR_END, days: int = 14
) -> DataFrame:
    """Return shipments sent more than ``days`` days before ``as_of`` with no valid receipt date in any record.

    Gold alone cannot distinguish these from the many shipments that were still in transit when first reported.
    ``reason`` is ``unreadable_receipt`` if any record has an unparseable receipt date, otherwise ``no_receipt``.
    """
    lines = read_landed_lines(spark, source, SHIPMENTS)
    detail_columns = [
        "batch_id",
        "dc_id",
        "site_id",
        "carrier",
        "ship_date",
        "quantity_units",
    ]
    receipts = lines.filter(col("shipment_id") != "").groupBy("shipment_id")
    receipts = receipts.agg(
        count(parse("received_date", "date")).alias("valid"),
        bool_or(trim("received_date") != "").alias("noted"),
    )
    unreceived = materialize(receipts.filter("valid = 0"))
    open_shipments = get_first_and_latest_versions(
        join_lookup(lines, unreceived, "shipment_id", "left_semi"),
        SHIPMENTS,
        *detail_columns,
    )
    days_outstanding = days_between("latest.ship_date", lit(as_of))
    reason = when(col("noted"), "unreadable_receipt").otherwise("no_receipt")
    overdue = open_shipments.filter(days_outstanding > days).join(
        unreceived, "shipment_id"
    )
    return overdue.select(
        "shipment_id",
        *(f"latest.{name}" for name in detail_columns),
        days_outstanding.alias("days_out"),
        reason.alias("reason"),
    )
