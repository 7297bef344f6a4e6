"""Monthly overview of supply, safety and inventory measures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, month, when, zeroifnull

from lotline.functions.business import total
from lotline.functions.dates import Calendar, month_start
from lotline.gold.publish import publish_calendar
from lotline.gold.star import FACT_DATE_COLUMNS
from lotline.operators.frames import union_by_name
from lotline.plans.tables import Source, open_tables
from lotline.serving.measures import (
    centers_below_reorder,
    excursion_rate,
    on_time_shipments,
    sae_rate,
)
from lotline.warehouse import Warehouse


def monthly_overview(
    spark: SparkSession,
    source: Source,
    calendar: Calendar = Calendar(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return one row per calendar month, and write the calendar to ``dim_date`` (in a scratch warehouse by default).

    Rows with a null or out-of-range date are excluded. The year-over-year change treats a null rate as 0,
    unless both rates are null. Low stock is evaluated on each month's latest snapshot date.
    """
    tables = open_tables(spark, source)

    def bucket_by_month(df: DataFrame, date_column: str) -> DataFrame:
        return df.filter(calendar.has(date_column)).withColumn(
            "calendar_month", month_start(date_column)
        )

    def load_fact(table: str) -> DataFrame:
        return bucket_by_month(tables[table], FACT_DATE_COLUMNS[table])

    dim_date = publish_calendar(warehouse or Warehouse.scratch(spark), calendar)
    shipments, events = (
        load_fact(table).groupBy("calendar_month")
        for table in ("fact_shipment", "fact_adverse_event")
    )
    monthly_dfs = [
        bucket_by_month(dim_date, "calendar_date").select("calendar_month"),
        shipments.agg(
            count("*").alias("shipments"), on_time_shipments(), excursion_rate()
        ),
        events.agg(count("*").alias("events"), sae_rate()),
        centers_below_reorder(load_fact("fact_inventory_snapshot"), "calendar_month"),
    ]
    rate = F.max("sae_rate")
    prior_year_rate = lag(rate).over(
        Window.partitionBy(month("calendar_month")).orderBy("calendar_month")
    )
    yoy_change = when(
        rate.isNotNull() | prior_year_rate.isNotNull(),
        zeroifnull(rate) - zeroifnull(prior_year_rate),
    )
    per_month = union_by_name(monthly_dfs).groupBy("calendar_month")
    return per_month.agg(
        total("shipments").alias("shipments_total"),
        total("on_time_shipments").alias("on_time_shipments"),
        F.max("excursion_rate").alias("excursion_rate"),
        total("events").alias("events_total"),
        rate.alias("sae_rate"),
        yoy_change.alias("sae_rate_yoy_change"),
        F.max("dcs_below_reorder").alias("dcs_below_reorder"),
    )


def programme_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly overview from the first deliveries in October 2022 to the end of 2027."""
    return monthly_overview(
        spark, source, Calendar(date(2022, 10, 1), date(2027, 12, 31))
    )
