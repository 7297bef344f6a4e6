"""A date dimension whose range is derived from the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotline.gold.star import calendar
from lotline.operators.frames import union_by_name
from lotline.plans.tables import Source, open_tables

_ACTIVITY_DATE_COLUMNS = {
    "fact_shipment": "ship_date",
    "fact_adverse_event": "report_date",
    "fact_inventory_snapshot": "snapshot_date",
}


def activity_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Build ``dim_date`` rows for every day from the earliest to the latest shipment, event or inventory date."""
    tables = open_tables(spark, source)
    dates = union_by_name(
        tables[fact].select(col(column).alias("day"))
        for fact, column in _ACTIVITY_DATE_COLUMNS.items()
    )
    return calendar(
        dates.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
