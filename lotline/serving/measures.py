"""The seven business measures.

Each measure aggregates one fact table, so it can be evaluated at any grain and with any slicers. Rates here
are unrounded fractions; only columns that end in ``_pct`` are percentages.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from lotline.functions.business import count_true, is_on_time
from lotline.functions.dates import Calendar, month_index, month_start
from lotline.gold.joins import star_join
from lotline.plans.tables import Source
from lotline.serving.slicers import Slicers, filter_selected_months, apply_slicers


def release_rate() -> Column:
    return try_divide(count_if("is_released"), count("*")).alias("release_rate")


def avg_days_to_release() -> Column:
    return avg("days_to_release").alias("avg_days_to_release")


def excursion_rate() -> Column:
    return try_divide(count_true("temperature_excursion_flag"), count("*")).alias(
        "excursion_rate"
    )


def sae_rate() -> Column:
    return try_divide(count_if("is_serious"), count("*")).alias("sae_rate")


def on_time_shipments() -> Column:
    return count_if(is_on_time(col("transit_days"))).alias("on_time_shipments")


def centers_below_reorder(snapshots: DataFrame, *by: str) -> DataFrame:
    """Return each group's ``latest_date`` and the number of centers below their reorder point that day (null if none).

    A null ``dc_id`` counts as one center. Aggregating every date before selecting the latest needs only one pass.
    """
    center_count = count_distinct(when(col("is_below_reorder"), struct("dc_id")))
    daily_counts = (
        snapshots.dropna(subset=["snapshot_date"])
        .groupBy(*by, "snapshot_date")
        .agg(center_count.alias("centers"))
    )
    latest_count = max_by("centers", "snapshot_date")
    return daily_counts.groupBy(*by).agg(
        F.max("snapshot_date").alias("latest_date"),
        when(latest_count > 0, latest_count).alias("dcs_below_reorder"),
    )


def sae_rate_change(
    events: DataFrame, *by: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Compute the serious adverse event (SAE) rate and its year-over-year change per group and calendar month."""
    events_in_range = events.filter(calendar.has("report_date"))
    return compare_with_prior_year(
        events_in_range.groupBy(
            *by, month_start("report_date").alias("report_month")
        ).agg(sae_rate()),
        *by
    )


def compare_with_prior_year(monthly_rates: DataFrame, *by: str) -> DataFrame:
    """Compare ``sae_rate`` for each group and ``report_month`` with the same month of the prior year.

    If that prior month had no events, the prior rate is null and the change equals the current rate.
    """
    prior_year_window = (
        Window.partitionBy(*by)
        .orderBy(month_index("report_month"))
        .rangeBetween(-12, -12)
    )
    prior_year_rate = F.max("sae_rate").over(prior_year_window).alias("prior_year_rate")
    yoy_change = col("sae_rate") - coalesce("prior_year_rate", lit(0.0))
    return monthly_rates.select(
        *by, "report_month", "sae_rate", prior_year_rate
    ).withColumn("yoy_change", yoy_change)


class Measure(NamedTuple):
    """A measure definition. ``evaluate`` takes the ``fact`` table's DataFrame followed by the grouping columns.

    A ``monthly`` measure compares calendar months with earlier ones, so date slicers are applied after evaluation.
    """

    fact: str
    evaluate: Callable[..., DataFrame]
    monthly: bool = False


def _make_aggregate_measure(fact: str, agg_func: Callable[[], Column]) -> Measure:
    return Measure(fact, lambda df, *by: df.groupBy(*by).agg(agg_func()))


MEASURES = {
    "release_rate": _make_aggregate_measure("fact_batch_release", release_rate),
    "avg_days_to_release": _make_aggregate_measure(
        "fact_batch_release", avg_days_to_release
    ),
    "excursion_rate": _make_aggregate_measure("fact_shipment", excursion_rate),
    "on_time_shipments": _make_aggregate_measure("fact_shipment", on_time_shipments),
    "sae_rate": _make_aggregate_measure("fact_adverse_event", sae_rate),
    "sae_rate_change": Measure("fact_adverse_event", sae_rate_change, monthly=True),
    "dcs_below_reorder": Measure("fact_inventory_snapshot", centers_below_reorder),
}


def evaluate_measure(
    spark: SparkSession,
    source: Source,
    measure_name: str,
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """One of ``MEASURES``, grouped by columns of its fact (``carrier``) or of related tables (``dim_site.region``).

    In the result the latter is called ``site_region``. Rows whose link is null or unknown fall in the null group.
    """
    fact, evaluate, is_monthly = MEASURES[measure_name]
    if is_monthly and slicers and (slicers.first_day or slicers.last_day):
        all_months = evaluate_measure(
            spark,
            source,
            measure_name,
            by,
            replace(slicers, first_day=None, last_day=None),
            calendar,
        )
        return filter_selected_months(all_months, "report_month", slicers)
    tables = apply_slicers(spark, source, slicers or Slicers())
    related_tables = [column.partition(".")[0] for column in by if "." in column]
    group_columns = {
        column.removeprefix("dim_").replace(".", "_"): col(column) for column in by
    }
    joined_df = star_join(tables, fact, *related_tables).withColumns(group_columns)
    return (
        evaluate(joined_df, *group_columns, calendar=calendar)
        if is_monthly
        else evaluate(joined_df, *group_columns)
    )
