"""A top-down forecast of each product's monthly demand.

Product-level demand is too lumpy to estimate trend and seasonality. Both are estimated from total demand,
which is then allocated to products by historical share. Shares are medians, so a single bulk order does
not distort the forecast, and a product that rarely ships is forecast at zero.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    floor,
    get,
    least,
    lit,
    posexplode,
    sort_array,
    when,
)

from lotline.functions.business import total
from lotline.functions.dates import month_index
from lotline.gold.summaries import with_product_id
from lotline.plans.tables import Source, open_tables
from lotline.session import materialize

_MONTHS_PER_YEAR = 12
_GROWTH_MONTHS = 6
_SHARE_WINDOW_MONTHS = (3, 12)


def product_demand_forecast(
    spark: SparkSession,
    source: Source,
    first_month: date = date(2026, 10, 1),
    horizon: int = 3,
) -> DataFrame:
    """Forecast ``horizon`` months from ``first_month`` for every previously shipped product, alongside actuals."""
    if first_month.day != 1 or not 1 <= horizon <= _MONTHS_PER_YEAR:
        raise ValueError(
            "A forecast starts on the first of a month and covers one to twelve months."
        )
    tables = open_tables(spark, source)
    month_offset = month_index("ship_date") - (
        first_month.year * _MONTHS_PER_YEAR + first_month.month
    )
    shipments = tables["fact_shipment"]
    batch_demand = shipments.groupBy("batch_id", month_offset.alias("offset")).agg(
        F.sum("quantity_units").alias("units")
    )
    demand = materialize(
        with_product_id(batch_demand, tables["fact_batch_release"], "inner")
        .groupBy("product_id", "offset")
        .agg(F.sum("units").alias("units"))
        .dropna()
    )
    recent_demand = demand.filter(
        col("offset").between(-_MONTHS_PER_YEAR - _GROWTH_MONTHS, -1)
    )
    monthly_totals = dict(recent_demand.groupBy("offset").sum("units").collect())

    def sum_units(month: int) -> Column:
        return total(when(col("offset") == month, col("units")))

    products = (
        demand.groupBy("product_id")
        .agg(
            F.min("offset").alias("first_offset"),
            array(
                *(
                    sum_units(month) / monthly_totals.get(month, 1)
                    for month in range(-_MONTHS_PER_YEAR, 0)
                )
            ).alias("shares"),
            array(*map(sum_units, range(horizon))).alias("actuals"),
        )
        .filter("first_offset < 0")
    )
    medians = [
        _recent_median(least(lit(lookback), -col("first_offset")))
        for lookback in _SHARE_WINDOW_MONTHS
    ]
    share = sum(medians) / len(medians)
    product_months = products.select(
        "product_id",
        share.alias("share"),
        posexplode("actuals").alias("ahead", "actual_units"),
    )
    return product_months.select(
        "product_id",
        add_months(lit(first_month), col("ahead")).alias("forecast_month"),
        "actual_units",
        (
            col("share")
            * get(lit(forecast_market_demand(monthly_totals, horizon)), "ahead")
        ).alias("forecast_units"),
    )


def forecast_market_demand(monthly_totals: dict[int, int], horizon: int) -> list[float]:
    """Forecast total units from month 0 onward, given past totals keyed by month offset (-1 is the latest).

    Each forecast is the same month a year earlier, scaled by year-over-year growth in the last six months.
    With insufficient history, fall back to the mean of the last three months.
    """
    growth_months = range(-_GROWTH_MONTHS, 0)
    if all(
        month - _MONTHS_PER_YEAR in monthly_totals
        for month in range(-_GROWTH_MONTHS, horizon)
    ):
        growth = sum(monthly_totals.get(month, 0) for month in growth_months) / sum(
            monthly_totals[month - _MONTHS_PER_YEAR] for month in growth_months
        )
        return [
            monthly_totals[month - _MONTHS_PER_YEAR] * growth
            for month in range(horizon)
        ]
    recent_months = range(max(min(monthly_totals, default=-1), -3), 0)
    return [
        sum(monthly_totals.get(month, 0) for month in recent_months)
        / len(recent_months)
    ] * horizon


def _recent_median(months: Column) -> Column:
    sorted_shares = sort_array(F.slice("shares", -months, months))
    return (
        get(sorted_shares, floor((months - 1) / 2).cast("int"))
        + get(sorted_shares, floor(months / 2).cast("int"))
    ) / 2
