"""Shared business rule definitions for the gold tables and measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, datediff, lit, when

SERIOUS_SEVERITY = "SAE"
ON_TIME_TRANSIT_DAYS = 5


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of days from ``start`` to ``end``, or null if either is null."""
    return datediff(end, start)


def is_serious(severity: Column) -> Column:
    """Flag serious adverse events. Seriousness is a regulatory class, not an intensity, so Severe does not count."""
    return severity == SERIOUS_SEVERITY


def is_below_reorder(on_hand: Column, reorder_point: Column) -> Column:
    """Return whether on-hand stock is strictly below the reorder point."""
    return on_hand < reorder_point


def is_on_time(transit_days: Column) -> Column:
    return transit_days <= ON_TIME_TRANSIT_DAYS


def total(column: Column | str) -> Column:
    """Sum a column over a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def count_true(flag_column: str) -> Column:
    """Count the true values in a group. Return null if all are null, to distinguish unknown from zero."""
    return F.sum(col(flag_column).cast("bigint"))


def percent(part: Column, whole: Column, decimals: int = 2) -> Column:
    """Return ``100 * part / whole`` for two counts, rounded half up, or 0.0 if ``whole`` is 0.

    Rounding uses integer arithmetic because a floating-point quotient can fall just below an exact half.
    """
    scale = 10**decimals
    scaled_pct = call_function(
        "div", part.cast("bigint") * (200 * scale) + whole, whole.cast("bigint") * 2
    )
    return when(whole == 0, 0.0).otherwise(scaled_pct / scale)


def release_rate_pct(released: Column, batches: Column) -> Column:
    return percent(released, batches, 1)


def excursion_rate_pct(excursions: Column, shipments: Column) -> Column:
    return percent(excursions, shipments, 2)


def sae_rate_pct(serious: Column, events: Column) -> Column:
    return percent(serious, events, 2)
