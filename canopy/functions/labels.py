"""Status labels and guarded arithmetic used across the facts and views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def null_string() -> Column:
    return F.lit(None).cast("string")


def null_double() -> Column:
    return F.lit(None).cast("double")


def quality_flag(value: Column) -> Column:
    """NULL for a missing value, ZERO, INVALID for negatives, else VALID."""
    return (F.when(value.isNull(), null_string())
            .when(value == 0, "ZERO")
            .when(value < 0, "INVALID")
            .otherwise("VALID"))


def loss_status(value: Column) -> Column:
    """NO_DATA, NO_LOSS or LOSS_RECORDED (negatives count as recorded)."""
    return (F.when(value.isNull(), "NO_DATA")
            .when(value == 0, "NO_LOSS")
            .otherwise("LOSS_RECORDED"))


def flux_status(net_flux: Column) -> Column:
    """SINK below zero, SOURCE above, NEUTRAL for zero or NULL."""
    return F.when(net_flux < 0, "SINK").when(net_flux > 0, "SOURCE").otherwise("NEUTRAL")


def carbon_role(net_flux: Column) -> Column:
    return (F.when(net_flux < 0, "Carbon Sink")
            .when(net_flux > 0, "Carbon Source")
            .otherwise("Carbon Neutral"))


def net_carbon_status(avg_flux: Column) -> Column:
    return F.when(avg_flux < 0, "Net Sink").when(avg_flux > 0, "Net Source").otherwise("Neutral")


def loss_type(loss: Column, primary: Column) -> Column:
    """Both / Total Only / Primary Only / No Loss; NULL counts as not positive."""
    return (F.when((loss > 0) & (primary > 0), "Both")
            .when(loss > 0, "Total Only")
            .when(primary > 0, "Primary Only")
            .otherwise("No Loss"))


def trend_direction(current: Column, previous: Column) -> Column:
    """Increasing above 1.1x the previous value, Decreasing below 0.9x, else Stable."""
    return (F.when(previous.isNotNull() & (current > previous * 1.1), "Increasing")
            .when(previous.isNotNull() & (current < previous * 0.9), "Decreasing")
            .otherwise("Stable"))


def percent_of(part: Column, whole: Column) -> Column:
    """100 * part / whole when whole > 0, else NULL (never divides by zero)."""
    return F.when(whole > 0, part * 100.0 / whole).otherwise(null_double())


def ratio_nonzero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator / denominator).otherwise(null_double())


def round2(value: Column) -> Column:
    """Round half away from zero to two decimals."""
    return F.round(value, 2)


def change_percent(current: Column, previous: Column) -> Column:
    """Percent change against a positive previous value, rounded to 2 decimals."""
    return round2(percent_of(current - previous, previous))
