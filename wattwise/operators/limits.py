"""Battery limits as the dispatch program models them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT_COLUMNS = ["scenario_id", "battery_id", "capacity_mwh", "initial_mwh",
                 "max_charge_mw", "max_discharge_mw", "efficiency"]


def _ieee_divide(num, den):
    """num / den with NULL for a zero divisor (ANSI mode would raise)."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num / den)


def battery_limits(fleet: DataFrame) -> DataFrame:
    """A0 = level * C, I = C / charge_hours, O = C / discharge_hours.

    NULL operands or a zero divisor give NULL; NaN and infinities follow IEEE.
    """
    c = F.col("capacity_mwh")
    return fleet.select(
        "scenario_id", "battery_id", "capacity_mwh",
        (F.col("initial_level") * c).alias("initial_mwh"),
        _ieee_divide(c, F.col("charge_hours")).alias("max_charge_mw"),
        _ieee_divide(c, F.col("discharge_hours")).alias("max_discharge_mw"),
        "efficiency")


def _sum_or_null(col: str):
    """Sum that is NULL when any term is NULL."""
    return F.when(F.count(F.when(F.col(col).isNull(), 1)) > 0,
                  F.lit(None).cast("double")).otherwise(F.sum(col))


def fleet_summary(limits: DataFrame) -> DataFrame:
    """Per scenario: fleet size, summed energy and power, efficiency range."""
    return (limits.groupBy("scenario_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_batteries"),
                 *[_sum_or_null(c).alias(c) for c in
                   ("capacity_mwh", "initial_mwh", "max_charge_mw",
                    "max_discharge_mw")],
                 F.min("efficiency").alias("min_efficiency"),
                 F.max("efficiency").alias("max_efficiency")))
