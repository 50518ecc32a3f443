"""Net demand: demand less the sum of supplies, per scenario and slot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.functions.numbers import positive_part


# Scenario ids that are sent whole to every task; they take some 30 MB there.
MOST_SENT_IDS = 1_000_000


def net_demand(series: DataFrame, scenarios: DataFrame | None = None) -> DataFrame:
    """Demand less the sum of all supplies per (scenario_id, slot).

    One row per slot that has a demand row.  A NULL demand or supply value at
    the slot makes ``net_mwh`` NULL; NaN and infinities follow IEEE arithmetic.
    One shuffle on (scenario_id, slot), with map-side partial sums.

    With ``scenarios``, only those: they are picked before the sums where their ids
    are few enough to send to every task, else from the sums, which are fewer rows.
    """
    few = scenarios is not None and scenarios.count() <= MOST_SENT_IDS
    if few:
        series = series.join(F.broadcast(scenarios), "scenario_id", "left_semi")
    is_demand = F.col("role") == "demand"
    agg = (series.groupBy("scenario_id", "slot")
           .agg(F.sum(F.when(is_demand, F.col("mwh"))).alias("demand"),
                F.sum(F.when(~is_demand, F.col("mwh"))).alias("supply"),
                F.count(F.when(is_demand, F.lit(1))).alias("n_demand"),
                F.count(F.when(F.col("mwh").isNull(), F.lit(1))).alias("n_null")))
    if scenarios is not None and not few:
        agg = agg.join(scenarios, "scenario_id", "left_semi")
    return (agg.where(F.col("n_demand") > 0)
            .select("scenario_id", "slot",
                    F.when(F.col("n_null") > 0, F.lit(None).cast("double"))
                    .otherwise(F.col("demand") - F.coalesce("supply", F.lit(0.0)))
                    .alias("net_mwh")))


def market_position(net: DataFrame) -> DataFrame:
    """Split net demand into the shortage to serve and the surplus to store."""
    return net.select(
        "scenario_id", "slot",
        positive_part(F.col("net_mwh")).alias("shortage_mwh"),
        positive_part(-F.col("net_mwh")).alias("surplus_mwh"))


def no_storage_baseline(net: DataFrame) -> DataFrame:
    """Per scenario: shortage and surplus energy and hours with no storage at all."""
    d = F.col("net_mwh")
    return (net.groupBy("scenario_id")
            .agg(F.sum(positive_part(d)).alias("shortage_mwh"),
                 F.sum(positive_part(-d)).alias("surplus_mwh"),
                 F.count(F.when(d > 0, 1)).cast("int").alias("shortage_hours"),
                 F.count(F.when(d < 0, 1)).cast("int").alias("surplus_hours")))
