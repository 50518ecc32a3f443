"""Report views of a stored schedule: status, power, energy, service, runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwise.functions.numbers import positive_part, tol
from wattwise.operators.checks import status_expr

SCHEDULE_KEY = ["scenario_id", "battery_id", "slot"]


def distinct_schedule(schedule: DataFrame) -> DataFrame:
    """Collapse exact duplicate rows (rows equal in the key are copies)."""
    return schedule.dropDuplicates(SCHEDULE_KEY)


def battery_status(schedule: DataFrame) -> DataFrame:
    """idle / charging / discharging / conflict per battery-hour, from the flags."""
    return schedule.select(*SCHEDULE_KEY, "charge_flag", "discharge_flag",
                           status_expr().alias("status"))


def _signed_power():
    dis = F.when(F.col("discharge_flag") > 0, F.coalesce("discharge_mwh", F.lit(0.0))).otherwise(0.0)
    ch = F.when(F.col("charge_flag") > 0, F.coalesce("charge_mwh", F.lit(0.0))).otherwise(0.0)
    return dis - ch


def power_history(schedule: DataFrame) -> DataFrame:
    """Grid-side power per battery and hour: positive delivering, negative drawing."""
    return schedule.select("scenario_id", "battery_id",
                           (F.col("slot") + 1).alias("hour_ending"),
                           _signed_power().alias("power_mw"))


def energy_history(schedule: DataFrame, fleet: DataFrame) -> DataFrame:
    """Stored energy at instants 0..n: slot 0's start, then every slot's end.

    Also returns the battery's ``capacity_mwh`` from the fleet (NULL when the
    battery is not in it).
    """
    opening = schedule.where(F.col("slot") == 0).select(
        "scenario_id", "battery_id", F.lit(0).alias("hour"),
        F.col("start_mwh").alias("stored_mwh"))
    closing = schedule.select("scenario_id", "battery_id",
                              (F.col("slot") + 1).alias("hour"),
                              F.col("end_mwh").alias("stored_mwh"))
    cap = fleet.select("scenario_id", "battery_id", "capacity_mwh")
    return (opening.unionByName(closing)
            .join(cap, ["scenario_id", "battery_id"], "left")
            .select("scenario_id", "battery_id", "hour", "stored_mwh",
                    F.when(F.col("capacity_mwh") != 0,
                           F.col("stored_mwh") / F.col("capacity_mwh")).alias("level"),
                    "capacity_mwh"))


def served_energy(schedule: DataFrame, net: DataFrame) -> DataFrame:
    """Each battery's signed contribution next to the fleet totals and net demand."""
    w = Window.partitionBy("scenario_id", "slot")
    served = _signed_power()
    s = (schedule
         .select("scenario_id", "battery_id", "slot", served.alias("served_mwh"))
         .withColumn("fleet_out_mwh", F.sum(F.greatest(F.lit(0.0), F.col("served_mwh"))).over(w))
         .withColumn("fleet_in_mwh", F.sum(F.greatest(F.lit(0.0), -F.col("served_mwh"))).over(w)))
    return (s.join(net, ["scenario_id", "slot"], "left")
            .select("scenario_id", "battery_id", (F.col("slot") + 1).alias("hour_ending"),
                    "served_mwh", "fleet_out_mwh", "fleet_in_mwh", "net_mwh"))


def fleet_totals(schedule: DataFrame, net: DataFrame) -> DataFrame:
    """Per (scenario_id, slot) of the schedule: fleet out, fleet in and net demand."""
    served = _signed_power()
    return (schedule.groupBy("scenario_id", "slot")
            .agg(F.sum(F.greatest(F.lit(0.0), served)).alias("fleet_out_mwh"),
                 F.sum(F.greatest(F.lit(0.0), -served)).alias("fleet_in_mwh"))
            .join(net, ["scenario_id", "slot"], "left"))


def service_class(totals: DataFrame) -> DataFrame:
    """Classify each hour by how the fleet total compares with the need it faces."""
    D = F.col("net_mwh")
    out, inn = F.col("fleet_out_mwh"), F.col("fleet_in_mwh")
    eps = tol(D)
    short_gap, surp_gap = out - D, inn + D
    cls = (F.when(D > 0, F.when(F.abs(short_gap) <= eps, "fully_served")
                  .when(short_gap < 0, "under_served").otherwise("over_served"))
           .when(D < 0, F.when(F.abs(surp_gap) <= eps, "fully_stored")
                 .when(surp_gap < 0, "partly_stored").otherwise("infeasible"))
           .otherwise(F.when(inn > eps, "infeasible").when(out > eps, "over_served")
                      .otherwise("balanced")))
    gap = (F.when(D > 0, F.abs(short_gap)).when(D < 0, F.abs(surp_gap))
           .otherwise(inn + out))
    return (totals.where(D.isNotNull())
            .select("scenario_id", (F.col("slot") + 1).alias("hour_ending"),
                    cls.alias("service_class"), gap.alias("gap_mwh")))


def service_level_summary(classes: DataFrame) -> DataFrame:
    return (classes.groupBy("scenario_id", "service_class")
            .agg(F.count(F.lit(1)).cast("int").alias("hours"),
                 F.sum("gap_mwh").alias("gap_mwh")))


def status_runs(schedule: DataFrame) -> DataFrame:
    """Operating periods: maximal runs of consecutive slots with equal flag pairs."""
    w = Window.partitionBy("scenario_id", "battery_id").orderBy("slot")
    prev_c, prev_d = F.lag("charge_flag").over(w), F.lag("discharge_flag").over(w)
    prev_slot = F.lag("slot").over(w)
    starts = (prev_slot.isNull() | (prev_slot != F.col("slot") - 1)
              | ~prev_c.eqNullSafe(F.col("charge_flag"))
              | ~prev_d.eqNullSafe(F.col("discharge_flag")))
    marked = schedule.select(
        "scenario_id", "battery_id", "slot", "charge_flag", "discharge_flag",
        F.when(starts, 1).otherwise(0).alias("new_run"))
    marked = marked.withColumn("run", F.sum("new_run").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return (marked.groupBy("scenario_id", "battery_id", "run")
            .agg(F.min("slot").alias("start_hour"), F.max("slot").alias("last"),
                 F.first("charge_flag").alias("charge_flag"),
                 F.first("discharge_flag").alias("discharge_flag"))
            .select("scenario_id", "battery_id", "start_hour",
                    (F.col("last") + 1).alias("end_hour"),
                    status_expr().alias("status")))


def unserved_by_hour(schedule: DataFrame, net: DataFrame) -> DataFrame:
    """Demand left unserved per slot after the batteries' raw deliveries."""
    delivered = (schedule.groupBy("scenario_id", "slot")
                 .agg(F.sum(F.coalesce("discharge_mwh", F.lit(0.0))).alias("delivered")))
    scenarios = schedule.select("scenario_id").distinct()
    return (net.join(scenarios, "scenario_id", "left_semi")
            .join(delivered, ["scenario_id", "slot"], "left")
            .select("scenario_id", "slot",
                    positive_part(F.col("net_mwh") - F.coalesce("delivered", F.lit(0.0)))
                    .alias("unserved_mwh")))


def unserved_total(by_hour: DataFrame) -> DataFrame:
    return by_hour.groupBy("scenario_id").agg(F.sum("unserved_mwh").alias("unserved_mwh"))


def curtailed_surplus(totals: DataFrame) -> DataFrame:
    """Surplus the schedule left unused, per scenario."""
    D = F.col("net_mwh")
    surplus = F.when(D < 0, -D)
    stored = F.when(D < 0, F.least(F.col("fleet_in_mwh"), -D))
    agg = (totals.groupBy("scenario_id")
           .agg(F.coalesce(F.sum(surplus), F.lit(0.0)).alias("surplus_mwh"),
                F.coalesce(F.sum(stored), F.lit(0.0)).alias("stored_mwh")))
    return agg.withColumn("curtailed_mwh", F.col("surplus_mwh") - F.col("stored_mwh"))


def battery_utilization(schedule: DataFrame, fleet: DataFrame) -> DataFrame:
    """Energy through each battery, losses, equivalent full cycles, hours per mode."""
    ch = F.coalesce("charge_mwh", F.lit(0.0))
    dis = F.coalesce("discharge_mwh", F.lit(0.0))
    status = status_expr()
    agg = (schedule.groupBy("scenario_id", "battery_id")
           .agg(F.sum(ch).alias("charged_mwh"), F.sum(dis).alias("discharged_mwh"),
                *[F.count(F.when(status == s, 1)).cast("int").alias(f"{s}_hours")
                  for s in ("idle", "charging", "discharging", "conflict")]))
    cap = fleet.select("scenario_id", "battery_id", "capacity_mwh", "efficiency")
    return (agg.join(cap, ["scenario_id", "battery_id"], "left")
            .select("scenario_id", "battery_id", "charged_mwh", "discharged_mwh",
                    ((F.lit(1.0) - F.col("efficiency")) * F.col("charged_mwh")).alias("loss_mwh"),
                    F.when(F.col("capacity_mwh") != 0,
                           F.col("discharged_mwh") / F.col("capacity_mwh")).alias("cycles"),
                    "idle_hours", "charging_hours", "discharging_hours",
                    "conflict_hours"))


def fleet_stored_energy(history: DataFrame) -> DataFrame:
    """Total energy held by each fleet at each instant, and its share of capacity.

    ``history`` is energy_history's rows with each battery's ``capacity_mwh``
    (NULL when the battery is not in the fleet).
    """
    fleet_cap = (history.select("scenario_id", "battery_id", "capacity_mwh").distinct()
                 .groupBy("scenario_id")
                 .agg(F.when(F.count(F.when(F.col("capacity_mwh").isNull(), 1)) > 0,
                             F.lit(None).cast("double"))
                      .otherwise(F.sum("capacity_mwh")).alias("fleet_capacity")))
    stored = (history.groupBy("scenario_id", "hour")
              .agg(F.when(F.count(F.when(F.col("stored_mwh").isNull(), 1)) > 0,
                          F.lit(None).cast("double"))
                   .otherwise(F.sum("stored_mwh")).alias("stored_mwh")))
    return (stored.join(fleet_cap, "scenario_id", "left")
            .select("scenario_id", "hour", "stored_mwh",
                    F.when(F.col("fleet_capacity") != 0,
                           F.col("stored_mwh") / F.col("fleet_capacity")).alias("fleet_level")))
