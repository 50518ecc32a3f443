"""Checks: input validation, schedule audit and status mismatches.

Every check returns one row per problem, so that one bad scenario never stops
the others, and an empty result means clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.functions.numbers import differs, exceeds, is_bad, is_missing, positive_part, tol

ISSUE_COLUMNS = ["scenario_id", "rule", "battery_id", "source", "slot",
                 "observed", "allowed"]


def _issue(df: DataFrame, rule, battery_id=None, source=None, slot=None,
           observed=None, allowed=None) -> DataFrame:
    def lit(v, t):
        if v is None:
            return F.lit(None).cast(t)
        return (F.col(v) if isinstance(v, str) else v).cast(t)
    return df.select("scenario_id", F.lit(rule).alias("rule"),
                     lit(battery_id, "int").alias("battery_id"),
                     lit(source, "string").alias("source"),
                     lit(slot, "int").alias("slot"),
                     lit(observed, "double").alias("observed"),
                     lit(allowed, "double").alias("allowed"))


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


def check_series(scenario_ids: DataFrame, series: DataFrame) -> DataFrame:
    """Series rules: no_demand, length_mismatch, bad_slots, bad_value.

    A series' length is its row count; its slots must be exactly 0..length-1.
    Supplies are compared with the demand's length.  Series of scenarios not in
    ``scenario_ids`` are ignored.
    """
    # Aggregate first and restrict to the scenarios afterwards: a scenario
    # holding a large share of all rows is then already reduced to one row per
    # series before any join on scenario_id.  Distinct slots are counted as bits,
    # one number for 64 slots, so that no row is shuffled for them.
    slot = F.col("slot")
    bit = F.expr("shiftleft(1L, slot & 63)")
    words = (series.groupBy("scenario_id", "role", "source", F.shiftright(slot, 6).alias("word"))
             .agg(F.count(F.lit(1)).alias("length"), F.bit_or(bit).alias("slots"),
                  F.min(slot).alias("lo"), F.max(slot).alias("hi")))
    per_series = (words.groupBy("scenario_id", "role", "source")
                  .agg(F.sum("length").alias("length"),
                       F.coalesce(F.sum(F.bit_count("slots")), F.lit(0)).alias("distinct_slots"),
                       F.min("lo").alias("lo"), F.max("hi").alias("hi"))
                  .join(scenario_ids, "scenario_id", "left_semi"))
    demand = (per_series.where(F.col("role") == "demand")
              .groupBy("scenario_id").agg(F.max("length").alias("demand_length")))
    no_demand = _issue(scenario_ids.join(demand, "scenario_id", "left_anti"),
                       "no_demand")
    mismatch = _issue(
        per_series.where(F.col("role") == "supply").join(demand, "scenario_id")
        .where(F.col("length") != F.col("demand_length")),
        "length_mismatch", source="source", observed="length",
        allowed="demand_length")
    bad_slots = _issue(
        per_series.where((F.col("lo") != 0) | (F.col("hi") != F.col("length") - 1)
                         | (F.col("distinct_slots") != F.col("length"))),
        "bad_slots", source="source", observed="length",
        allowed=F.col("hi") + 1)
    bad_value = _issue(series.where(is_bad("mwh")).join(scenario_ids, "scenario_id", "left_semi"),
                       "bad_value", source="source", slot="slot")
    return _union([no_demand, mismatch, bad_slots, bad_value])


def check_batteries(scenario_ids: DataFrame, fleet: DataFrame,
                    reject_empty: bool = False) -> DataFrame:
    """Battery rules: no_batteries, then every per-battery rule that applies.

    Level 0, negative capacity and levels outside 0..1 are not issues here
    (they make the scenario infeasible instead).  ``reject_empty`` also
    rejects a level of 0.
    """
    fleet = fleet.join(scenario_ids, "scenario_id", "left_semi")
    no_batteries = _issue(scenario_ids.join(fleet, "scenario_id", "left_anti"),
                          "no_batteries")
    level_bad = is_missing("initial_level")
    if reject_empty:
        level_bad = level_bad | (F.col("initial_level") == 0)
    rules = [
        ("bad_capacity", is_missing("capacity_mwh") | (F.col("capacity_mwh") == 0)),
        ("bad_level", level_bad),
        ("bad_charge_hours", is_missing("charge_hours") | ~(F.col("charge_hours") > 0)),
        ("bad_discharge_hours",
         is_missing("discharge_hours") | ~(F.col("discharge_hours") > 0)),
        ("bad_efficiency", is_missing("efficiency") | (F.col("efficiency") < 0)
         | (F.col("efficiency") > 1)),
    ]
    flagged = fleet.select(
        "scenario_id", "battery_id",
        F.explode(F.array_compact(F.array(
            *[F.when(cond, F.lit(rule)) for rule, cond in rules]))).alias("rule"))
    per_battery = flagged.select(
        "scenario_id", "rule", F.col("battery_id").cast("int"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("source", "string"), ("slot", "int"), ("observed", "double"),
           ("allowed", "double"))])
    return _union([no_batteries, per_battery])


def validate(scenarios: DataFrame, series: DataFrame, fleet: DataFrame,
             reject_empty: bool = False) -> DataFrame:
    """Every issue of every scenario in ``scenarios``, one row each."""
    ids = scenarios.select("scenario_id")
    return check_series(ids, series).unionByName(
        check_batteries(ids, fleet, reject_empty)).select(*ISSUE_COLUMNS)


def first_refusals(scenarios: DataFrame, series: DataFrame, fleet: DataFrame) -> DataFrame:
    """Per scenario the first input to mend: (scenario_id, refusal, battery_id), NULL when there is none.

    Series come first, then the fleet as a whole, then each battery in turn; an
    empty battery is refused, while gaps, bad readings and the efficiency are not.
    """
    ids = scenarios.select("scenario_id")
    lengths = series.groupBy("scenario_id", "role", "source").agg(F.count(F.lit(1)).alias("length"))
    demand, supply = F.col("role") == "demand", F.col("role") == "supply"
    # Lengths of all supplies equal the demand's when the least and the largest do.
    series_state = lengths.groupBy("scenario_id").agg(
        F.max(F.when(demand, F.col("length"))).alias("n"), F.min(F.when(supply, F.col("length"))).alias("least"),
        F.max(F.when(supply, F.col("length"))).alias("most"))
    rules = [("bad_capacity", is_missing("capacity_mwh") | (F.col("capacity_mwh") == 0)),
             ("bad_level", is_missing("initial_level") | (F.col("initial_level") == 0)),
             *[(f"bad_{x}", is_missing(x) | ~(F.col(x) > 0)) for x in ("charge_hours", "discharge_hours")]]
    refusal = F.coalesce(*[F.when(condition, F.lit(rule)) for rule, condition in rules])
    batteries = fleet.groupBy("scenario_id").agg(F.min(F.when(
        refusal.isNotNull(), F.struct(F.col("battery_id").cast("int").alias("battery_id"), refusal.alias("rule")))).alias("first"),
        F.lit(True).alias("has_fleet"))
    whole = (F.when(F.col("n").isNull(), "no_demand")
             .when((F.col("least") != F.col("n")) | (F.col("most") != F.col("n")), "length_mismatch")
             .when(F.col("has_fleet").isNull(), "no_batteries"))
    return (ids.join(series_state, "scenario_id", "left").join(batteries, "scenario_id", "left")
            .select("scenario_id", F.coalesce(whole, F.col("first.rule")).alias("refusal"),
                    F.when(whole.isNull(), F.col("first.battery_id")).alias("battery_id")))


# --- schedule audit -------------------------------------------------------

def audit_schedule(schedule: DataFrame, net: DataFrame, limits: DataFrame,
                   cap_final: bool = True) -> DataFrame:
    """One row per breach of the dispatch program's rules by a schedule.

    Rules: initial_energy, energy_balance, charge_power, discharge_power,
    one_mode, capacity, stored_energy, surplus_only (per slot, battery_id
    NULL) and domain.  A rule that needs a NULL value, limit or net demand is
    skipped.  ``cap_final=False`` exempts the closing energy from the capacity
    rule.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("scenario_id", "battery_id").orderBy("slot")
    s = (schedule
         .withColumn("next_start", F.lead("start_mwh").over(w))
         .withColumn("next_slot", F.lead("slot").over(w))
         .withColumn("last_slot", F.max("slot").over(
             Window.partitionBy("scenario_id", "battery_id")))
         .join(limits, ["scenario_id", "battery_id"], "left"))
    E, C = F.col("efficiency"), F.col("capacity_mwh")
    st, en = F.col("start_mwh"), F.col("end_mwh")
    ch, dis = F.col("charge_mwh"), F.col("discharge_mwh")
    cf, df_ = F.col("charge_flag"), F.col("discharge_flag")
    balance = st + E * ch - dis
    not_flag = lambda f: ~((f == 0) | (f == 1))
    checks = [
        ("initial_energy", (F.col("slot") == 0) & differs(st, F.col("initial_mwh")),
         st, F.col("initial_mwh")),
        ("energy_balance", differs(en, balance), en, balance),
        ("energy_balance", (F.col("next_slot") == F.col("slot") + 1)
         & differs(en, F.col("next_start")), en, F.col("next_start")),
        ("charge_power", exceeds(ch, F.col("max_charge_mw") * cf), ch,
         F.col("max_charge_mw") * cf),
        ("discharge_power", exceeds(dis, F.col("max_discharge_mw") * df_), dis,
         F.col("max_discharge_mw") * df_),
        ("one_mode", exceeds(cf + df_, F.lit(1.0)), cf + df_, F.lit(1.0)),
        ("capacity", exceeds(st, C), st, C),
        ("capacity", (F.lit(cap_final) | (F.col("slot") != F.col("last_slot")))
         & exceeds(en, C), en, C),
        ("stored_energy", exceeds(dis, st), dis, st),
        ("domain", st.isNull() | (st < 0), st, F.lit(0.0)),
        ("domain", en.isNull() | (en < 0), en, F.lit(0.0)),
        ("domain", ch.isNull() | (ch < 0), ch, F.lit(0.0)),
        ("domain", dis.isNull() | (dis < 0), dis, F.lit(0.0)),
        ("domain", not_flag(cf), cf, F.lit(1.0)),
        ("domain", not_flag(df_), df_, F.lit(1.0)),
    ]
    # One row per (rule, battery, slot): a rule with several conditions
    # reports the first that fails.
    by_rule: dict[str, list] = {}
    for rule, cond, obs, allw in checks:
        by_rule.setdefault(rule, []).append(
            F.when(F.coalesce(cond, F.lit(False)),
                   F.struct(F.lit(rule).alias("rule"),
                            obs.cast("double").alias("observed"),
                            allw.cast("double").alias("allowed"))))
    per_row = s.select(
        "scenario_id", "battery_id", "slot",
        F.explode(F.array_compact(F.array(*[F.coalesce(*conds) for conds in
                                            by_rule.values()]))).alias("b"))
    per_row = per_row.select("scenario_id", F.col("b.rule").alias("rule"),
                             F.col("battery_id").cast("int"), "slot",
                             F.col("b.observed").alias("observed"),
                             F.col("b.allowed").alias("allowed"))
    surplus = (schedule.groupBy("scenario_id", "slot")
               .agg(F.sum("charge_mwh").alias("charged"),
                    F.count(F.when(F.col("charge_mwh").isNull(), 1)).alias("n_null"))
               .where(F.col("n_null") == 0)
               .join(net, ["scenario_id", "slot"])
               .withColumn("room", positive_part(-F.col("net_mwh")))
               .where(exceeds(F.col("charged"), F.col("room")))
               .select("scenario_id", F.lit("surplus_only").alias("rule"),
                       F.lit(None).cast("int").alias("battery_id"), "slot",
                       F.col("charged").alias("observed"),
                       F.col("room").alias("allowed")))
    return per_row.unionByName(surplus)


# --- status ---------------------------------------------------------------

def status_expr(charge_flag="charge_flag", discharge_flag="discharge_flag"):
    """idle / charging / discharging / conflict from the two mode flags."""
    c, d = F.col(charge_flag), F.col(discharge_flag)
    return (F.when((c == 0) & (d == 0), "idle")
            .when((c > 0) & (d == 0), "charging")
            .when((c == 0) & (d > 0), "discharging")
            .otherwise("conflict"))


def status_mismatch(schedule: DataFrame) -> DataFrame:
    """Hours whose stored energy moves against the status, or a flag is on while flat."""
    s = schedule.where(F.col("end_mwh").isNotNull()).withColumn("status", status_expr())
    delta = F.col("end_mwh") - F.col("start_mwh")
    eps = tol(F.col("start_mwh"))
    up, down = delta > eps, delta < -eps
    status = F.col("status")
    contradiction = ((up & status.isin("idle", "discharging"))
                     | (down & status.isin("idle", "charging")))
    slack = ~up & ~down & ((F.col("charge_flag") > 0) | (F.col("discharge_flag") > 0))
    return (s.select("scenario_id", "battery_id", "slot", "status",
                     F.when(F.coalesce(contradiction, F.lit(False)), "contradiction")
                     .when(F.coalesce(slack, F.lit(False)), "slack_flag").alias("rule"))
            .where(F.col("rule").isNotNull())
            .select("scenario_id", "battery_id", "slot", "rule", "status"))
