"""Battery inputs: typed forms, MW-rated batteries, and the merged fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.functions.numbers import leading_number

BATTERY_COLUMNS = ["scenario_id", "battery_id", "capacity_mwh", "initial_level",
                   "charge_hours", "discharge_hours", "efficiency"]

# Form field -> battery column.
FORM_FIELDS = {
    "capacity": "capacity_mwh",
    "level": "initial_level",
    "charge_hours": "charge_hours",
    "discharge_hours": "discharge_hours",
    "efficiency": "efficiency",
}


def parse_form_fields(forms: DataFrame) -> DataFrame:
    """Turn the five text fields of each form row into numbers (leading number)."""
    return forms.select("scenario_id", "battery_id",
                        *[leading_number(src).alias(dst)
                          for src, dst in FORM_FIELDS.items()],
                        "edited_at")


def latest_forms(forms: DataFrame) -> DataFrame:
    """The latest saved form per (scenario_id, battery_id), parsed to numbers."""
    latest = (forms.groupBy("scenario_id", "battery_id")
              .agg(F.max_by(F.struct(*FORM_FIELDS), "edited_at").alias("f")))
    return parse_form_fields(
        latest.select("scenario_id", "battery_id", "f.*",
                      F.lit(None).cast("timestamp_ntz").alias("edited_at"))
    ).drop("edited_at")


def durations_from_power(ratings: DataFrame) -> DataFrame:
    """Batteries rated in MW: each duration is capacity over the matching power.

    A NULL operand or a zero power gives a NULL duration.
    """
    return ratings.select(
        "scenario_id", "battery_id", "capacity_mwh", "initial_level",
        F.try_divide("capacity_mwh", F.nullif("max_charge_mw", F.lit(0.0)))
        .alias("charge_hours"),
        F.try_divide("capacity_mwh", F.nullif("max_discharge_mw", F.lit(0.0)))
        .alias("discharge_hours"),
        "efficiency")


def fleet_table(forms: DataFrame, ratings: DataFrame) -> DataFrame:
    """One battery table from typed forms (origin 'form') and ratings (origin 'rating').

    The two inputs cover different scenarios; nothing is checked or dropped.
    Ratings are deduplicated on their key, since equal keys are copies.
    """
    rated = durations_from_power(ratings.dropDuplicates(["scenario_id", "battery_id"]))
    return (latest_forms(forms).withColumn("origin", F.lit("form"))
            .unionByName(rated.withColumn("origin", F.lit("rating"))))
