"""Explicit schemas of the landed tables and of the tables the jobs produce."""

from pyspark.sql import types as T

L, I, D, S, TS, B = (T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.StringType(), T.TimestampNTZType(), T.BooleanType())


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed inputs.
SCENARIOS = _schema(("scenario_id", L), ("site_code", S), ("title", S),
                    ("starts_at", TS), ("time_limit_s", D), ("created_at", TS))
SERIES_POINTS = _schema(("scenario_id", L), ("role", S), ("source", S),
                        ("slot", I), ("mwh", D), ("received_at", TS))
SERIES_TEXT = _schema(("scenario_id", L), ("role", S), ("source", S),
                      ("text", S), ("entered_at", TS))
LOAD_FILES = _schema(("file_id", L), ("scenario_id", L), ("path", S),
                     ("demand_column", S), ("content", S), ("uploaded_at", TS))
BATTERY_FORMS = _schema(("scenario_id", L), ("battery_id", I), ("capacity", S),
                        ("level", S), ("charge_hours", S),
                        ("discharge_hours", S), ("efficiency", S),
                        ("edited_at", TS))
BATTERY_RATINGS = _schema(("scenario_id", L), ("battery_id", I),
                          ("capacity_mwh", D), ("initial_level", D),
                          ("max_charge_mw", D), ("max_discharge_mw", D),
                          ("efficiency", D))
SCHEDULE = _schema(("scenario_id", L), ("battery_id", I), ("slot", I),
                   ("start_mwh", D), ("end_mwh", D), ("charge_mwh", D),
                   ("discharge_mwh", D), ("charge_flag", D),
                   ("discharge_flag", D))
SOLUTIONS = _schema(("scenario_id", L), ("json", S), ("solved_at", TS))

LANDED = {
    "scenarios": SCENARIOS,
    "series_points": SERIES_POINTS,
    "series_text": SERIES_TEXT,
    "load_files": LOAD_FILES,
    "battery_forms": BATTERY_FORMS,
    "battery_ratings": BATTERY_RATINGS,
    "imported_schedules": SCHEDULE,
    "solutions": SOLUTIONS,
}

# Produced tables.
SERIES = _schema(("scenario_id", L), ("role", S), ("source", S), ("slot", I),
                 ("mwh", D))
BATTERIES = _schema(("scenario_id", L), ("battery_id", I), ("capacity_mwh", D),
                    ("initial_level", D), ("charge_hours", D),
                    ("discharge_hours", D), ("efficiency", D))
ISSUES = _schema(("scenario_id", L), ("rule", S), ("battery_id", I),
                 ("source", S), ("slot", I), ("observed", D), ("allowed", D))

# Tables that later runs bring up to date.
KEPT_OUTCOME = _schema(("scenario_id", L), ("status", S), ("unserved_mwh", D), ("n_slots", I),
                       ("n_batteries", I), ("problem", T.DecimalType(38, 0)))
LOADED_FILES = _schema(("scenario_id", L), ("name", S), ("uploaded_at", TS), ("file_id", L))

SCHEDULE_COLUMNS = [f.name for f in SCHEDULE.fields]
