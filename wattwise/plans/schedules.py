"""Jobs over stored schedules (plans made by other tools, or our own)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattwise.operators import reports as R
from wattwise.operators.checks import audit_schedule, status_mismatch as _status_mismatch
from wattwise.operators.limits import battery_limits
from wattwise.operators.netting import net_demand
from wattwise.plans.common import write_table
from wattwise.session import new_work_dir
from wattwise.sources.batteries import fleet_table
from wattwise.sources.series import latest_readings
from wattwise.sources.tables import Tables


class ScheduleInputs:
    """A stored schedule with the net demand and fleet it is judged against."""

    def __init__(self, spark: SparkSession, data_dir: str):
        t = Tables(spark, data_dir)
        self.tables = t
        self.schedule = R.distinct_schedule(t.imported_schedules)
        self._net = None
        self._fleet = None

    @property
    def net(self) -> DataFrame:
        if self._net is None:
            self._net = net_demand(latest_readings(self.tables.series_points).drop("received_at"))
        return self._net

    @property
    def fleet(self) -> DataFrame:
        if self._fleet is None:
            self._fleet = fleet_table(self.tables.battery_forms, self.tables.battery_ratings)
        return self._fleet


def battery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each battery-hour labelled idle, charging, discharging or conflict."""
    return R.battery_status(ScheduleInputs(spark, data_dir).schedule)


def power_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed grid-side power of every battery per hour ending."""
    return R.power_history(ScheduleInputs(spark, data_dir).schedule)


def energy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored energy of every battery at each instant, with its share of capacity."""
    s = ScheduleInputs(spark, data_dir)
    return R.energy_history(s.schedule, s.fleet).drop("capacity_mwh")


def served_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each battery's hourly contribution beside the fleet totals and net demand."""
    s = ScheduleInputs(spark, data_dir)
    return R.served_energy(s.schedule, s.net)


def service_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scheduled hour classified by fleet total against shortage or surplus."""
    s = ScheduleInputs(spark, data_dir)
    return R.service_class(R.fleet_totals(s.schedule, s.net))


def service_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and energy gap per scenario and service class."""
    s = ScheduleInputs(spark, data_dir)
    return R.service_level_summary(R.service_class(R.fleet_totals(s.schedule, s.net)))


def curtailed_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus a schedule left unused, per scenario."""
    s = ScheduleInputs(spark, data_dir)
    return R.curtailed_surplus(R.fleet_totals(s.schedule, s.net))


def status_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating periods of each battery: runs of equal mode flags."""
    return R.status_runs(ScheduleInputs(spark, data_dir).schedule)


def status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours where stored energy moves against the status, or a flag is on while flat."""
    return _status_mismatch(ScheduleInputs(spark, data_dir).schedule)


def unserved_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand left unserved per hour after the schedule's deliveries."""
    s = ScheduleInputs(spark, data_dir)
    return R.unserved_by_hour(s.schedule, s.net)


def unserved_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dispatch objective evaluated on each stored schedule."""
    s = ScheduleInputs(spark, data_dir)
    return R.unserved_total(R.unserved_by_hour(s.schedule, s.net))


def battery_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy through each battery, losses, cycles and hours per mode."""
    s = ScheduleInputs(spark, data_dir)
    return R.battery_utilization(s.schedule, s.fleet)


def fleet_stored_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy held by each fleet at each instant, and its share of capacity."""
    s = ScheduleInputs(spark, data_dir)
    return R.fleet_stored_energy(R.energy_history(s.schedule, s.fleet))


def audit_imported_schedules(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Every breach of the physical rules by the imported schedules."""
    s = ScheduleInputs(spark, data_dir)
    breaches = audit_schedule(s.schedule, s.net, battery_limits(s.fleet))
    return write_table(breaches, "breaches", out_dir)


def _publish(spark, schedule, fleet, net, root):
    views = {
        "energy_history": R.energy_history(schedule, fleet).drop("capacity_mwh"),
        "power_history": R.power_history(schedule),
        "served_energy": R.served_energy(schedule, net),
        "status_runs": R.status_runs(schedule),
    }
    rows = []
    for name, df in views.items():
        path = f"{root}/{name}"
        written = write_table(df, name, path)
        rows.append((name, path, written.count()))
    return spark.createDataFrame(rows, "view string, path string, rows long")


def publish_reports(spark: SparkSession, data_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Write the four report views of the stored schedules; return an index of them.

    Views: stored energy (energy_history), power (power_history), served
    energy (served_energy) and operating periods (status_runs).  Each is
    written as a Parquet table under ``out_dir``; the result lists each view
    with its path and row count.
    """
    s = ScheduleInputs(spark, data_dir)
    root = out_dir or new_work_dir(spark, "reports")
    return _publish(spark, s.schedule, s.fleet, s.net, root)


def optimal_schedule_reports(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None,
                             solve_dir: str | None = None) -> DataFrame:
    """The four report views of the optimal schedules the solve job found.

    Solves every valid scenario, then writes stored energy, power, served
    energy (against the validated net demand of all channels) and operating
    periods of the stored optimal schedules; returns the index of the views.
    """
    from wattwise.plans.solve import solve
    run = solve(spark, data_dir, out_dir=solve_dir)
    fleet = ScheduleInputs(spark, data_dir).fleet
    net = spark.read.parquet(f"{run.prepared}/net").drop("bucket")
    root = out_dir or new_work_dir(spark, "optimal_reports")
    return _publish(spark, run.schedule(spark), fleet, net, root)
