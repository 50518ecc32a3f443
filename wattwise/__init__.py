"""wattwise: energy-storage dispatch as Spark jobs.

Hourly demand, any number of hourly supplies and a fleet of batteries make one
dispatch problem (a *scenario*).  Every function here takes and returns Spark
DataFrames keyed by ``scenario_id``, so one job handles a whole table of
scenarios: ingest and validate the inputs, net supplies off demand, find the
schedule that leaves the least demand unserved, audit schedules against their
physical limits and report on them.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
