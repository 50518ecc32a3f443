"""Structured Streaming jobs that keep the series and battery tables current."""

from wattwise.streaming.jobs import (stream_battery_edits, stream_net_demand,
                                     stream_reading_issues, stream_series_points,
                                     stream_single_dispatch)

__all__ = ["stream_battery_edits", "stream_net_demand", "stream_reading_issues",
           "stream_series_points", "stream_single_dispatch"]
