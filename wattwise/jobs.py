"""Every job by name, for the command line."""

from wattwise import streaming
from wattwise.plans import analysis, dispatch, exchange, feeds, ingest, schedules, solve

JOBS = {
    "ingest_series_points": ingest.ingest_series_points,
    "ingest_series_text": ingest.ingest_series_text,
    "ingest_load_files": ingest.ingest_load_files,
    "ingest_battery_forms": ingest.ingest_battery_forms,
    "build_fleet_table": ingest.build_fleet_table,
    "validate_scenarios": ingest.validate_scenarios,
    "repair_series": ingest.repair_series,
    "form_refusals": ingest.form_refusals,
    "solve_scenarios": solve.solve_scenarios,
    "solve_repaired_scenarios": solve.solve_repaired_scenarios,
    "dispatch_with_time_limits": solve.dispatch_with_time_limits,
    "solve_single_battery_sites": dispatch.solve_single_battery_sites,
    "dispatch_single": dispatch.dispatch_single,
    "dispatch_fleet": dispatch.dispatch_fleet,
    "fleet_bounds": dispatch.fleet_bounds,
    "capacity_sweep": dispatch.capacity_sweep,
    "minimum_capacity_for_target": dispatch.minimum_capacity_for_target,
    "first_unserved_hour": dispatch.first_unserved_hour,
    "longest_shortage_run": dispatch.longest_shortage_run,
    "daily_unserved": dispatch.daily_unserved,
    "hour_of_day_profile": dispatch.hour_of_day_profile,
    "net_demand": analysis.net_demand,
    "market_position": analysis.market_position,
    "battery_limits": analysis.battery_limits,
    "fleet_summary": analysis.fleet_summary,
    "peak_net_demand": analysis.peak_net_demand,
    "net_demand_by_day": analysis.net_demand_by_day,
    "net_demand_quantiles": analysis.net_demand_quantiles,
    "unserved_without_storage": analysis.unserved_without_storage,
    "storage_benefit": analysis.storage_benefit,
    "top_unserved_scenarios": analysis.top_unserved_scenarios,
    "solve_status_summary": analysis.solve_status_summary,
    "site_summary": analysis.site_summary,
    "scenario_inventory": analysis.scenario_inventory,
    "unserved_distribution": analysis.unserved_distribution,
    "battery_marginal_value": analysis.battery_marginal_value,
    "battery_status": schedules.battery_status,
    "power_history": schedules.power_history,
    "energy_history": schedules.energy_history,
    "served_energy": schedules.served_energy,
    "service_class": schedules.service_class,
    "service_level_summary": schedules.service_level_summary,
    "curtailed_surplus": schedules.curtailed_surplus,
    "status_runs": schedules.status_runs,
    "status_mismatch": schedules.status_mismatch,
    "unserved_by_hour": schedules.unserved_by_hour,
    "unserved_total": schedules.unserved_total,
    "battery_utilization": schedules.battery_utilization,
    "fleet_stored_energy": schedules.fleet_stored_energy,
    "audit_imported_schedules": schedules.audit_imported_schedules,
    "publish_reports": schedules.publish_reports,
    "optimal_schedule_reports": schedules.optimal_schedule_reports,
    "import_solver_results": exchange.import_solver_results,
    "export_solution_documents": exchange.export_solution_documents,
    "solution_consistency": exchange.solution_consistency,
    "schedule_regret": exchange.schedule_regret,
    "late_readings": feeds.late_readings,
    "reading_gaps": feeds.reading_gaps,
    "reading_revisions": feeds.reading_revisions,
    "near_duplicate_sources": feeds.near_duplicate_sources,
    "stream_series_points": streaming.stream_series_points,
    "stream_net_demand": streaming.stream_net_demand,
    "stream_reading_issues": streaming.stream_reading_issues,
    "stream_battery_edits": streaming.stream_battery_edits,
    "stream_single_dispatch": streaming.stream_single_dispatch,
}
