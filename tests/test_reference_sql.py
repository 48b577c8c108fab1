"""Every Spark job with an independent DuckDB statement returns the same rows."""

import pytest

from compare import diff
from fletera import jobs
from fletera.plans import reference_sql

# Job computing each stated result.
JOBS = {
    "validate_extract": jobs.extract_violations,
    "dim_term_corrected": jobs.term_calendar_corrected,
    "fact_maintenance_corrected": jobs.maintenance_fact_corrected,
    "fact_trip_corrected": jobs.trip_fact_corrected,
    "task_deviation_corrected": jobs.task_deviation_corrected,
    "top_tasks_corrected": jobs.top_tasks_corrected,
    "top_materials_corrected": jobs.top_materials_corrected,
    "route_margin_by_term": jobs.route_margin_by_term,
    "fuel_per_100km_by_model": jobs.fuel_per_100km_by_model,
    "driver_activity": jobs.driver_activity,
    "schedule_slip_by_workshop": jobs.schedule_slip_by_workshop,
    "task_overrun_share": jobs.task_overrun_share,
    "mechanic_workload": jobs.mechanic_workload,
    "package_volume_by_route": jobs.package_volume_by_route,
    "material_spend_by_workshop": jobs.material_spend_by_workshop,
    "read_extract": jobs.raw_extract,
    "max_downtime_corrected": jobs.max_downtime_corrected,
    "maintenance_cost_corrected": jobs.maintenance_cost_corrected,
    "truck_profit_corrected": jobs.truck_profit_corrected,
    "route_price_history": jobs.route_price_history,
    "overlapping_trips": jobs.overlapping_trips,
    "approx_heavy_plates": jobs.approx_heavy_plates,
    "truck_utilization_by_term": jobs.truck_utilization_by_term,
    "quarantine_late_rows": jobs.quarantine_late_rows,
    "check_primary_keys": jobs.check_primary_keys,
    "extract_profile": jobs.extract_profile,
    "route_network_components": jobs.route_network_components,
    "shortest_route_km": jobs.shortest_route_km,
    "service_intervals": jobs.service_intervals,
    "workshop_capacity_by_week": jobs.workshop_capacity_by_week,
    "workshop_peak_load": jobs.workshop_peak_load,
    "price_planned_trips": jobs.priced_bookings,
    "truck_cost_by_age": jobs.truck_cost_by_age,
    "material_cost_drivers": jobs.material_cost_drivers,
    "route_network_components_weighted": jobs.route_network_by_year,
}


def test_every_statement_has_a_job():
    assert set(reference_sql.names()) <= set(JOBS)


# Statements whose results do not depend on a consistent extract, checked on
# the folder of small tables with nulls, repeated rows and repeated keys.
ODD_SAFE = [
    "truck_cost_by_age",
    "material_cost_drivers",
    "route_network_components_weighted",
    "workshop_peak_load",
    "price_planned_trips",
    "service_intervals",
    "workshop_capacity_by_week",
    "validate_extract",
    "fact_trip_corrected",
    "fact_maintenance_corrected",
    "maintenance_cost_corrected",
    "truck_profit_corrected",
    "route_margin_by_term",
    "driver_activity",
    "package_volume_by_route",
    "material_spend_by_workshop",
    "overlapping_trips",
    "truck_utilization_by_term",
    "quarantine_late_rows",
    "check_primary_keys",
    "extract_profile",
    "route_network_components",
    "shortest_route_km",
]
