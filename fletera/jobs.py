"""Entry points: one function per query, each taking (spark, data_dir).

``data_dir`` is a folder holding ``fleet_extract.parquet`` (and, for the jobs
that need them, ``fleet_extract_late.parquet`` and
``task_material_usage.parquet``).  Each function builds its result from those
tables and returns a DataFrame; jobs that write tables put them in a
warehouse under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletera.plans import analytics as A
from fletera.plans import approx as AP
from fletera.plans import checks as CK
from fletera.plans import corrected as C
from fletera.plans import costs as CO
from fletera.plans import declared_types as DT
from fletera.plans import demand as DM
from fletera.plans import differences as DF
from fletera.plans import incremental as INC
from fletera.plans import late as L
from fletera.plans import models as MD
from fletera.plans import network as NW
from fletera.plans import normalize as N
from fletera.plans import planning as PL
from fletera.plans import reports as R
from fletera.plans import sharing as SH
from fletera.plans import validate as V
from fletera.plans import warehouse as W
from fletera.plans import workshops as WS
from fletera.plans.normalize import Materializer, NormalizedModel
from fletera.plans.normalize_corrected import FullMatchModel
from fletera.plans.pricing import price_planned_trips
from fletera.plans.star import Star
from fletera.session import configure, shared_root, warehouse_for
from fletera.sources.extract import (
    extract_path,
    late_extract_path,
    read_extract,
    read_planned_trips,
    read_usage,
    read_usage_history,
    read_workshop_entries,
    usage_path,
)
from fletera.sources.warehouse import Warehouse


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_extract(spark, extract_path(data_dir))


def _written(spark: SparkSession, data_dir: str) -> Materializer:
    """Write each table once, when it is first asked for, into a folder of this call alone.

    Later branches of the job read it back, and the next call sees the extract
    as it is then.
    """
    return Warehouse(spark, warehouse_for(spark, data_dir, "intermediate")).begin().write


def _model(spark: SparkSession, data_dir: str) -> NormalizedModel:
    return NormalizedModel(_extract(spark, data_dir), materialize=_written(spark, data_dir))


# Normalized tables that the two facts are computed from.
TRIPS = ["trip", "employee"]
MAINTENANCE = ["order_task", "task_material"]


def _star(spark: SparkSession, data_dir: str, tables: list[str]) -> Star:
    model = _model(spark, data_dir)
    W.build_tables(model, tables)
    return Star(model, materialize=_written(spark, data_dir))


# ------------------------------------------------------------------ raw extract


def raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract read with its declared 58-column schema, rows unchanged."""
    return _extract(spark, data_dir)


def extract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the model's rules in the extract, one row per rule."""
    return V.extract_violations(_extract(spark, data_dir))


# ------------------------------------------------------------------ normalized tables


def _present(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return N.PRESENTERS[table](_model(spark, data_dir))


def route_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "route")


def brand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "brand")


def package_type_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "package_type")


def order_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "order_status")


def material_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "material")


def task_type_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "task_type")


def truck_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "truck_model")


def truck_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "truck")


def workshop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "workshop")


def employee_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "employee")


def task_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "task")


def task_material_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "task_material")


def trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "trip")


def trip_package_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "trip_package")


def work_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "work_order")


def order_task_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _present(spark, data_dir, "order_task")


# ------------------------------------------------------------------ star (legacy rules)


def term_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms with a trip start; only the trucks of the model are built."""
    return _star(spark, data_dir, ["truck"]).dim_term


def order_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir, ["order_task"]).order_downtime()


def maintenance_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir, MAINTENANCE).fact_maintenance()


def trip_cost_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir, TRIPS).trip_costs()


def trip_revenue_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir, ["trip_package", *TRIPS]).trip_revenue()


def trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir, ["trip_package", *TRIPS]).fact_trip()


# ------------------------------------------------------------------ reports (legacy rules)


def max_downtime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.max_downtime(_star(spark, data_dir, ["order_task"]))


def maintenance_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.maintenance_cost(_star(spark, data_dir, MAINTENANCE))


def task_deviation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.task_deviation(_star(spark, data_dir, MAINTENANCE))


def top_tasks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_tasks(_star(spark, data_dir, MAINTENANCE))


def ranked_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.nth_material(_star(spark, data_dir, MAINTENANCE))


def top_materials_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_materials(_star(spark, data_dir, MAINTENANCE))


def truck_profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.truck_profit(_star(spark, data_dir, ["trip_package", *TRIPS, *MAINTENANCE]))


# ------------------------------------------------------------------ warehouse jobs


def _warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, warehouse_for(spark, data_dir))


def load_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, write the 17 normalized tables, return the load audit."""
    return W.load_model(_extract(spark, data_dir), _warehouse(spark, data_dir)).audit


def load_normalized_full_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like load_normalized, but every lookup matches its full natural tuple."""
    wh = Warehouse(spark, warehouse_for(spark, data_dir, "warehouse-full-match"))
    return W.load_model(_extract(spark, data_dir), wh, model_class=FullMatchModel).audit


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model, then write the star; returns the star audit."""
    wh = _warehouse(spark, data_dir)
    loaded = W.load_model(_extract(spark, data_dir), wh)
    return W.build_star(loaded.model, wh).audit


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize, build the star and publish the six reports; returns their row counts."""
    return W.refresh(_extract(spark, data_dir), _warehouse(spark, data_dir))


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_usage(spark, usage_path(data_dir))


def _late(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, late_extract_path(data_dir))


# ------------------------------------------------------------------ corrected facts and reports


def term_calendar_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dim_term_corrected(_extract(spark, data_dir))


def maintenance_fact_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fact_maintenance_corrected(_extract(spark, data_dir), _usage(spark, data_dir))


def trip_fact_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fact_trip_corrected(_extract(spark, data_dir))


def max_downtime_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.max_downtime_corrected(maintenance_fact_corrected(spark, data_dir))


def maintenance_cost_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.maintenance_cost_corrected(maintenance_fact_corrected(spark, data_dir))


def task_deviation_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.task_deviation_corrected(_extract(spark, data_dir))


def top_tasks_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_tasks_corrected(_extract(spark, data_dir))


def top_materials_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_materials_corrected(_extract(spark, data_dir), _usage(spark, data_dir))


def truck_profit_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.truck_profit_corrected(trip_fact_corrected(spark, data_dir), maintenance_fact_corrected(spark, data_dir))


# ------------------------------------------------------------------ analytics


def route_margin_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.route_margin_by_term(_extract(spark, data_dir))


def fuel_per_100km_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fuel_per_100km_by_model(_extract(spark, data_dir))


def driver_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.driver_activity(_extract(spark, data_dir))


def schedule_slip_by_workshop(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.schedule_slip_by_workshop(_extract(spark, data_dir))


def task_overrun_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.task_overrun_share(_extract(spark, data_dir))


def truck_utilization_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.truck_utilization_by_term(_extract(spark, data_dir))


def mechanic_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.mechanic_workload(_extract(spark, data_dir))


def package_volume_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.package_volume_by_route(_extract(spark, data_dir))


def material_spend_by_workshop(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.material_spend_by_workshop(_extract(spark, data_dir), _usage(spark, data_dir))


def route_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.route_price_history(_extract(spark, data_dir))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.overlapping_trips(_extract(spark, data_dir))


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.extract_profile(_extract(spark, data_dir))


# ------------------------------------------------------------------ approximate summaries


def approx_distinct_trips_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_distinct_trips_by_term(_extract(spark, data_dir))


def approx_trip_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_trip_hours_quantiles(_extract(spark, data_dir))


def approx_heavy_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_heavy_plates(_extract(spark, data_dir))


# ------------------------------------------------------------------ route network


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return NW.route_network_components(_extract(spark, data_dir))


def route_network_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return NW.route_network_by_year(_extract(spark, data_dir))


def shortest_route_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return NW.shortest_route_km(_extract(spark, data_dir))


# ------------------------------------------------------------------ models


def task_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.task_duration_model(_extract(spark, data_dir))


def trip_fuel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.trip_fuel_model(_extract(spark, data_dir))


# ------------------------------------------------------------------ checks on extract plus late batch


def _unvalidated_model(spark: SparkSession, data_dir: str) -> NormalizedModel:
    rows = _extract(spark, data_dir).unionByName(_late(spark, data_dir))
    return NormalizedModel(rows, materialize=_written(spark, data_dir), strict=False)


def check_not_null_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return CK.check_not_null_model(_unvalidated_model(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return CK.check_primary_keys(_unvalidated_model(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return CK.check_foreign_keys(_unvalidated_model(spark, data_dir))


# ------------------------------------------------------------------ late batches


def quarantine_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.quarantine(_extract(spark, data_dir), _late(spark, data_dir))


def merge_late_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, merge the late batch into it, return the updated load audit."""
    wh = _warehouse(spark, data_dir)
    extract = _extract(spark, data_dir)
    W.load_model(extract, wh)
    return W.merge_late(extract, _late(spark, data_dir), wh).audit


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract and its star, merge the late batch, rewrite only the touched terms."""
    wh = Warehouse(spark, warehouse_for(spark, data_dir, "warehouse-incremental"))
    extract = _extract(spark, data_dir)
    loaded = W.load_model(extract, wh)
    W.build_star(loaded.model, wh)
    return INC.refresh_star(extract, _late(spark, data_dir), wh)


# ------------------------------------------------------------------ planning


def empty_repositioning(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.empty_repositioning(_extract(spark, data_dir))


def service_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.service_intervals(_extract(spark, data_dir))


def workshop_capacity_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.workshop_capacity_by_week(_extract(spark, data_dir))


def check_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of both extracts, as stored, that the normalized model's types cannot hold."""
    configure(spark)
    paths = {"fleet_extract": extract_path(data_dir), "fleet_extract_late": late_extract_path(data_dir)}
    return DT.undeclared_values({name: spark.read.parquet(path) for name, path in paths.items()})


def priced_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_planned_trips(_extract(spark, data_dir), read_planned_trips(spark, data_dir))


# ------------------------------------------------------------------ how figures move


def late_batch_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms whose published figures the late batch changes, before and after."""
    extract = _extract(spark, data_dir)
    return DF.late_batch_restatement(extract, _late(spark, data_dir), _usage(spark, data_dir), _written(spark, data_dir))


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the legacy rules move each term's totals from the corrected ones."""
    star = _star(spark, data_dir, ["trip_package", *TRIPS, *MAINTENANCE])
    corrected = trip_fact_corrected(spark, data_dir), maintenance_fact_corrected(spark, data_dir)
    return DF.star_reconciliation(star.fact_trip(), star.fact_maintenance(), *corrected)


# ------------------------------------------------------------------ workshops


def workshop_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return WS.workshop_peak_load(_extract(spark, data_dir))


def workshop_trucks_by_term_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each workshop's trucks per term, then answer every run of terms from the sketches."""
    sketches = _written(spark, data_dir)(WS.served_trucks(_extract(spark, data_dir)), "served_trucks")
    return WS.trucks_by_term_run(sketches)


def materials_used_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return WS.materials_used_together(_extract(spark, data_dir), _written(spark, data_dir))


def merged_workshop_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return WS.merge_duplicate_workshops(read_workshop_entries(spark, data_dir), _written(spark, data_dir))


# ------------------------------------------------------------------ costs


def truck_cost_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.truck_cost_by_age(_extract(spark, data_dir), _usage(spark, data_dir))


def material_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.material_cost_drivers(_extract(spark, data_dir), read_usage_history(spark, data_dir))


def material_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return DM.material_demand_forecast(_extract(spark, data_dir), _usage(spark, data_dir), _written(spark, data_dir))


# ------------------------------------------------------------------ sharing


def pseudonymous_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract and its late batch without personal data and read the published table back."""
    extracts = {"fleet_extract": _extract(spark, data_dir), "fleet_extract_late": _late(spark, data_dir)}
    key = SH.secret_key(spark, f"{shared_root(spark)}/fletera-private/pseudonym-key")
    return _written(spark, data_dir)(SH.without_personal_data(extracts, key), "shared_extract")
