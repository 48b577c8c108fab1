import tempfile
from decimal import Decimal

import pytest

from fletera import jobs
from golden import write_golden

D = Decimal


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_model_row_counts(spark, golden):
    audit = counts(jobs.load_normalized(spark, golden))
    assert audit["trip"] == 5
    assert audit["trip_package"] == 4
    assert audit["work_order"] == 3
    assert audit["order_task"] == 4
    assert audit["task_material"] == 3
    assert audit["employee_driver"] == 2 and audit["employee_mechanic"] == 1
    assert jobs.term_calendar(spark, golden).count() == 2


def test_order_downtime(spark, golden):
    got = sorted(r["dias"] for r in jobs.order_downtime(spark, golden).collect())
    assert got == [4, 6]


def test_maintenance_fact(spark, golden):
    rows = {r["tarea_id"]: r for r in jobs.maintenance_fact(spark, golden).collect()}
    assert rows[1]["costo"] == D("720.00") and rows[1]["desvio_promedio"] == D("-2.00")
    assert rows[2]["costo"] == D("40.00") and rows[2]["desvio_promedio"] == D("0.00")
    assert rows[1]["camion_dias_sin_servicio"] == 6 and rows[2]["camion_dias_sin_servicio"] == 6


def test_trip_fact(spark, golden):
    rows = {r["cuatrimestre"]: r for r in jobs.trip_fact(spark, golden).collect()}
    assert rows["1Q"]["facturacion_total"] == D("1350.00")
    assert rows["1Q"]["costo_chofer"] == D("270.00") and rows["1Q"]["costo_combustible"] == D("3000.00")
    assert rows["2Q"]["facturacion_total"] == D("0.00")
    assert rows["2Q"]["costo_chofer"] == D("20.00") and rows["2Q"]["costo_combustible"] == D("100.00")


def test_reports(spark, golden):
    assert [tuple(r) for r in jobs.max_downtime_report(spark, golden).collect()] == [("AB123CD", "1Q", 6)]
    assert [r["costo"] for r in jobs.maintenance_cost_report(spark, golden).collect()] == [D("760.00")]
    dev = {r["tarea"]: r["desvio_promedio"] for r in jobs.task_deviation_report(spark, golden).collect()}
    assert dev == {"Cambio de filtro": D("-2.000000"), "Ajuste": D("0.000000")}
    top = jobs.top_tasks_report(spark, golden).first()
    assert (top["task_1"], top["task_2"], top["task_3"]) == (1, 2, None)
    mats = jobs.top_materials_report(spark, golden).first()
    assert (mats["material_1"], mats["material_2"], mats["material_3"]) == ("MATA", "MATB", None)
    assert [r["ganancia"] for r in jobs.truck_profit_report(spark, golden).collect()] == [D("-5600.00")]


def test_star_audit_counts_revenue_updates(spark, golden):
    audit = counts(jobs.load_star(spark, golden))
    assert audit["fact_trip"] == 1
    assert audit["dim_term"] == 2 and audit["dim_age_band"] == 3


def test_corrected_profit(spark, golden):
    row = jobs.truck_profit_corrected(spark, golden).first()
    assert row["ingresos"] == D("5450.00")
    assert row["costos"] == D("430.00") + D("4100.00") + D("440.00") + D("34.00")
    assert row["ganancia"] == D("446.00")
