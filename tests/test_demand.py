"""The demand forecast against its own training data and against repeating the last month."""

from collections import Counter, defaultdict

from fletera import jobs
from fletera.plans.activity import EXECUTION_KEY


def units_by_month(spark, folder):
    """Units per material and month, counted execution by execution."""
    usage = defaultdict(lambda: None)
    for r in spark.read.parquet(f"{folder}/task_material_usage.parquet").collect():
        key = (r["task_code"], r["material_code"])
        usage[key] = max(filter(lambda q: q is not None, (usage[key], r["quantity"])), default=None)
    rows = jobs.raw_extract(spark, folder).where("ORDEN_TRABAJO_FECHA is not null")
    units, months = Counter(), set()
    for r in rows.select(*EXECUTION_KEY, "MATERIAL_COD").distinct().collect():
        month = r["ORDEN_TRABAJO_FECHA"].date().replace(day=1)
        months.add(month)
        if r["MATERIAL_COD"] is not None:
            known = usage[r["TAREA_CODIGO"], r["MATERIAL_COD"]]
            units[r["MATERIAL_COD"], month] += 1 if known is None else known
    return units, sorted(months)


def test_forecast_beats_the_last_month(spark, medium):
    units, months = units_by_month(spark, medium)
    tested, trained = months[-3:], months[:-3]
    found = jobs.material_demand_forecast(spark, medium).collect()
    materials = {m for (m, month) in units if month in trained}
    assert {(r["material_codigo"], r["mes"]) for r in found} == {(m, t) for m in materials for t in tested}
    assert len(found) == len(materials) * len(tested)
    own = naive = 0
    for r in found:
        real = units[r["material_codigo"], r["mes"]]
        assert r["unidades_real"] == real
        own += (r["unidades_previstas"] - real) ** 2
        naive += (units[r["material_codigo"], trained[-1]] - real) ** 2
    assert own < naive


def test_too_few_months_give_no_rows(spark, medium, monkeypatch):
    monkeypatch.setattr("fletera.plans.demand.TEST_MONTHS", 1000)
    assert jobs.material_demand_forecast(spark, medium).collect() == []
