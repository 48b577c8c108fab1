
from fletera.plans.checks import check_foreign_keys, check_not_null_model, check_primary_keys
from fletera.plans.normalize import NormalizedModel
from fletera.sources.extract import EXTRACT_NAMES, EXTRACT_SCHEMA
from golden import ROWS, driver, task_row, trip_row


def model_of(spark, rows):
    df = spark.createDataFrame([tuple(r.get(c) for c in EXTRACT_NAMES) for r in rows], EXTRACT_SCHEMA)
    return NormalizedModel(df, strict=False)


def test_checks_find_injected_violations(spark):
    # Made-up rows for the test: a trip without fuel, a task whose type is missing
    # (so its code never reaches the task table) and a driver number sent with
    # a second address.
    no_fuel = trip_row(1, "2020-06-01 08:00:00", "2020-06-01 09:00:00", None, 1)
    untyped = task_row("06-10", 1, "06-10", "06-11", "A")
    untyped.update({"TAREA_CODIGO": 9, "TIPO_TAREA": None})
    moved = trip_row(1, "2020-07-01 08:00:00", "2020-07-01 09:00:00", 3, 1)
    moved.update({**driver(1), "CHOFER_DIRECCION": "Otra calle"})
    model = model_of(spark, ROWS + [no_fuel, untyped, moved])

    nulls = {(r["table_name"], r["column_name"]): r["violations"] for r in check_not_null_model(model).collect()}
    assert nulls[("trip", "combustible_consumido")] == 1

    orphans = {(r["child_table"], r["column_name"], r["orphan_value"]): r["rows"] for r in check_foreign_keys(model).collect()}
    assert orphans == {("task_material", "tarea_id", 9): 1}

    keys = {(r["table_name"], r["key_value"]): r["copies"] for r in check_primary_keys(model).collect()}
    assert keys == {("employee", 101): 2}


def test_clean_rows_pass_every_check(spark):
    model = model_of(spark, ROWS)
    assert check_not_null_model(model).count() == 0
    assert check_foreign_keys(model).count() == 0
    assert check_primary_keys(model).count() == 0


