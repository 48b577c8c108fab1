"""Every normalized table of a small extract, compared with rows written out by hand.

All rows are made up for the tests.  One truck appears under two brands, its
route was priced anew, a material has two prices, two tasks share a
description, and two workshops took an order at the same time.
"""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from fletera import jobs
from fletera.sources.extract import EXTRACT_NAMES, EXTRACT_SCHEMA
from golden import MECHANIC, driver, t, task_row, trip_row

OTHER_BRAND = {"MARCA_CAMION_MARCA": "Marca W"}
OTHER_WORKSHOP = {"TALLER_NOMBRE": "Taller Q", "TALLER_MAIL": "otro@example.com", "TALLER_DIRECCION": "Av 9"}
NAMESAKE = {"TAREA_CODIGO": 3, "TIPO_TAREA": "Correctiva", "TAREA_TIEMPO_ESTIMADO": 4}
FIRST = ("2020-01-10 08:00:00", "2020-01-10 10:00:00")
SECOND = ("2020-02-01 00:00:00", "2020-02-01 05:00:00")

ROWS = [
    trip_row(1, *FIRST, 10, 2),
    trip_row(1, *FIRST, 10, 1),
    trip_row(2, *SECOND, 5, None) | OTHER_BRAND | {"RECORRIDO_PRECIO": D("1200.00")},
    # Without a destination there is no route and so no trip.
    trip_row(2, "2020-03-01 00:00:00", "2020-03-02 00:00:00", 7, 1) | {"RECORRIDO_CIUDAD_DESTINO": None},
    task_row("02-10", 1, "02-10", "02-13", "A") | {"MATERIAL_DESCRIPCION": "Filtro 7"},
    task_row("02-10", 1, "02-10", "02-13", "A") | {"MATERIAL_DESCRIPCION": "Filtro 8", "MATERIAL_PRECIO": D("9.00")},
    task_row("02-10", 1, "02-11", "02-12", "B") | NAMESAKE | OTHER_WORKSHOP | {"ORDEN_TRABAJO_ESTADO": "Abierta"},
]

CITIES = ("Origen", "Destino")
ROUTES = [(*CITIES, D("1000.00"), 100), (*CITIES, D("1200.00"), 100)]
BRANDS = ["Marca W", "Marca Y"]
SPEC = ("Modelo X", 300, 9000, 120)
BOX = ("Caja", D("10.00"), D("1.00"), D("1.00"), D("1.00"), D("50.00"))
WORKSHOPS = [
    ("Taller Z", "Av 2", "Ciudad", "taller@example.com", D(44)),
    ("Taller Q", "Av 9", "Ciudad", "otro@example.com", D(44)),
]
# Each trip meets both routes of its cities and both trucks of its plate.
TRIPS = [
    (t(start), t(end), fuel, price, number, *route, "AB123CD", "Modelo X", brand)
    for (start, end), fuel, price, number in [(FIRST, 10, D("1000.00"), 101), (SECOND, 5, D("1200.00"), 102)]
    for route in ROUTES
    for brand in BRANDS
]
DAY = lambda n: dt.datetime(2020, 2, n)
ORDERS = [
    (DAY(10), status, "AB123CD", "Modelo X", brand, *workshop)
    for status, workshop in zip(["Finalizada", "Abierta"], WORKSHOPS)
    for brand in BRANDS
]

EXPECTED = {
    "route": (jobs.route_table, ROUTES),
    "brand": (jobs.brand_table, [(b,) for b in BRANDS]),
    "package_type": (jobs.package_type_table, [BOX]),
    "order_status": (jobs.order_status_table, [("Abierta",), ("Finalizada",)]),
    # One trailing digit goes before repeats do; the space before it stays.
    "material": (
        jobs.material_table,
        [("MATA", "Filtro ", D("7.00")), ("MATA", "Filtro ", D("9.00")), ("MATB", "Material B", D("3.00"))],
    ),
    "task_type": (jobs.task_type_table, [("Correctiva",), ("Preventiva",)]),
    "truck_model": (jobs.truck_model_table, [(*SPEC, b) for b in BRANDS]),
    "truck": (
        jobs.truck_table,
        [("CH1", "MO1", t("2015-01-01 00:00:00"), "AB123CD", "Modelo X", b) for b in BRANDS],
    ),
    "workshop": (jobs.workshop_table, WORKSHOPS),
    "task_material": (
        jobs.task_material_table,
        [
            (1, "MATA", "Filtro ", D("7.00"), None),
            (1, "MATA", "Filtro ", D("9.00"), None),
            (3, "MATB", "Material B", D("3.00"), None),
        ],
    ),
    "trip": (jobs.trip_table, TRIPS),
    "trip_package": (jobs.trip_package_table, [(*trip, *BOX, D("50.00"), 3) for trip in TRIPS[:4]]),
    "work_order": (jobs.work_order_table, ORDERS),
    # Executions meet every order of their time and plate and every task of their description.
    "order_task": (
        jobs.order_task_table,
        [
            (DAY(start), DAY(start), DAY(end), *order, task, 300)
            for start, end in [(10, 13), (11, 12)]
            for order in ORDERS
            for task in (1, 3)
        ],
    ),
}


def write(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data = [tuple(r.get(c) for c in EXTRACT_NAMES) for r in rows]
    spark.createDataFrame(data, EXTRACT_SCHEMA).coalesce(1).write.parquet(f"{folder}/fleet_extract.parquet")
    return folder


@pytest.fixture(scope="module")
def extract(spark):
    return write(spark, ROWS)


@pytest.mark.parametrize("table", EXPECTED)
def test_table(spark, extract, table):
    job, expected = EXPECTED[table]
    found = job(spark, extract)
    keys = [r["id"] for r in found.select("id").collect()]
    assert len(set(keys)) == len(keys) and None not in keys
    assert sorted(map(tuple, found.drop("id").collect()), key=repr) == sorted(expected, key=repr)


def test_tasks_keep_their_codes(spark, extract):
    assert sorted(map(tuple, jobs.task_table(spark, extract).collect())) == [
        (1, "Cambio de filtro", "Preventiva", 2),
        (3, "Cambio de filtro", "Correctiva", 4),
    ]


def test_employees_keep_their_numbers(spark, extract):
    found = {r["legajo"]: r.asDict() for r in jobs.employee_table(spark, extract).collect()}
    assert {n: r["tipo"] for n, r in found.items()} == {101: "CHOFER", 102: "CHOFER", 300: "MECANICO"}
    for number, row, role in [(101, driver(1), "CHOFER"), (300, MECHANIC, "MECANICO")]:
        given = [v for c, v in row.items() if c.startswith(role)]
        assert sorted(map(repr, given)) == sorted(repr(v) for c, v in found[number].items() if c != "tipo")


def test_full_matches_multiply_nothing(spark, extract):
    audit = {r["table_name"]: r["row_count"] for r in jobs.load_normalized_full_match(spark, extract).collect()}
    assert (audit["trip"], audit["trip_package"], audit["work_order"], audit["order_task"]) == (2, 1, 2, 2)


@pytest.mark.parametrize(
    ("job", "changed", "named"),
    [
        (jobs.employee_table, trip_row(1, *SECOND, 5, None) | {"CHOFER_MAIL": "nuevo@example.com"}, "employee"),
        (jobs.employee_table, task_row("02-12", 1, "02-12", "02-13", "A") | {"MECANICO_NRO_LEGAJO": 101}, "employee"),
        (jobs.task_table, task_row("02-12", 1, "02-12", "02-13", "A") | {"TAREA_TIEMPO_ESTIMADO": 9}, "task"),
    ],
)
def test_contradicting_keys_fail_naming_the_table(spark, job, changed, named):
    with pytest.raises(Exception, match=named):
        job(spark, write(spark, [*ROWS, changed])).collect()


def test_terms_are_those_of_loaded_trips(spark):
    astray = trip_row(2, "2021-06-01 00:00:00", "2021-06-02 00:00:00", 7, 1) | {"RECORRIDO_CIUDAD_DESTINO": None}
    later = trip_row(2, "2020-09-01 00:00:00", "2020-09-02 00:00:00", 7, 1)
    terms = jobs.term_calendar(spark, write(spark, [*ROWS, astray, later])).select("anio", "cuatrimestre").collect()
    assert sorted(map(tuple, terms)) == [(2020, "1Q"), (2020, "3Q")]
