"""A twelve-row extract whose facts are worked out by hand.

Everything here is made up for the tests: one truck, one route priced 1000,
one package type priced 50, two drivers, one mechanic, two tasks.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fletera.sources.extract import EXTRACT_NAMES, EXTRACT_SCHEMA, USAGE_SCHEMA

D = Decimal


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


TRUCK = {
    "CAMION_PATENTE": "AB123CD",
    "CAMION_NRO_CHASIS": "CH1",
    "CAMION_NRO_MOTOR": "MO1",
    "CAMION_FECHA_ALTA": t("2015-01-01 00:00:00"),
    "MODELO_CAMION": "Modelo X",
    "MODELO_CAPACIDAD_TANQUE": 300,
    "MODELO_CAPACIDAD_CARGA": 9000,
    "MODELO_VELOCIDAD_MAX": 120,
    "MARCA_CAMION_MARCA": "Marca Y",
}

ROUTE = {
    "RECORRIDO_CIUDAD_ORIGEN": "Origen",
    "RECORRIDO_CIUDAD_DESTINO": "Destino",
    "RECORRIDO_PRECIO": D("1000.00"),
    "RECORRIDO_KM": 100,
}


def driver(n: int) -> dict:
    born, rate = {1: ("1990-12-31", "10.00"), 2: ("1960-06-01", "20.00")}[n]
    return {
        "CHOFER_NRO_LEGAJO": 100 + n,
        "CHOFER_NOMBRE": f"Nombre{n}",
        "CHOFER_APELLIDO": f"Apellido{n}",
        "CHOFER_DNI": D(n),
        "CHOFER_DIRECCION": "Calle 1",
        "CHOFER_TELEFONO": 5550000 + n,
        "CHOFER_MAIL": f"chofer{n}@example.com",
        "CHOFER_FECHA_NAC": t(f"{born} 00:00:00"),
        "CHOFER_COSTO_HORA": D(rate),
    }


PACKAGE = {
    "PAQUETE_DESCRIPCION": "Caja",
    "PAQUETE_PESO_MAX": D("10.00"),
    "PAQUETE_ALTO_MAX": D("1.00"),
    "PAQUETE_ANCHO_MAX": D("1.00"),
    "PAQUETE_LARGO_MAX": D("1.00"),
    "PAQUETE_PRECIO": D("50.00"),
}


def trip_row(drv: int, start: str, end: str, fuel: int, qty: int | None) -> dict:
    row = {**TRUCK, **ROUTE, **driver(drv)}
    row.update({"VIAJE_FECHA_INICIO": t(start), "VIAJE_FECHA_FIN": t(end), "VIAJE_CONSUMO_COMBUSTIBLE": fuel})
    if qty is not None:
        row.update(PACKAGE)
        row["PAQUETE_CANTIDAD"] = qty
    return row


WORKSHOP = {
    "TALLER_NOMBRE": "Taller Z",
    "TALLER_DIRECCION": "Av 2",
    "TALLER_CIUDAD": "Ciudad",
    "TALLER_MAIL": "taller@example.com",
    "TALLER_TELEFONO": D(44),
}

MECHANIC = {
    "MECANICO_NRO_LEGAJO": 300,
    "MECANICO_NOMBRE": "Mec",
    "MECANICO_APELLIDO": "Anico",
    "MECANICO_DNI": D(3),
    "MECANICO_DIRECCION": "Calle 3",
    "MECANICO_TELEFONO": 5553,
    "MECANICO_MAIL": "mec@example.com",
    "MECANICO_FECHA_NAC": t("1980-01-01 00:00:00"),
    "MECANICO_COSTO_HORA": D("5.00"),
}

TASKS = {1: ("Cambio de filtro", 2), 2: ("Ajuste", 1)}
MATERIALS = {"A": D("7.00"), "B": D("3.00")}


def task_row(order: str, task: int, start: str, end: str, material: str) -> dict:
    desc, est = TASKS[task]
    row = {**TRUCK, **WORKSHOP, **MECHANIC}
    row.update(
        {
            "ORDEN_TRABAJO_FECHA": t(f"2020-{order} 00:00:00"),
            "ORDEN_TRABAJO_ESTADO": "Finalizada",
            "TAREA_CODIGO": task,
            "TAREA_DESCRIPCION": desc,
            "TAREA_TIEMPO_ESTIMADO": est,
            "TIPO_TAREA": "Preventiva",
            "TAREA_FECHA_INICIO_PLANIFICADO": t(f"2020-{start} 00:00:00"),
            "TAREA_FECHA_INICIO": t(f"2020-{start} 00:00:00"),
            "TAREA_FECHA_FIN": t(f"2020-{end} 00:00:00"),
            "MATERIAL_COD": f"MAT{material}",
            "MATERIAL_DESCRIPCION": f"Material {material}",
            "MATERIAL_PRECIO": MATERIALS[material],
        }
    )
    return row


ROWS = [
    trip_row(1, "2020-01-10 08:59:00", "2020-01-10 11:01:00", 10, 2),
    trip_row(1, "2020-01-10 08:59:00", "2020-01-10 11:01:00", 10, 1),
    trip_row(1, "2020-02-01 00:00:00", "2020-02-02 00:00:00", 20, 4),
    trip_row(1, "2020-04-30 06:00:00", "2020-04-30 10:00:00", 5, 1),
    trip_row(2, "2020-03-01 00:00:00", "2020-03-01 05:00:00", 5, 1),
    trip_row(1, "2020-05-02 00:00:00", "2020-05-02 02:00:00", 1, None),
    task_row("02-10", 1, "02-10", "02-13", "A"),
    task_row("02-10", 1, "02-10", "02-13", "B"),
    task_row("02-10", 2, "02-13", "02-14", "A"),
    task_row("03-10", 1, "03-10", "03-16", "A"),
    task_row("03-10", 1, "03-10", "03-16", "B"),
    task_row("09-10", 2, "09-10", "09-11", "A"),
]


def write_golden(spark, folder: str) -> str:
    rows = [tuple(r.get(c) for c in EXTRACT_NAMES) for r in ROWS]
    spark.createDataFrame(rows, EXTRACT_SCHEMA).coalesce(1).write.parquet(f"{folder}/fleet_extract.parquet")
    spark.createDataFrame([], USAGE_SCHEMA).write.parquet(f"{folder}/task_material_usage.parquet")
    return folder
