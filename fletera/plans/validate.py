"""Rules the normalized model declares, checked on raw extract rows.

The legacy warehouse declares NOT NULL end times, a 255-character limit on text (100 for
material codes) and a primary key on the employee number; a row breaking one
of them aborts its load half way.  Here the rules are checked before anything
is written, in one scan of the extract plus one aggregation per employee
number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fletera.functions.text import MATERIAL_CODE_LIMIT, TEXT_LIMIT
from fletera.operators.relational import extract_entity
from fletera.plans.normalize import EMPLOYEE_ATTRS
from fletera.sources.extract import EXTRACT_COLUMNS

RULES = ["trip_end_missing", "task_end_missing", "text_too_long", "employee_conflict"]

# The table a rule's violation belongs to, for error messages.
RULE_TABLE = {"trip_end_missing": "trip", "task_end_missing": "order_task", "employee_conflict": "employee"}

# The normalized table each text column of the extract is loaded into.
TEXT_COLUMN_TABLE = {
    "CAMION_PATENTE": "truck",
    "CAMION_NRO_CHASIS": "truck",
    "CAMION_NRO_MOTOR": "truck",
    "MODELO_CAMION": "truck_model",
    "MARCA_CAMION_MARCA": "brand",
    "RECORRIDO_CIUDAD_ORIGEN": "route",
    "RECORRIDO_CIUDAD_DESTINO": "route",
    "CHOFER_NOMBRE": "employee",
    "CHOFER_APELLIDO": "employee",
    "CHOFER_DIRECCION": "employee",
    "CHOFER_MAIL": "employee",
    "PAQUETE_DESCRIPCION": "package_type",
    "TALLER_NOMBRE": "workshop",
    "TALLER_DIRECCION": "workshop",
    "TALLER_CIUDAD": "workshop",
    "TALLER_MAIL": "workshop",
    "ORDEN_TRABAJO_ESTADO": "order_status",
    "TAREA_DESCRIPCION": "task",
    "TIPO_TAREA": "task_type",
    "MECANICO_NOMBRE": "employee",
    "MECANICO_APELLIDO": "employee",
    "MECANICO_DIRECCION": "employee",
    "MECANICO_MAIL": "employee",
    "MATERIAL_COD": "material",
    "MATERIAL_DESCRIPCION": "material",
}

TEXT_COLUMNS = [n for n, t in EXTRACT_COLUMNS if isinstance(t, T.StringType)]


def text_limit(column: str) -> int:
    return MATERIAL_CODE_LIMIT if column == "MATERIAL_COD" else TEXT_LIMIT


def trip_end_missing() -> Column:
    return F.col("VIAJE_FECHA_INICIO").isNotNull() & F.col("VIAJE_FECHA_FIN").isNull()


def task_end_missing() -> Column:
    return F.col("ORDEN_TRABAJO_FECHA").isNotNull() & (
        F.col("TAREA_FECHA_INICIO").isNull() | F.col("TAREA_FECHA_FIN").isNull()
    )


def column_too_long(column: str) -> Column:
    # A text has at least as many bytes as characters, and its bytes needn't be counted.
    limit = F.lit(text_limit(column))
    return F.coalesce((F.octet_length(column) > limit) & (F.char_length(column) > limit), F.lit(False))


def text_too_long() -> Column:
    return reduce(lambda a, b: a | b, [column_too_long(c) for c in TEXT_COLUMNS])


def employee_claims(m: DataFrame) -> DataFrame:
    """Each (number, tuple) of a driver or mechanic that the rows carry, once.

    The tuple is (role, name, surname, document, address, phone, mail, birth,
    rate).  Repeats go while the columns are still flat, before tuples are made.
    """

    def claims(prefix: str, role: str) -> DataFrame:
        cols = {"legajo": f"{prefix}_NRO_LEGAJO"} | {o: f"{prefix}_{s}" for o, s in EMPLOYEE_ATTRS}
        attrs = F.struct(F.lit(role).alias("tipo"), *[F.col(o) for o, _ in EMPLOYEE_ATTRS])
        return extract_entity(m, cols, [cols["legajo"]]).select("legajo", attrs.alias("attrs"))

    return claims("CHOFER", "driver").unionByName(claims("MECANICO", "mechanic"))


def employee_tuples(claims: DataFrame) -> DataFrame:
    """Per employee number: the smallest and largest tuple and whether they differ.

    Repeats of a tuple go first, by hashing on the map side, since Spark sorts
    its whole input for the min/max of tuples; two different tuples always give
    min != max.
    """
    return claims.distinct().groupBy("legajo").agg(F.min("attrs").alias("_lo"), F.max("attrs").alias("_hi")).withColumn(
        "conflict", ~F.col("_lo").eqNullSafe(F.col("_hi"))
    )


def extract_violations(m: DataFrame) -> DataFrame:
    """One row per rule with the number of violations (zero included)."""
    row_rules = m.agg(
        F.count_if(trip_end_missing()).alias("trip_end_missing"),
        F.count_if(task_end_missing()).alias("task_end_missing"),
        F.count_if(text_too_long()).alias("text_too_long"),
    )
    conflicts = employee_tuples(employee_claims(m)).agg(
        F.lit("employee_conflict").alias("rule"), F.count_if(F.col("conflict")).alias("violations")
    )
    row_names = [r for r in RULES if r != "employee_conflict"]
    stack = ", ".join(f"'{r}', `{r}`" for r in row_names)
    rows = row_rules.selectExpr(f"stack({len(row_names)}, {stack}) as (rule, violations)")
    return rows.unionByName(conflicts).select("rule", F.col("violations").cast("long").alias("violations"))


def too_long_tables(m: DataFrame) -> list[str]:
    """Names of the tables whose text columns hold an over-long value (one small job)."""
    row = m.agg(*[F.count_if(column_too_long(c)).alias(c) for c in TEXT_COLUMNS]).first()
    return sorted({TEXT_COLUMN_TABLE[c] for c in TEXT_COLUMNS if row[c]})


class ExtractRuleError(ValueError):
    """The extract breaks a rule of the normalized model; nothing was written."""


def require_valid(m: DataFrame) -> None:
    """Raise ExtractRuleError naming the affected tables if any rule is broken.

    Collects the four-row violation summary only.
    """
    counts = {r["rule"]: r["violations"] for r in extract_violations(m).collect()}
    tables: list[str] = []
    for rule in RULES:
        if counts.get(rule, 0) > 0:
            if rule == "text_too_long":
                tables.extend(too_long_tables(m))
            else:
                tables.append(RULE_TABLE[rule])
    if tables:
        detail = ", ".join(f"{r}={counts[r]}" for r in RULES if counts.get(r, 0) > 0)
        raise ExtractRuleError(f"load of table(s) {', '.join(dict.fromkeys(tables))} rejected: {detail}")
