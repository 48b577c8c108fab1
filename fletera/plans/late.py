"""Late extract batches: quarantine, re-send detection and merge into a loaded model.

A late batch may re-send rows already loaded, carry rows that break the
model's rules, or bring new trips and orders of earlier terms.  Re-sends are
recognised by equality on all 58 columns (null equal to null) through one
anti join; rule breakers are set aside with the first rule they break; the
rest is added, repeats included.  The merged model equals a fresh load of the
union, and every entity already loaded keeps its id: new rows are matched to
the old table on their natural columns and only unmatched ones get new ids,
numbered above the ids in use.

Loaded tables only grow, so a merge builds table rows from the added extract
rows alone, and from those loaded ones that a new row of a lookup table
matches as well, such as the trips of a city pair that gets a second price.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fletera.operators.relational import KEY_ROW_BITS, assign_keys, unique_or_fail
from fletera.plans.normalize import DRIVER, EMPLOYEE_ATTRS, NormalizedModel
from fletera.plans.validate import (
    employee_claims,
    task_end_missing,
    text_too_long,
    trip_end_missing,
)
from fletera.sources.extract import EXTRACT_NAMES


def null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def without_rows(df: DataFrame, others: DataFrame) -> DataFrame:
    """Rows of ``df`` not identical (all extract columns, null equal to null) to any row of ``others``.

    Rows meet by their hash, so that one number is sorted and not 58 columns.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*EXTRACT_NAMES))
    found = others.select(F.xxhash64(*EXTRACT_NAMES).alias("_other_hash"), F.struct(*EXTRACT_NAMES).alias("_other"))
    same = (F.col("_hash") == F.col("_other_hash")) & F.struct(*[hashed[c] for c in EXTRACT_NAMES]).eqNullSafe(F.col("_other"))
    return hashed.join(found, same, "left_anti").drop("_hash")


def without_resends(batch: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows of ``batch`` not identical (all columns, null equal to null) to any loaded row.

    Only loaded rows whose hash occurs in the batch are compared in full.
    """
    whole = F.xxhash64(*EXTRACT_NAMES)
    hashes = batch.select(whole.alias("_hash")).distinct()
    alike = loaded.select(*EXTRACT_NAMES, whole.alias("_hash")).join(hashes, "_hash", "left_semi")
    return without_rows(batch, alike)


def _claims_of(employee: DataFrame) -> DataFrame:
    """What ``employee_claims`` finds in the extract rows that the employee table was loaded from."""
    role = F.when(F.col("tipo") == DRIVER, F.lit("driver")).otherwise(F.lit("mechanic"))
    return employee.select("legajo", F.struct(role.alias("tipo"), *[F.col(a) for a, _ in EMPLOYEE_ATTRS]).alias("attrs"))


def employee_conflicts(loaded: DataFrame, batch: DataFrame, employee: DataFrame | None = None) -> DataFrame:
    """The (number, tuple) pairs of employees in the batch that conflict, each once.

    A pair conflicts when the loaded rows carry the number, but not with this
    tuple, or when they lack the number and the batch carries it with two or
    more tuples.  ``employee`` is the table loaded from these rows, where there is one.
    """
    known = employee_claims(loaded) if employee is None else _claims_of(employee)
    claims = known.withColumn("known", F.lit(True)).unionByName(
        employee_claims(batch).withColumn("known", F.lit(False))
    )
    pairs = claims.groupBy("legajo", "attrs").agg(F.max("known").alias("known"))
    numbers = pairs.groupBy("legajo").agg(F.max("known").alias("known_number"), F.count(F.lit(1)).alias("tuples"))
    return (
        pairs.where(~F.col("known"))
        .join(numbers, "legajo")
        .where(F.col("known_number") | (F.col("tuples") > 1))
        .select("legajo", "attrs")
    )


def quarantine(loaded: DataFrame, batch: DataFrame, employee: DataFrame | None = None) -> DataFrame:
    """Every batch row breaking a rule, with the first rule it breaks as ``reason``."""
    conflicts = employee_conflicts(loaded, batch, employee)
    rows = batch
    for prefix, role in [("CHOFER", "driver"), ("MECANICO", "mechanic")]:
        number = F.col(f"{prefix}_NRO_LEGAJO")
        attrs = F.struct(F.lit(role).alias("tipo"), *[F.col(f"{prefix}_{s}").alias(o) for o, s in EMPLOYEE_ATTRS])
        # Rows without a number match nothing; a hash in its place keeps them from meeting in one task.
        dealt = F.coalesce(number, F.xxhash64("CAMION_PATENTE", "VIAJE_FECHA_INICIO", "ORDEN_TRABAJO_FECHA"))
        found = conflicts.select(
            F.col("legajo").alias(f"_{role}"), F.col("attrs").alias(f"_{role}_attrs"), F.lit(True).alias(f"_{role}_conflict")
        )
        same = (dealt == F.col(f"_{role}")) & number.isNotNull() & attrs.eqNullSafe(F.col(f"_{role}_attrs"))
        rows = rows.join(found, same, "left")
    reason = (
        F.when(trip_end_missing(), F.lit("trip_end_missing"))
        .when(task_end_missing(), F.lit("task_end_missing"))
        .when(text_too_long(), F.lit("text_too_long"))
        .when(F.coalesce("_driver_conflict", "_mechanic_conflict"), F.lit("employee_conflict"))
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*EXTRACT_NAMES, "reason")


def accepted(loaded: DataFrame, batch: DataFrame, quarantined: DataFrame | None = None) -> DataFrame:
    """Batch rows to add: neither re-sent nor quarantined (repeats kept).

    ``quarantined`` holds the rows of ``quarantine``, where they have been stored.
    """
    bad = quarantine(loaded, batch) if quarantined is None else quarantined
    return without_rows(without_resends(batch, loaded), bad)


# ---------------------------------------------------------------- id-preserving merge


def keep_ids(new: DataFrame, old: DataFrame, natural: Sequence[str], key: str = "id") -> DataFrame:
    """Give ``new`` rows the id of the ``old`` row with the same natural columns.

    Rows with no counterpart get fresh ids: each is numbered inside its hash
    bucket (see ``assign_keys``) above the highest position the old ids use in
    that bucket, so ids stay unique without growing from merge to merge.
    Returns ``new`` with its ids replaced and a column ``_new_id`` with the id
    it had.
    """
    o = old.select(F.col(key).alias("_old_id"), *natural)
    cond = F.lit(True)
    for c in natural:
        cond = cond & new[c].eqNullSafe(o[c])
    matched = new.join(o, cond, "left").select(new["*"], o["_old_id"])
    kept = matched.where(F.col("_old_id").isNotNull()).withColumn("_new_id", F.col(key)).withColumn(
        key, F.col("_old_id")
    )
    fresh = matched.where(F.col("_old_id").isNull()).drop("_old_id").withColumnRenamed(key, "_new_id")
    cols = new.columns + ["_new_id"]
    return kept.drop("_old_id").select(*cols).unionByName(numbered_above(fresh, old, natural, key).select(*cols))


def numbered_above(fresh: DataFrame, old: DataFrame, natural: Sequence[str], key: str = "id") -> DataFrame:
    """Give ``fresh`` rows ids that ``old`` doesn't use (see ``keep_ids``)."""
    low = (1 << KEY_ROW_BITS) - 1
    used = old.groupBy(F.shiftright(F.col(key), KEY_ROW_BITS).alias("_bucket")).agg(
        F.max(F.col(key).bitwiseAND(F.lit(low))).alias("_top")
    )
    return (
        assign_keys(fresh, key=key, order_by=[*natural])
        .withColumn("_bucket", F.shiftright(F.col(key), KEY_ROW_BITS))
        .join(used, "_bucket", "left")
        .withColumn(key, F.col(key) + F.coalesce(F.col("_top") + F.lit(1), F.lit(0)))
        .drop("_bucket", "_top")
    )


# Natural columns of each generated-key table; its foreign keys must be ids that were kept.
NATURAL = {
    "route": ["ciudad_origen", "ciudad_destino", "precio", "kms"],
    "brand": ["descripcion"],
    "package_type": ["descripcion", "peso_max", "alto_max", "ancho_max", "largo_max", "precio"],
    "order_status": ["descripcion"],
    "material": ["codigo", "descripcion", "precio"],
    "task_type": ["descripcion"],
    "workshop": ["nombre", "direccion", "ciudad", "mail", "telefono"],
    "truck_model": ["descripcion", "capacidad_tanque", "capacidad_carga", "velocidad_max", "marca_id"],
    "truck": ["nro_chasis", "nro_motor", "fecha_alta", "patente", "modelo_id"],
    "task_material": ["tarea_id", "material_id"],
    "trip": ["fecha_inicio", "fecha_fin", "combustible_consumido", "precio_recorrido_his", "chofer_legajo", "recorrido_id", "camion_id"],
    "trip_package": ["viaje_id", "tipo_id", "paquete_precio_hist"],
    "work_order": ["fecha", "estado_id", "camion_id", "taller_id"],
    "order_task": ["fecha_planificada", "fecha_ini_real", "fecha_fin_real", "orden_id", "tarea_id", "mecanico_legajo"],
}

def with_old_ids(df: DataFrame, old: NormalizedModel, name: str) -> DataFrame:
    """Table ``name`` with the ids that ``old`` gives its rows, and fresh ids for rows that ``old`` lacks."""
    if name not in NATURAL:  # the source's own keys
        return df
    return keep_ids(df, old.table(name), NATURAL[name]).select(*df.columns)


# ---------------------------------------------------------------- growing loaded tables

# The extract columns by which a row finds rows of a lookup table that other extract rows
# may have brought.  Tables not listed are looked up by what the row itself brings.
MATCHED_ON = {
    "route": {"ciudad_origen": "RECORRIDO_CIUDAD_ORIGEN", "ciudad_destino": "RECORRIDO_CIUDAD_DESTINO"},
    "package_type": {"descripcion": "PAQUETE_DESCRIPCION"},
    "material": {"codigo": "MATERIAL_COD"},
    "workshop": {"mail": "TALLER_MAIL", "direccion": "TALLER_DIRECCION"},
    "truck_model": {
        "descripcion": "MODELO_CAMION",
        "capacidad_tanque": "MODELO_CAPACIDAD_TANQUE",
        "capacidad_carga": "MODELO_CAPACIDAD_CARGA",
        "velocidad_max": "MODELO_VELOCIDAD_MAX",
    },
    "truck": {"patente": "CAMION_PATENTE"},
    "task": {"descripcion": "TAREA_DESCRIPCION"},
    "work_order": {"fecha": "ORDEN_TRABAJO_FECHA", "patente": "CAMION_PATENTE"},
}

# Tables keyed by the source, with the name of that key.
SOURCE_KEYS = {
    "employee": ("legajo", "employee number"),
    "employee_type": ("id", "employee type"),
    "task": ("id", "task code"),
}


def rows_matching_new(
    loaded: DataFrame, old: NormalizedModel, new: NormalizedModel, lookups: Sequence[str]
) -> DataFrame | None:
    """Each loaded extract row that may match a row which ``new`` adds to one of ``lookups``, once."""
    found, rest = None, loaded
    for name in lookups:
        table = new.table(name).join(old.table(name).select("id"), "id", "left_anti")
        if name == "work_order":
            table = table.join(new.truck.select(F.col("id").alias("camion_id"), "patente"), "camion_id")
        on = MATCHED_ON[name]
        keys = table.select(*[F.col(c).alias(e) for c, e in on.items()]).distinct()
        matching = rest.join(keys, list(on.values()), "left_semi").select(*EXTRACT_NAMES)
        found = matching if found is None else found.unionByName(matching)
        rest = rest.join(keys, list(on.values()), "left_anti")
    return found


def grown(old: DataFrame, added: DataFrame, rematched: DataFrame | None, name: str) -> DataFrame:
    """Table ``name`` with all ``old`` rows and those that ``old`` lacks.

    ``added`` holds the table's rows built from the added extract rows,
    ``rematched`` those built from loaded rows that match new lookup rows.
    """
    if name == "trip_package":
        return _more_packages(old, added, rematched)
    rows = added if rematched is None else added.unionByName(rematched)
    if name in SOURCE_KEYS:
        key, what = SOURCE_KEYS[name]
        return unique_or_fail(old.unionByName(rows).distinct(), key, name, what).select(*old.columns)
    natural = NATURAL[name]
    others = [c for c in old.columns if c != "id"]
    rows = rows.select(*others) if rematched is None else rows.select(*others).distinct()
    known = old.select(*natural)
    fresh = rows.join(known, null_safe(rows, known, natural), "left_anti")
    return old.unionByName(numbered_above(fresh, old, natural).select(*old.columns))


def _more_packages(old: DataFrame, added: DataFrame, rematched: DataFrame | None) -> DataFrame:
    """Trip packages with the quantities of the added lines on top.

    Loaded lines are counted in ``old`` wherever it has their trip, type and
    price, so of ``rematched`` only the other rows count.
    """
    natural = NATURAL["trip_package"]
    if rematched is not None:
        known = old.select(*natural)
        missing = rematched.join(known, null_safe(rematched, known, natural), "left_anti")
        added = added.unionByName(missing).groupBy(*natural).agg(F.sum("paquete_cantidad").alias("paquete_cantidad"))
    more = numbered_above(added.select(*natural, "paquete_cantidad"), old, natural).select(*old.columns)
    both = old.join(more, null_safe(old, more, natural), "full")
    either = {c: F.coalesce(old[c], more[c]) for c in old.columns}
    either["paquete_cantidad"] = F.coalesce(old["paquete_cantidad"] + more["paquete_cantidad"], either["paquete_cantidad"])
    return both.select(*[either[c].alias(c) for c in old.columns])
