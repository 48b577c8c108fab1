"""The six published reports and the ranked-material function behind one of them.

These reproduce the legacy warehouse's report views: they group by term *label* (so the
same term of different years merges) and by names, and truck profit joins the
two facts on the truck, multiplying each side by the other's row count.
Corrected versions live in ``corrected``.

Rankings are computed for all groups at once: one aggregation to (group, item)
scores, one window partitioned by group over those few rows, and a
conditional aggregation instead of a pivot, so no per-group subquery and no
extra job to discover pivot values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera.operators.relational import ranked, top_n_wide, widen_ranks
from fletera.plans.star import Star

TOP_TASKS = 5
TOP_MATERIALS = 10


def _fact_with_names(star: Star) -> DataFrame:
    terms = star.dim_term.select("id_tiempo", "cuatrimestre")
    trucks = star.dim_truck.select(F.col("id").alias("camion_id"), "patente")
    return star.fact_maintenance_keys.join(F.broadcast(terms), "id_tiempo").join(trucks, "camion_id")


def max_downtime(star: Star) -> DataFrame:
    """Longest time out of service per plate and term label, years merged."""
    return (
        _fact_with_names(star)
        .groupBy("patente", "cuatrimestre")
        .agg(F.max("camion_dias_sin_servicio").cast("int").alias("max_dias"))
    )


def maintenance_cost(star: Star) -> DataFrame:
    """Total maintenance cost per plate, term label and workshop name, years merged."""
    ws = star.dim_workshop.select(F.col("id").alias("taller_id"), F.col("nombre").alias("taller_nombre"))
    return (
        _fact_with_names(star)
        .join(ws, "taller_id")
        .groupBy("patente", "cuatrimestre", "taller_nombre")
        .agg(F.sum("costo").cast("decimal(18,2)").alias("costo"))
    )


def task_deviation(star: Star) -> DataFrame:
    """Plain mean of the fact rows' deviations per workshop name and task description."""
    ws = star.dim_workshop.select(F.col("id").alias("taller_id"), F.col("nombre").alias("taller"))
    tk = star.dim_task.select(F.col("id").alias("tarea_id"), F.col("descripcion").alias("tarea"))
    return (
        star.fact_maintenance_keys.join(ws, "taller_id")
        .join(tk, "tarea_id")
        .groupBy("taller", "tarea")
        .agg(
            F.round(F.sum("desvio_promedio") / F.count("desvio_promedio"), 6)
            .cast("decimal(16,6)")
            .alias("desvio_promedio")
        )
    )


def top_tasks(star: Star) -> DataFrame:
    """Five task codes with the most fact rows per truck model row, shown by model name."""
    counts = star.fact_maintenance_keys.groupBy("modelo_id", "tarea_id").agg(F.count(F.lit(1)).alias("_rows"))
    wide = top_n_wide(
        counts, ["modelo_id"], "tarea_id", [F.col("_rows").desc(), F.col("tarea_id").asc()], TOP_TASKS, "task_"
    )
    models = star.dim_model.select(F.col("id").alias("modelo_id"), F.col("descripcion").alias("modelo"))
    return wide.join(models, "modelo_id").select("modelo", *[f"task_{k}" for k in range(1, TOP_TASKS + 1)])


def _ranked_materials(star: Star) -> DataFrame:
    """Material rows ranked per workshop row by summed bridge quantity.

    The legacy warehouse joins every fact row of a workshop to every bridge row of its
    task; summing a bridge quantity once per fact row equals multiplying it by
    the number of the workshop's fact rows with that task, which is what is
    computed here on pre-aggregated counts.
    """
    per_task = star.fact_maintenance_keys.groupBy("taller_id", "tarea_id").agg(F.count(F.lit(1)).alias("_rows"))
    bridge = star.model.task_material.select("tarea_id", "material_id", "material_cantidad")
    scores = (
        per_task.join(bridge, "tarea_id")
        .groupBy("taller_id", "material_id")
        .agg(F.sum(F.col("material_cantidad") * F.col("_rows")).alias("_units"))
    )
    mat = star.model.material.select(
        F.col("id").alias("material_id"),
        F.col("codigo").alias("material_codigo"),
        F.col("precio").alias("material_precio"),
        F.col("descripcion").alias("_descripcion"),
    )
    order = [
        F.col("_units").desc_nulls_last(),
        F.col("material_codigo").asc_nulls_first(),
        F.col("material_precio").asc_nulls_first(),
        F.col("_descripcion").asc_nulls_first(),
        F.col("material_id").asc(),
    ]
    return ranked(scores.join(mat, "material_id"), ["taller_id"], order, "n", TOP_MATERIALS)


def nth_material(star: Star) -> DataFrame:
    """For every workshop row and rank n in 1..10, the material at that rank."""
    ws = star.model.workshop.select(
        F.col("id").alias("taller_id"), F.col("mail").alias("taller_mail"), F.col("nombre").alias("taller_nombre")
    )
    return (
        _ranked_materials(star)
        .join(ws, "taller_id")
        .select("taller_mail", "taller_nombre", F.col("n").cast("int").alias("n"), "material_codigo", "material_precio")
    )


def top_materials(star: Star) -> DataFrame:
    """Ten most used materials per workshop row, as one wide row per workshop."""
    wide = widen_ranks(_ranked_materials(star), ["taller_id"], "n", "material_codigo", TOP_MATERIALS, "material_")
    ws = star.dim_workshop.select(F.col("id").alias("taller_id"), F.col("nombre").alias("taller"))
    return wide.join(ws, "taller_id").select("taller", *[f"material_{k}" for k in range(1, TOP_MATERIALS + 1)])


def truck_profit(star: Star) -> DataFrame:
    """Profit per plate by the legacy warehouse's rule: the facts are joined on the truck.

    With nm maintenance rows and nt trip rows for a truck, the join holds
    nm x nt rows, so the result equals nm x (trip margin) - nt x (maintenance
    cost).  It is computed from per-truck totals with that formula, which
    never materializes the nm x nt product.
    """
    trip = star.fact_trip_keys.groupBy("camion_id").agg(
        F.count(F.lit(1)).alias("_nt"),
        F.sum(F.col("facturacion_total") - F.col("costo_chofer") - F.col("costo_combustible")).alias("_margin"),
    )
    maint = star.fact_maintenance_keys.groupBy("camion_id").agg(
        F.count(F.lit(1)).alias("_nm"), F.sum("costo").alias("_cost")
    )
    trucks = star.dim_truck.select(F.col("id").alias("camion_id"), "patente")
    per_truck = trip.join(maint, "camion_id").select(
        "camion_id", (F.col("_nm") * F.col("_margin") - F.col("_nt") * F.col("_cost")).alias("_value")
    )
    return (
        per_truck.join(trucks, "camion_id")
        .groupBy("patente")
        .agg(F.sum("_value").cast("decimal(18,2)").alias("ganancia"))
    )


REPORTS = {
    "max_downtime": max_downtime,
    "maintenance_cost": maintenance_cost,
    "task_deviation": task_deviation,
    "top_tasks": top_tasks,
    "top_materials": top_materials,
    "truck_profit": truck_profit,
}
