"""Normalization with full-tuple matching.

The legacy warehouse finds lookups by part of their natural key (a truck's model by its
spec without the brand, a trip's route by the city pair without the price, an
execution's order by date and plate only, its task by description), so
entities multiply or merge.  This model matches every lookup on the full
tuple it was deduplicated on, so each extract entity maps to exactly one row.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera.functions.text import strip_numeric_suffix
from fletera.operators.relational import assign_keys, extract_entity
from fletera.plans.normalize import TRIP_TUPLE, NormalizedModel

SPEC = ["descripcion", "capacidad_tanque", "capacidad_carga", "velocidad_max"]
TRUCK_TUPLE = {
    "CAMION_NRO_CHASIS": "nro_chasis",
    "CAMION_NRO_MOTOR": "nro_motor",
    "CAMION_FECHA_ALTA": "fecha_alta",
    "CAMION_PATENTE": "patente",
    "MODELO_CAMION": "descripcion",
    "MODELO_CAPACIDAD_TANQUE": "capacidad_tanque",
    "MODELO_CAPACIDAD_CARGA": "capacidad_carga",
    "MODELO_VELOCIDAD_MAX": "velocidad_max",
    "MARCA_CAMION_MARCA": "marca",
}
WORKSHOP_TUPLE = {
    "TALLER_NOMBRE": "nombre",
    "TALLER_DIRECCION": "direccion",
    "TALLER_CIUDAD": "ciudad",
    "TALLER_MAIL": "mail",
    "TALLER_TELEFONO": "telefono",
}
PACKAGE_TUPLE = {
    "PAQUETE_DESCRIPCION": "descripcion",
    "PAQUETE_PESO_MAX": "peso_max",
    "PAQUETE_ALTO_MAX": "alto_max",
    "PAQUETE_ANCHO_MAX": "ancho_max",
    "PAQUETE_LARGO_MAX": "largo_max",
    "PAQUETE_PRECIO": "precio",
}


def _null_safe_join(left: DataFrame, right: DataFrame, pairs: dict[str, str], how: str = "inner") -> DataFrame:
    cond = F.lit(True)
    for lc, rc in pairs.items():
        cond = cond & left[lc].eqNullSafe(right[rc])
    return left.join(right, cond, how)


def _truck_lookup(model: NormalizedModel) -> DataFrame:
    tm = model.truck_model.select(F.col("id").alias("modelo_id"), *SPEC, "marca")
    return model.truck.join(tm, "modelo_id").select(
        F.col("id").alias("camion_id"), "nro_chasis", "nro_motor", "fecha_alta", "patente", *SPEC, "marca"
    )


class FullMatchModel(NormalizedModel):
    """The normalized tables with every lookup matched on its full natural tuple."""

    @cached_property
    def truck(self) -> DataFrame:
        src = extract_entity(self.extract, {out: col for col, out in TRUCK_TUPLE.items()})
        tm = self.truck_model.select(F.col("id").alias("modelo_id"), *SPEC, "marca")
        joined = _null_safe_join(src, tm, {c: c for c in [*SPEC, "marca"]})
        out = joined.select(src["nro_chasis"], src["nro_motor"], src["fecha_alta"], src["patente"], tm["modelo_id"])
        return self._k(assign_keys(out), "truck")

    @cached_property
    def task_material(self) -> DataFrame:
        pairs = extract_entity(
            self.extract,
            {
                "tarea_id": "TAREA_CODIGO",
                "codigo": "MATERIAL_COD",
                "descripcion": strip_numeric_suffix("MATERIAL_DESCRIPCION"),
                "precio": "MATERIAL_PRECIO",
            },
            ["TAREA_CODIGO", "MATERIAL_COD"],
        )
        mat = self.material.select(F.col("id").alias("material_id"), "codigo", "descripcion", "precio")
        joined = _null_safe_join(pairs, mat, {"codigo": "codigo", "descripcion": "descripcion", "precio": "precio"})
        out = joined.select(pairs["tarea_id"], mat["material_id"], F.lit(None).cast("int").alias("material_cantidad"))
        return self._k(assign_keys(out, order_by=["tarea_id", "material_id"]), "task_material")

    def _trip_links(self) -> DataFrame:
        """Distinct trip tuples with their full route and truck rows."""
        cols = {c: c for c in TRIP_TUPLE}
        cols.update({"RECORRIDO_KM": "RECORRIDO_KM"})
        cols.update({k: k for k in TRUCK_TUPLE if k != "CAMION_PATENTE"})
        src = extract_entity(self.extract, cols, ["VIAJE_FECHA_INICIO"])
        r = self.route.select(F.col("id").alias("recorrido_id"), "ciudad_origen", "ciudad_destino", "precio", "kms")
        with_route = _null_safe_join(
            src,
            r,
            {
                "RECORRIDO_CIUDAD_ORIGEN": "ciudad_origen",
                "RECORRIDO_CIUDAD_DESTINO": "ciudad_destino",
                "RECORRIDO_PRECIO": "precio",
                "RECORRIDO_KM": "kms",
            },
        )
        t = _truck_lookup(self)
        return _null_safe_join(with_route, t, TRUCK_TUPLE)

    @cached_property
    def trip(self) -> DataFrame:
        links = self._trip_links()
        out = links.select(
            F.col("VIAJE_FECHA_INICIO").alias("fecha_inicio"),
            F.col("VIAJE_FECHA_FIN").alias("fecha_fin"),
            F.col("VIAJE_CONSUMO_COMBUSTIBLE").alias("combustible_consumido"),
            F.col("RECORRIDO_PRECIO").alias("precio_recorrido_his"),
            F.col("CHOFER_NRO_LEGAJO").alias("chofer_legajo"),
            "recorrido_id",
            "camion_id",
        ).distinct()
        return self._k(assign_keys(out), "trip")

    def trip_starts(self) -> DataFrame:
        return self.trip.select("fecha_inicio")

    @cached_property
    def trip_package(self) -> DataFrame:
        key = [*TRIP_TUPLE, "RECORRIDO_KM", *[k for k in TRUCK_TUPLE if k != "CAMION_PATENTE"]]
        lines = (
            self.extract.where(F.col("VIAJE_FECHA_INICIO").isNotNull() & F.col("PAQUETE_DESCRIPCION").isNotNull())
            .groupBy(*key, *PACKAGE_TUPLE)
            .agg(F.sum("PAQUETE_CANTIDAD").alias("paquete_cantidad"))
        )
        pt = self.package_type.select(F.col("id").alias("tipo_id"), *PACKAGE_TUPLE.values())
        typed = _null_safe_join(lines, pt, PACKAGE_TUPLE)
        trips = self.trip.select(
            F.col("id").alias("viaje_id"),
            "fecha_inicio",
            "fecha_fin",
            "combustible_consumido",
            "precio_recorrido_his",
            "chofer_legajo",
            "recorrido_id",
            "camion_id",
        )
        r = self.route.select(F.col("id").alias("recorrido_id"), "ciudad_origen", "ciudad_destino", F.col("kms"))
        t = _truck_lookup(self)
        keyed = trips.join(r, "recorrido_id").join(t, "camion_id")
        pairs = {
            "VIAJE_FECHA_INICIO": "fecha_inicio",
            "VIAJE_FECHA_FIN": "fecha_fin",
            "VIAJE_CONSUMO_COMBUSTIBLE": "combustible_consumido",
            "RECORRIDO_PRECIO": "precio_recorrido_his",
            "CHOFER_NRO_LEGAJO": "chofer_legajo",
            "RECORRIDO_CIUDAD_ORIGEN": "ciudad_origen",
            "RECORRIDO_CIUDAD_DESTINO": "ciudad_destino",
            "RECORRIDO_KM": "kms",
            **TRUCK_TUPLE,
        }
        joined = _null_safe_join(typed, keyed, pairs)
        out = joined.groupBy(keyed["viaje_id"], typed["tipo_id"], typed["PAQUETE_PRECIO"].alias("paquete_precio_hist")).agg(
            F.sum(typed["paquete_cantidad"]).alias("paquete_cantidad")
        )
        return self._k(assign_keys(out, order_by=["viaje_id", "tipo_id", "paquete_precio_hist"]), "trip_package")

    def _order_links(self) -> DataFrame:
        cols = {"ORDEN_TRABAJO_FECHA": "ORDEN_TRABAJO_FECHA", "ORDEN_TRABAJO_ESTADO": "ORDEN_TRABAJO_ESTADO"}
        cols.update({k: k for k in WORKSHOP_TUPLE})
        cols.update({k: k for k in TRUCK_TUPLE})
        src = extract_entity(self.extract, cols, ["ORDEN_TRABAJO_FECHA"])
        st = self.order_status.select(F.col("id").alias("estado_id"), F.col("descripcion").alias("_estado"))
        ws = self.workshop.select(F.col("id").alias("taller_id"), *WORKSHOP_TUPLE.values())
        t = _truck_lookup(self)
        x = src.join(st, src["ORDEN_TRABAJO_ESTADO"] == st["_estado"])
        x = _null_safe_join(x, ws, WORKSHOP_TUPLE)
        return _null_safe_join(x, t, TRUCK_TUPLE)

    @cached_property
    def work_order(self) -> DataFrame:
        out = self._order_links().select(
            F.col("ORDEN_TRABAJO_FECHA").alias("fecha"), "estado_id", "camion_id", "taller_id"
        ).distinct()
        return self._k(assign_keys(out), "work_order")

    @cached_property
    def order_task(self) -> DataFrame:
        cols = {
            "ORDEN_TRABAJO_FECHA": "ORDEN_TRABAJO_FECHA",
            "ORDEN_TRABAJO_ESTADO": "ORDEN_TRABAJO_ESTADO",
            "TAREA_CODIGO": "TAREA_CODIGO",
            "MECANICO_NRO_LEGAJO": "MECANICO_NRO_LEGAJO",
            "TAREA_FECHA_INICIO_PLANIFICADO": "TAREA_FECHA_INICIO_PLANIFICADO",
            "TAREA_FECHA_INICIO": "TAREA_FECHA_INICIO",
            "TAREA_FECHA_FIN": "TAREA_FECHA_FIN",
        }
        cols.update({k: k for k in WORKSHOP_TUPLE})
        cols.update({k: k for k in TRUCK_TUPLE})
        src = extract_entity(self.extract, cols, ["ORDEN_TRABAJO_FECHA"])
        st = self.order_status.select(F.col("id").alias("estado_id"), F.col("descripcion").alias("_estado"))
        ws = self.workshop.select(F.col("id").alias("taller_id"), *WORKSHOP_TUPLE.values())
        t = _truck_lookup(self)
        x = src.join(st, src["ORDEN_TRABAJO_ESTADO"] == st["_estado"])
        x = _null_safe_join(x, ws, WORKSHOP_TUPLE)
        x = _null_safe_join(x, t, TRUCK_TUPLE)
        orders = self.work_order.select(
            F.col("id").alias("orden_id"),
            F.col("fecha").alias("_fecha"),
            F.col("estado_id").alias("_estado_id"),
            F.col("camion_id").alias("_camion_id"),
            F.col("taller_id").alias("_taller_id"),
        )
        x = x.join(
            orders,
            (x["ORDEN_TRABAJO_FECHA"] == orders["_fecha"])
            & (x["estado_id"] == orders["_estado_id"])
            & (x["camion_id"] == orders["_camion_id"])
            & (x["taller_id"] == orders["_taller_id"]),
        )
        tk = self.task.select(F.col("id").alias("tarea_id"))
        emp = self.employee.select(F.col("legajo").alias("MECANICO_NRO_LEGAJO"))
        x = x.join(tk, x["TAREA_CODIGO"] == tk["tarea_id"]).join(emp, "MECANICO_NRO_LEGAJO")
        out = x.select(
            F.col("TAREA_FECHA_INICIO_PLANIFICADO").alias("fecha_planificada"),
            F.col("TAREA_FECHA_INICIO").alias("fecha_ini_real"),
            F.col("TAREA_FECHA_FIN").alias("fecha_fin_real"),
            "orden_id",
            "tarea_id",
            F.col("MECANICO_NRO_LEGAJO").alias("mecanico_legajo"),
        ).distinct()
        return self._k(assign_keys(out), "order_task")
