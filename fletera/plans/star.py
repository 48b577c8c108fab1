"""Star schema: eight dimensions and two pre-aggregated facts.

The facts follow the legacy warehouse's rules, including the ones that lose or
multiply rows (see the README): the calendar only holds terms in which a trip
started; a timestamp after midnight on a term's last day falls in no term;
maintenance labour is multiplied by the task's material count; trips of drivers
outside the age bands drop out.  The corrected facts live in ``corrected``.

Scale notes: facts aggregate on integer ids and only then join the names they
show, so the wide string columns never travel through the big shuffles.  The
maintenance fact totals executions per grain *before* meeting the task's
materials, which turns the legacy warehouse's row multiplication into one multiply per
grain.  Calendar and age bands are broadcast: the calendar has at most three
rows per year and there are three bands.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fletera.functions.text import line_amount
from fletera.functions.calendar import days_between, hours_between, term_first_day, term_label, term_last_day, years_between
from fletera.operators.relational import (
    assign_keys,
    band_join,
    group_span,
    int_avg,
    max_per_key,
    period_join,
    pick_per_key,
    union_literals,
)
from fletera.plans.normalize import NormalizedModel

# Hours in a working day, used to price a day of mechanic labour.
WORKDAY_HOURS = 8
# Price of one litre of fuel.
FUEL_PRICE = 100

# Driver age bands as the legacy warehouse declares them: (18, 30), (31, 50) and
# (50, open).  A null upper bound never matches, so drivers over 50 fall in no band.
AGE_BANDS = [(1, 18, 30), (2, 31, 50), (3, 50, None)]

MONEY = "decimal(18,2)"


def dim_term(trip: DataFrame) -> DataFrame:
    """Terms in which at least one trip started, with their first and last day."""
    terms = (
        trip.where(F.col("fecha_inicio").isNotNull())
        .select(term_label("fecha_inicio").alias("cuatrimestre"), F.year("fecha_inicio").alias("anio"))
        .distinct()
    )
    terms = terms.withColumns(
        {
            "first_day": term_first_day("anio", "cuatrimestre"),
            "last_day": term_last_day("anio", "cuatrimestre"),
        }
    )
    return assign_keys(terms, key="id_tiempo", order_by=["anio", "cuatrimestre"]).select(
        "id_tiempo", "cuatrimestre", "anio", "first_day", "last_day"
    )


def dim_age_band(spark) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("edad_ini", T.IntegerType()),
            T.StructField("edad_fin", T.IntegerType()),
        ]
    )
    return union_literals(spark, AGE_BANDS, schema)


class Star:
    """Dimensions and facts of one normalized model, built on first use."""

    def __init__(self, model: NormalizedModel, materialize=None):
        self.model = model
        self._keep = materialize or (lambda df, name: df)

    # ------------------------------------------------------------ dimensions

    @cached_property
    def dim_term(self) -> DataFrame:
        return self._keep(dim_term(self.model.trip_starts()), "dim_term")

    @cached_property
    def dim_age_band(self) -> DataFrame:
        return self._keep(dim_age_band(self.model.extract.sparkSession), "dim_age_band")

    @cached_property
    def dim_task(self) -> DataFrame:
        return self._keep(self.model.task.select("id", "descripcion"), "dim_task")

    @cached_property
    def dim_route(self) -> DataFrame:
        return self._keep(self.model.route.select("id", "ciudad_origen", "ciudad_destino"), "dim_route")

    @cached_property
    def dim_workshop(self) -> DataFrame:
        return self._keep(self.model.workshop.select("id", "nombre"), "dim_workshop")

    @cached_property
    def dim_brand(self) -> DataFrame:
        return self._keep(self.model.brand.select("id", "descripcion"), "dim_brand")

    @cached_property
    def dim_model(self) -> DataFrame:
        return self._keep(self.model.truck_model.select("id", "descripcion"), "dim_model")

    @cached_property
    def dim_truck(self) -> DataFrame:
        return self._keep(self.model.truck.select("id", "patente"), "dim_truck")

    # ------------------------------------------------------------ shared pieces

    def truck_keys(self) -> DataFrame:
        """camion_id -> modelo_id, marca_id."""
        tm = self.model.truck_model.select(F.col("id").alias("modelo_id"), "marca_id")
        return self.model.truck.select(F.col("id").alias("camion_id"), "modelo_id").join(tm, "modelo_id")

    def truck_names(self) -> DataFrame:
        """camion_id -> patente, modelo (name), marca (name)."""
        tm = self.model.truck_model.select(
            F.col("id").alias("modelo_id"), F.col("descripcion").alias("modelo"), "marca", "marca_id"
        )
        return self.model.truck.select(F.col("id").alias("camion_id"), "patente", "modelo_id").join(tm, "modelo_id")

    def _executions(self) -> DataFrame:
        """Order tasks with their order and the term their end falls in."""
        ot = self.model.order_task
        wo = self.model.work_order.select(F.col("id").alias("orden_id"), "camion_id", "taller_id", F.col("fecha").alias("orden_fecha"))
        return period_join(ot.join(wo, "orden_id"), "fecha_fin_real", self.dim_term)

    # ------------------------------------------------------------ maintenance

    @cached_property
    def order_downtime_keys(self) -> DataFrame:
        """Per (truck, order, term of task end): days from first start to last end."""
        return (
            self._executions()
            .groupBy("camion_id", "orden_id", "id_tiempo")
            .agg(group_span("fecha_ini_real", "fecha_fin_real").alias("dias"))
        )

    @cached_property
    def fact_maintenance_keys(self) -> DataFrame:
        """The maintenance fact on ids: one row per (term, workshop, task, truck)."""
        emp = self.model.employee.select(F.col("legajo").alias("mecanico_legajo"), "costo_hora")
        task = self.model.task.select(F.col("id").alias("tarea_id"), "tiempo_estimado")
        ex = (
            self._executions()
            .join(emp, "mecanico_legajo")
            .join(task, "tarea_id")
            .withColumn("_days", days_between("fecha_ini_real", "fecha_fin_real"))
            .withColumn("_labour", F.col("_days") * F.lit(WORKDAY_HOURS) * F.col("costo_hora"))
        )
        grain = ["id_tiempo", "taller_id", "tarea_id", "camion_id"]
        per_grain = ex.groupBy(*grain).agg(
            F.sum("_labour").alias("_labour"),
            F.count(F.lit(1)).alias("_executions"),
            int_avg("tiempo_estimado").alias("_avg_estimate"),
            int_avg("_days").alias("_avg_days"),
        )
        mat = self.model.material.select(F.col("id").alias("material_id"), "precio")
        per_task = (
            self.model.task_material.join(mat, "material_id")
            .groupBy("tarea_id")
            .agg(
                F.count(F.lit(1)).alias("_materials"),
                F.sum(line_amount("material_cantidad", "precio")).alias("_material_cost"),
            )
        )
        downtime = max_per_key(self.order_downtime_keys, ["camion_id", "id_tiempo"], "dias", "camion_dias_sin_servicio")
        fact = per_grain.join(per_task, "tarea_id").join(downtime, ["camion_id", "id_tiempo"], "left")
        fact = fact.join(self.truck_keys(), "camion_id")
        return fact.select(
            "id_tiempo",
            "taller_id",
            "tarea_id",
            "camion_id",
            "modelo_id",
            "marca_id",
            F.col("camion_dias_sin_servicio").cast("int").alias("camion_dias_sin_servicio"),
            (F.col("_labour") * F.col("_materials") + F.col("_material_cost") * F.col("_executions"))
            .cast(MONEY)
            .alias("costo"),
            (F.col("_avg_estimate") - F.col("_avg_days")).cast("decimal(12,2)").alias("desvio_promedio"),
        )

    # ------------------------------------------------------------ trips

    def _trips(self) -> DataFrame:
        """Trips with the term of their end, their driver and the driver's age band."""
        emp = self.model.employee.select(
            F.col("legajo").alias("chofer_legajo"),
            F.col("fecha_nacimiento").alias("_birth"),
            F.col("costo_hora").alias("_rate"),
        )
        t = period_join(self.model.trip, "fecha_fin", self.dim_term).join(emp, "chofer_legajo")
        bands = self.dim_age_band.select(F.col("id").alias("rango_edad_id"), "edad_ini", "edad_fin")
        return band_join(t, years_between(F.col("_birth"), F.col("fecha_fin")), bands, "edad_ini", "edad_fin")

    def _package_income(self) -> DataFrame:
        """Income from packages of each trip that has any."""
        return self.model.trip_package.groupBy("viaje_id").agg(
            F.sum(F.col("paquete_cantidad") * F.col("paquete_precio_hist")).alias("_income")
        )

    @cached_property
    def trip_costs_keys(self) -> DataFrame:
        t = self._trips().withColumn("_hours", hours_between("fecha_inicio", "fecha_fin"))
        return t.groupBy("id_tiempo", "camion_id", "recorrido_id", "rango_edad_id").agg(
            F.sum(F.col("_hours") * F.col("_rate")).cast(MONEY).alias("costo_chofer"),
            (F.sum("combustible_consumido") * F.lit(FUEL_PRICE)).cast(MONEY).alias("costo_combustible"),
        )

    @cached_property
    def trip_revenue_keys(self) -> DataFrame:
        """Per grain and historic route price: package income plus that price once."""
        t = self._trips().join(self._package_income(), F.col("id") == F.col("viaje_id"))
        return t.groupBy("id_tiempo", "camion_id", "recorrido_id", "rango_edad_id", "precio_recorrido_his").agg(
            (F.sum("_income") + F.col("precio_recorrido_his")).cast(MONEY).alias("facturacion")
        )

    @cached_property
    def fact_trip_keys(self) -> DataFrame:
        """Trip costs with the revenue of the matching revenue row (highest route price), else 0.

        Costs and revenue are those of ``trip_costs_keys`` and ``trip_revenue_keys``, here
        summed together per historic route price, so that trips are read and joined once.
        """
        grain = ["id_tiempo", "camion_id", "recorrido_id", "rango_edad_id"]
        t = self._trips().join(self._package_income(), F.col("id") == F.col("viaje_id"), "left")
        price = F.col("precio_recorrido_his")
        per_price = t.groupBy(*grain, "precio_recorrido_his").agg(
            F.sum(hours_between("fecha_inicio", "fecha_fin") * F.col("_rate")).alias("_driver"),
            F.sum("combustible_consumido").alias("_fuel"),
            (F.sum("_income") + price).cast(MONEY).alias("_revenue"),
            (F.count("viaje_id") > 0).alias("_packed"),
        )
        totals = [
            F.sum("_driver").cast(MONEY).alias("costo_chofer"),
            (F.sum("_fuel") * F.lit(FUEL_PRICE)).cast(MONEY).alias("costo_combustible"),
            F.max("_packed").alias("_matched"),
        ]
        # Prices without packages give no revenue.
        priced = pick_per_key(per_price, grain, "_revenue", "precio_recorrido_his", "_rev", F.col("_packed"), totals)
        fact = priced.join(self.truck_keys(), "camion_id")
        return fact.select(
            "id_tiempo",
            "camion_id",
            "marca_id",
            "modelo_id",
            "recorrido_id",
            "rango_edad_id",
            F.when(F.col("_matched"), F.col("_rev")).otherwise(F.lit(0)).cast(MONEY).alias("facturacion_total"),
            "costo_chofer",
            "costo_combustible",
            F.col("_matched").alias("revenue_matched"),
        )

    # ------------------------------------------------------------ presentation

    def _term_names(self) -> DataFrame:
        return self.dim_term.select("id_tiempo", "anio", "cuatrimestre")

    def _route_names(self) -> DataFrame:
        return self.model.route.select(
            F.col("id").alias("recorrido_id"), "ciudad_origen", "ciudad_destino", F.col("precio").alias("recorrido_precio")
        )

    def _band_names(self) -> DataFrame:
        return self.dim_age_band.select(F.col("id").alias("rango_edad_id"), "edad_ini", "edad_fin")

    def order_downtime(self) -> DataFrame:
        wo = self.model.work_order.select(F.col("id").alias("orden_id"), F.col("fecha").alias("orden_fecha"), "taller_id")
        ws = self.model.workshop.select(F.col("id").alias("taller_id"), F.col("mail").alias("taller_mail"))
        return (
            self.order_downtime_keys.join(F.broadcast(self._term_names()), "id_tiempo")
            .join(wo, "orden_id")
            .join(ws, "taller_id")
            .join(self.truck_names(), "camion_id")
            .select(
                "anio",
                "cuatrimestre",
                "patente",
                "modelo",
                "marca",
                "orden_fecha",
                "taller_mail",
                F.col("dias").cast("int").alias("dias"),
            )
        )

    def fact_maintenance(self) -> DataFrame:
        ws = self.model.workshop.select(
            F.col("id").alias("taller_id"), F.col("nombre").alias("taller_nombre"), F.col("mail").alias("taller_mail")
        )
        return (
            self.fact_maintenance_keys.drop("modelo_id", "marca_id")
            .join(F.broadcast(self._term_names()), "id_tiempo")
            .join(ws, "taller_id")
            .join(self.truck_names(), "camion_id")
            .select(
                "anio",
                "cuatrimestre",
                "taller_nombre",
                "taller_mail",
                "tarea_id",
                "patente",
                "modelo",
                "marca",
                "camion_dias_sin_servicio",
                "costo",
                "desvio_promedio",
            )
        )

    def _trip_grain_names(self, df: DataFrame) -> DataFrame:
        return (
            df.join(F.broadcast(self._term_names()), "id_tiempo")
            .join(self.truck_names().drop("modelo_id", "marca_id"), "camion_id")
            .join(self._route_names(), "recorrido_id")
            .join(F.broadcast(self._band_names()), "rango_edad_id")
        )

    GRAIN_COLUMNS = [
        "anio",
        "cuatrimestre",
        "patente",
        "modelo",
        "marca",
        "ciudad_origen",
        "ciudad_destino",
        "recorrido_precio",
        "edad_ini",
        "edad_fin",
    ]

    def trip_costs(self) -> DataFrame:
        return self._trip_grain_names(self.trip_costs_keys).select(
            *self.GRAIN_COLUMNS, "costo_chofer", "costo_combustible"
        )

    def trip_revenue(self) -> DataFrame:
        return self._trip_grain_names(self.trip_revenue_keys).select(
            *self.GRAIN_COLUMNS, "precio_recorrido_his", "facturacion"
        )

    def fact_trip(self) -> DataFrame:
        keys = self.fact_trip_keys.drop("modelo_id", "marca_id")
        return self._trip_grain_names(keys).select(
            *self.GRAIN_COLUMNS, "facturacion_total", "costo_chofer", "costo_combustible"
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


STAR_TABLES = [
    "dim_task",
    "dim_route",
    "dim_workshop",
    "dim_brand",
    "dim_model",
    "dim_truck",
    "dim_age_band",
    "dim_term",
    "fact_maintenance",
    "fact_trip",
]
