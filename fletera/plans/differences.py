"""How far figures move: by a late batch, and by the legacy warehouse's rules.

Both jobs stack the figures of two sides with their terms and add them up once,
instead of joining two finished reports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fletera.plans.activity import EXECUTION_KEY, MONEY, TRIP_KEY, trips
from fletera.plans.corrected import finished_executions
from fletera.plans.late import accepted, null_safe

TERM = ["anio", "cuatrimestre"]

FIGURES = ["viajes", "ingresos", "costo_viajes", "costo_mantenimiento"]

MEASURES = ["facturacion", "costo_chofer", "costo_combustible", "costo_mantenimiento"]


def _known(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0).cast(MONEY))


def _stacked(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Sums per term of rows that each know some of the columns."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy(*TERM).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])


def term_figures(m: DataFrame, usage: DataFrame) -> DataFrame:
    """Trips, revenue, trip cost and maintenance cost per term of end, everything counted once."""
    ended = trips(m).where(F.col("VIAJE_FECHA_FIN").isNotNull())
    driven = ended.groupBy(*TERM).agg(
        F.count("*").alias("viajes"),
        F.sum("facturacion").alias("ingresos"),
        F.sum(_known("costo_chofer") + _known("costo_combustible")).alias("costo_viajes"),
    )
    serviced = finished_executions(m, usage).groupBy(*TERM).agg(
        F.sum(_known("costo_mano_obra") + _known("costo_materiales")).alias("costo_mantenimiento")
    )
    return _stacked([driven, serviced], FIGURES)


def _touched(loaded: DataFrame, added: DataFrame) -> DataFrame:
    """Loaded rows of the trips and executions that added rows belong to."""
    found = []
    for keys, moment in ((TRIP_KEY, "VIAJE_FECHA_INICIO"), (EXECUTION_KEY, "ORDEN_TRABAJO_FECHA")):
        own = loaded.where(F.col(moment).isNotNull())
        theirs = added.where(F.col(moment).isNotNull()).select(*keys).distinct()
        found.append(own.join(theirs, null_safe(own, theirs, keys), "left_semi"))
    return found[0].unionByName(found[1])


def late_batch_restatement(
    loaded: DataFrame, batch: DataFrame, usage: DataFrame, keep: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """The terms whose figures change once a late batch is accepted, with all figures before and after.

    Only trips and executions that an accepted row touches are computed a second
    time: what they were worth is taken off, what they are worth now is added.
    ``keep(df, name)`` writes a table that several steps read.
    """
    added = keep(accepted(loaded, batch), "accepted_late_rows")
    before = keep(_touched(loaded, added), "touched_rows")
    taken = term_figures(before, usage).select(*TERM, *[(-F.col(c)).alias(c) for c in FIGURES])
    change = _stacked([taken, term_figures(before.unionByName(added), usage)], FIGURES)
    changed = change.where(" or ".join(f"{c} != 0" for c in FIGURES))
    change = changed.select(*TERM, *[F.col(c).alias(f"d_{c}") for c in FIGURES])
    published = change.join(term_figures(loaded, usage), TERM, "left")
    columns = []
    for c in FIGURES:
        kind = "bigint" if c == "viajes" else MONEY
        was = F.coalesce(F.col(c), F.lit(0))
        columns += [was.cast(kind).alias(f"{c}_antes"), (was + F.col(f"d_{c}")).cast(kind).alias(f"{c}_despues")]
    return published.select(*TERM, *columns)


def star_reconciliation(trip: DataFrame, maintenance: DataFrame, trip_corrected: DataFrame, maintenance_corrected: DataFrame) -> DataFrame:
    """Per term and measure, the total by the legacy rules, the corrected one and their difference.

    Every term of any of the four facts has a row for each measure.
    """

    def side(prefix: str, driven: DataFrame, serviced: DataFrame, cost: Column) -> list[DataFrame]:
        sums = {"facturacion": _known("facturacion_total"), "costo_chofer": _known("costo_chofer"), "costo_combustible": _known("costo_combustible")}
        return [
            driven.select(*TERM, *[c.alias(f"{prefix}_{name}") for name, c in sums.items()]),
            serviced.select(*TERM, cost.alias(f"{prefix}_costo_mantenimiento")),
        ]

    parts = side("fuente", trip, maintenance, _known("costo"))
    parts += side("corregido", trip_corrected, maintenance_corrected, _known("costo_mano_obra") + _known("costo_materiales"))
    totals = _stacked(parts, [f"{s}_{m}" for s in ("fuente", "corregido") for m in MEASURES])
    pairs = [F.struct(F.lit(m).alias("medida"), F.col(f"fuente_{m}").alias("a"), F.col(f"corregido_{m}").alias("b")) for m in MEASURES]
    rows = totals.select(*TERM, F.explode(F.array(*pairs)).alias("x"))
    return rows.select(
        *TERM,
        "x.medida",
        F.col("x.a").cast(MONEY).alias("valor_fuente"),
        F.col("x.b").cast(MONEY).alias("valor_corregido"),
        (F.col("x.a") - F.col("x.b")).cast(MONEY).alias("diferencia"),
    )
