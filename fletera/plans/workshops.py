"""Workshops: their peak load, the trucks they serve, the materials they hand out together, and entries made twice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fletera.functions.calendar import midnight, term_label, term_number
from fletera.plans.activity import EXECUTION_KEY
from fletera.plans.network import smallest_connected

# Base-2 logarithm of the plates a sketch holds before it estimates; its error is then about 1 in 130.
SKETCH_SIZE = 14

# Share of all baskets that must hold a set of materials, in percent.
FREQUENT = 1


def _term_index(ts: str) -> Column:
    """Terms numbered without gaps over the years."""
    return F.year(ts) * 3 + term_number(ts) - 1


def _index_year(index: Column) -> Column:
    return F.floor(index / 3).cast("int")


def _index_start(index: Column) -> Column:
    return midnight(F.make_date(_index_year(index), (index % 3) * 4 + 1, F.lit(1)))


def workshop_peak_load(m: DataFrame) -> DataFrame:
    """The most executions in progress at one moment, per workshop and term, and the first such moment.

    Starts and ends count.  Running sums of starts and ends give the number in
    progress; each day has its own window and takes over one number from the days
    before, so a workshop with most of the rows spreads over many tasks.
    """
    done = m.dropna(subset=["ORDEN_TRABAJO_FECHA", "TALLER_MAIL", "TAREA_FECHA_INICIO", "TAREA_FECHA_FIN"])
    done = done.where("TAREA_FECHA_INICIO <= TAREA_FECHA_FIN").select(*EXECUTION_KEY).distinct()
    terms = F.explode(F.sequence(_term_index("TAREA_FECHA_INICIO"), _term_index("TAREA_FECHA_FIN")))
    parts = done.select(F.col("TALLER_MAIL").alias("taller_mail"), "TAREA_FECHA_INICIO", "TAREA_FECHA_FIN", terms.alias("t"))
    start = F.greatest("TAREA_FECHA_INICIO", _index_start(F.col("t")))
    starts = parts.select("taller_mail", "t", start.alias("momento"), F.lit(1).alias("abre"), F.lit(0).alias("cierra"))
    # An execution that goes on into the next term has no end in this one.
    ends = parts.where(_term_index("TAREA_FECHA_FIN") == F.col("t"))
    ends = ends.select("taller_mail", "t", F.col("TAREA_FECHA_FIN").alias("momento"), F.lit(0), F.lit(1))
    moments = starts.union(ends).groupBy("taller_mail", "t", "momento").agg(F.sum("abre").alias("abre"), F.sum("cierra").alias("cierra"))
    moments = moments.withColumn("dia", F.to_date("momento"))

    earlier = lambda line: line.rowsBetween(Window.unboundedPreceding, -1)
    of_day = Window.partitionBy("taller_mail", "t", "dia").orderBy("momento")
    of_term = Window.partitionBy("taller_mail", "t").orderBy("dia")
    days = moments.groupBy("taller_mail", "t", "dia").agg(F.sum(F.col("abre") - F.col("cierra")).alias("quedan"))
    days = days.select("taller_mail", "t", "dia", F.coalesce(F.sum("quedan").over(earlier(of_term)), F.lit(0)).alias("ayer"))
    # Whoever ends at this moment is still there.
    today = F.sum("abre").over(of_day) - F.coalesce(F.sum("cierra").over(earlier(of_day)), F.lit(0))
    load = moments.withColumn("hoy", today).join(days, ["taller_mail", "t", "dia"]).withColumn("carga", F.col("ayer") + F.col("hoy"))
    peaks = load.groupBy("taller_mail", "t").agg(
        F.max("carga").alias("maximo"), F.min_by("momento", F.struct(-F.col("carga"), F.col("momento"))).alias("momento")
    )
    label = F.concat((F.col("t") % 3 + 1).cast("string"), F.lit("Q"))
    return peaks.select("taller_mail", _index_year(F.col("t")).alias("anio"), label.alias("cuatrimestre"), "maximo", "momento")


def served_trucks(m: DataFrame) -> DataFrame:
    """One sketch of the plates each workshop served in each term, to be stored."""
    served = m.dropna(subset=["TALLER_MAIL", "CAMION_PATENTE", "ORDEN_TRABAJO_FECHA"])
    return served.groupBy(
        F.col("TALLER_MAIL").alias("taller_mail"),
        F.year("ORDEN_TRABAJO_FECHA").alias("anio"),
        term_label("ORDEN_TRABAJO_FECHA").alias("cuatrimestre"),
    ).agg(F.theta_sketch_agg("CAMION_PATENTE", SKETCH_SIZE).alias("camiones"))


def trucks_by_term_run(sketches: DataFrame) -> DataFrame:
    """Distinct trucks per workshop over every run of terms, and those served in each of its terms.

    Answers come from the stored sketches alone.  The list of terms, three a year,
    is the only thing ordered as a whole.
    """
    terms = sketches.select("anio", "cuatrimestre").distinct()
    terms = terms.withColumn("n", F.row_number().over(Window.orderBy("anio", "cuatrimestre")))
    terms = terms.withColumn("ultimo", F.max("n").over(Window.partitionBy()))
    first = terms.select(F.col("n").alias("desde"), F.col("anio").alias("anio_desde"), F.col("cuatrimestre").alias("cuatrimestre_desde"))
    last = terms.select(F.col("n").alias("hasta"), F.col("anio").alias("anio_hasta"), F.col("cuatrimestre").alias("cuatrimestre_hasta"))
    placed = sketches.join(terms, ["anio", "cuatrimestre"])
    runs = placed.withColumn("desde", F.explode(F.sequence(F.lit(1), "n"))).withColumn("hasta", F.explode(F.sequence("n", "ultimo")))
    merged = runs.groupBy("taller_mail", "desde", "hasta").agg(
        F.theta_sketch_estimate(F.theta_union_agg("camiones", SKETCH_SIZE)).alias("camiones_aprox"),
        F.theta_sketch_estimate(F.theta_intersection_agg("camiones")).alias("en_comun"),
        F.count("*").alias("terminos"),
    )
    always = F.when(F.col("terminos") == F.col("hasta") - F.col("desde") + 1, F.col("en_comun")).otherwise(0)
    return merged.join(first, "desde").join(last, "hasta").select(
        "taller_mail",
        "anio_desde",
        "cuatrimestre_desde",
        "anio_hasta",
        "cuatrimestre_hasta",
        "camiones_aprox",
        always.cast("long").alias("constantes_aprox"),
    )


def materials_used_together(m: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Sets of materials that at least FREQUENT percent of all baskets hold, one row for each material of a set.

    An execution's basket is the set of its material codes.  Frequent sets grow by
    FP-growth, whose tasks each take the baskets of some materials.
    """
    used = m.dropna(subset=["ORDEN_TRABAJO_FECHA", "MATERIAL_COD"])
    baskets = keep(used.groupBy(*EXECUTION_KEY).agg(F.collect_set("MATERIAL_COD").alias("items")).select("items"), "baskets")
    n = baskets.count()
    # A little below the limit, which the exact comparison then draws.
    sets = FPGrowth(minSupport=FREQUENT / 100 * (1 - 1e-9)).fit(baskets).freqItemsets.where(100 * F.col("freq") >= FREQUENT * n)
    sets = keep(sets.select(F.array_sort("items").alias("items"), "freq"), "frequent_sets")
    rows = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consecuente"))
    rows = rows.withColumn("antecedente", F.array_remove("items", F.col("consecuente")))
    before = sets.select(F.col("items").alias("antecedente"), F.col("freq").alias("de_antecedente"))
    after = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consecuente"), F.col("freq").alias("de_consecuente"))
    trust = F.col("freq") / F.col("de_antecedente")
    return rows.join(before, "antecedente").join(after, "consecuente").select(
        "antecedente",
        "consecuente",
        F.col("freq").alias("ejecuciones"),
        trust.alias("confianza"),
        (trust / (F.col("de_consecuente") / F.lit(n))).alias("mejora"),
    )


def _without_up_to_two(text: Column) -> Column:
    """Hashes of a text and of all that is left of it without one or two of its characters."""
    without = lambda s, i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))
    one = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: without(text, i))
    # The second character follows the first, so no pair comes up twice.
    rest = lambda s, i: F.when(
        i < F.length(s), F.transform(F.sequence(i + 1, F.length(s)), lambda j: F.xxhash64(without(s, j)))
    ).otherwise(F.array().cast("array<bigint>"))
    two = F.flatten(F.transform(one, rest))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.transform(one, lambda s: F.xxhash64(s)), two))


def merge_duplicate_workshops(entries: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Each entry with the smallest id among the entries of the same workshop, and their number.

    Entries of one city belong together if at most two typing errors in name and
    address lead from one to the other, directly or through further entries; case
    doesn't matter.  Two such texts have something in common that each reaches by
    leaving out two characters at most, so only texts that share such a remainder
    are compared.  Entries without name, address or city stand alone.
    """
    typed = entries.select("entry_id", F.lower("city").alias("city"), F.lower("name").alias("name"), F.lower("address").alias("address"))
    whole = typed.dropna(subset=["name", "address", "city"])
    # Repeated texts are compared once, under their smallest id.
    texts = keep(whole.groupBy("city", "name", "address").agg(F.min("entry_id").alias("id")), "workshop_texts")
    remainders = F.explode(_without_up_to_two(F.concat_ws("\n", "name", "address")))
    keys = texts.select("id", "city", remainders.alias("rest")).select("id", F.xxhash64("city", "rest").alias("key"))
    shared = keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1").select("id", "key")
    shared = keep(shared, "shared_remainders")
    pairs = shared.join(shared.select(F.col("id").alias("other"), "key"), "key").where("id < other").select("id", "other").distinct()
    other = texts.select(*[F.col(c).alias(f"other_{c}") for c in texts.columns]).withColumnRenamed("other_id", "other")
    errors = F.levenshtein("name", "other_name") + F.levenshtein("address", "other_address")
    links = pairs.join(texts, "id").join(other, "other").where((F.col("city") == F.col("other_city")) & (errors <= 2))
    groups = smallest_connected(keep(links.select(F.col("id").alias("a"), F.col("other").alias("b")), "workshop_links"))
    named = whole.join(texts, ["city", "name", "address"]).join(groups, F.col("id") == F.col("node"), "left")
    found = named.select("entry_id", F.coalesce("smallest", "id").alias("grupo"))
    sizes = found.groupBy("grupo").agg(F.count("*").alias("entradas"))
    alone = typed.where("name is null or address is null or city is null")
    return found.join(sizes, "grupo").select("entry_id", "grupo", "entradas").union(
        alone.select("entry_id", F.col("entry_id"), F.lit(1).cast("long"))
    )
