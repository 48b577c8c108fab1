"""The route network: connected groups of cities and shortest road distances.

Both are iterative graph computations expressed as DataFrame joins and
aggregations.  Each round is one distributed join and aggregation; the only
value brought to the driver per round is a single count that says whether
anything changed.  Lineage is cut every round with a reliable checkpoint
so that long iterations neither grow the plan nor lose work to a lost
executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera.plans.activity import TRIP_KEY
from fletera.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def route_edges(m: DataFrame) -> DataFrame:
    return (
        m.where(F.col("RECORRIDO_CIUDAD_ORIGEN").isNotNull() & F.col("RECORRIDO_CIUDAD_DESTINO").isNotNull())
        .select(F.col("RECORRIDO_CIUDAD_ORIGEN").alias("a"), F.col("RECORRIDO_CIUDAD_DESTINO").alias("b"))
        .distinct()
    )


def smallest_connected(links: DataFrame) -> DataFrame:
    """Each node of the links (a, b) with the smallest node it is connected to.

    Min-label propagation over the undirected edges: every round a node takes
    the smallest label among itself and its neighbours, then jumps to its
    label's own label (pointer jumping), which shortens the number of rounds
    from the network's diameter to roughly its logarithm.  Stops when no label
    changes.
    """
    und = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    labels = und.select(F.col("a").alias("node")).distinct().withColumn("smallest", F.col("node"))
    while True:
        offers = und.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "smallest")
        step = labels.unionByName(offers).groupBy("node").agg(F.min("smallest").alias("smallest"))
        parent = step.select(F.col("node").alias("smallest"), F.col("smallest").alias("_grand"))
        new = step.join(parent, "smallest", "left").select(
            "node", F.least(F.col("smallest"), F.coalesce(F.col("_grand"), F.col("smallest"))).alias("smallest")
        )
        new = _cut(new)
        changed = new.join(labels.withColumnRenamed("smallest", "_old"), "node").where(
            F.col("smallest") != F.col("_old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels.select("node", "smallest")


def route_network_components(m: DataFrame) -> DataFrame:
    """Each city with the smallest city name of its connected component."""
    return smallest_connected(route_edges(m)).select(F.col("node").alias("ciudad"), F.col("smallest").alias("red"))


def route_network_by_year(m: DataFrame) -> DataFrame:
    """Each year's connected groups of cities through the routes driven in it, with their trips.

    A node is a city in one year, so all years are connected in the same few
    rounds and no link leads from one year to another.  Trips without start,
    origin or destination are left out.
    """
    origin, destination = "RECORRIDO_CIUDAD_ORIGEN", "RECORRIDO_CIUDAD_DESTINO"
    trips = m.dropna(subset=["VIAJE_FECHA_INICIO", origin, destination]).select(*TRIP_KEY).distinct()
    node = lambda city: F.struct(F.year("VIAJE_FECHA_INICIO").alias("anio"), F.col(city).alias("ciudad"))
    driven = trips.groupBy(node(origin).alias("a"), node(destination).alias("b")).agg(F.count("*").alias("viajes"))
    driven = _cut(driven)
    groups = smallest_connected(driven)
    totals = driven.join(groups, driven["a"] == groups["node"]).groupBy("smallest").agg(F.sum("viajes").alias("viajes"))
    return groups.join(totals, "smallest").select(
        F.col("node.anio").alias("anio"),
        F.col("node.ciudad").alias("ciudad"),
        F.col("smallest.ciudad").alias("red"),
        "viajes",
    )


def shortest_route_km(m: DataFrame) -> DataFrame:
    """Shortest directed road distance and fewest legs among shortest paths, for every reachable pair.

    Path doubling over the distance table: each round joins the table of best
    known (km, legs) paths with itself, so after r rounds every path of up to
    2^r legs is covered and the rounds needed grow with the logarithm of the
    network's diameter.  (km, legs) pairs compare lexicographically, so equal
    distances keep the path with fewer legs; sub-paths of such optimal paths are
    optimal, which is what makes the doubling exact.
    """
    edges = (
        m.where(
            F.col("RECORRIDO_CIUDAD_ORIGEN").isNotNull()
            & F.col("RECORRIDO_CIUDAD_DESTINO").isNotNull()
            & F.col("RECORRIDO_KM").isNotNull()
        )
        .groupBy(F.col("RECORRIDO_CIUDAD_ORIGEN").alias("origen"), F.col("RECORRIDO_CIUDAD_DESTINO").alias("destino"))
        .agg(F.min(F.col("RECORRIDO_KM").cast("long")).alias("_km"))
        .where(F.col("origen") != F.col("destino"))
        .select("origen", "destino", F.struct(F.col("_km").alias("km"), F.lit(1).alias("legs")).alias("d"))
    )
    best = edges
    while True:
        a = best.select(F.col("origen"), F.col("destino").alias("_mid"), F.col("d").alias("_d1"))
        b = best.select(F.col("origen").alias("_mid"), F.col("destino"), F.col("d").alias("_d2"))
        joined = a.join(b, "_mid").where(F.col("origen") != F.col("destino")).select(
            "origen",
            "destino",
            F.struct(
                (F.col("_d1.km") + F.col("_d2.km")).alias("km"), (F.col("_d1.legs") + F.col("_d2.legs")).alias("legs")
            ).alias("d"),
        )
        new = best.unionByName(joined).groupBy("origen", "destino").agg(F.min("d").alias("d"))
        new = _cut(new)
        changed = (
            new.join(best.withColumnRenamed("d", "_old"), ["origen", "destino"], "left")
            .where(F.col("_old").isNull() | (F.col("d") < F.col("_old")))
            .limit(1)
            .count()
        )
        best = new
        if changed == 0:
            break
    return best.select("origen", "destino", F.col("d.km").alias("km_min"), F.col("d.legs").cast("int").alias("tramos"))
