"""Operators checked against brute force on small inputs made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from fletera.operators.relational import pick_per_key
from fletera.plans.analytics import overlapping_trips, truck_utilization_by_term
from fletera.plans.network import route_network_components, shortest_route_km
from fletera.sources.extract import EXTRACT_NAMES, EXTRACT_SCHEMA


def brute_overlaps(s, e):
    n = len(s)
    return [any(j != i and s[j] < e[i] and s[i] < e[j] for j in range(n)) for i in range(n)]


def _rows(spark, dicts):
    return spark.createDataFrame([tuple(d.get(c) for c in EXTRACT_NAMES) for d in dicts], EXTRACT_SCHEMA)


def test_overlapping_trips_job(spark):
    base = dt.datetime(2021, 3, 1)
    rng = random.Random(5)
    trips = []
    for _ in range(120):
        plate = rng.choice(["P1", "P1", "P1", "P2", "P3"])
        start = base + dt.timedelta(hours=rng.randint(0, 600))
        end = start + dt.timedelta(hours=rng.randint(-5, 12))
        trips.append({"CAMION_PATENTE": plate, "VIAJE_FECHA_INICIO": start, "VIAJE_FECHA_FIN": end,
                      "VIAJE_CONSUMO_COMBUSTIBLE": rng.randint(1, 3)})
    rows = trips + trips[:5]  # repeated lines are one trip
    got = {r["patente"]: (r["trips"], r["overlapping"]) for r in overlapping_trips(_rows(spark, rows)).collect()}
    distinct = {tuple(sorted(t.items())) for t in trips}
    by_plate = defaultdict(list)
    for t in distinct:
        d = dict(t)
        by_plate[d["CAMION_PATENTE"]].append((d["VIAJE_FECHA_INICIO"], d["VIAJE_FECHA_FIN"]))
    want = {}
    for plate, iv in by_plate.items():
        flags = brute_overlaps([a for a, _ in iv], [b for _, b in iv])
        want[plate] = (len(iv), sum(flags))
    assert got == want


def test_workshop_days_count_once_however_long_the_spans(spark):
    day = lambda n, month=1, year=2021: dt.datetime(year, month, n)
    spans = [(day(1), day(3)), (day(2), day(2)), (day(3), day(5)), (day(9), day(9)), (day(8), day(7)), (day(1), day(31, 12, 9999))]
    rows = [
        {"CAMION_PATENTE": "P1", "ORDEN_TRABAJO_FECHA": day(1), "TAREA_CODIGO": i, "TAREA_FECHA_INICIO": a, "TAREA_FECHA_FIN": b}
        for i, (a, b) in enumerate(spans)
    ]
    got = {r["anio"]: r["dias_taller"] for r in truck_utilization_by_term(_rows(spark, rows)).collect()}
    assert got == {2021: 6, 9999: (dt.date(9999, 12, 31) - dt.date(2021, 1, 1)).days + 1}


def _edges(spark, edges):
    return _rows(
        spark,
        [{"RECORRIDO_CIUDAD_ORIGEN": a, "RECORRIDO_CIUDAD_DESTINO": b, "RECORRIDO_KM": w} for a, b, w in edges],
    )


def test_components_match_union_find(spark):
    edges = [("b", "c", 1), ("c", "d", 1), ("x", "y", 2), ("e", "e", 1), ("d", "a", 3), ("z", "y", 1)]
    got = {r["ciudad"]: r["red"] for r in route_network_components(_edges(spark, edges)).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "x": "x", "y": "x", "z": "x"}


def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(11)
    nodes = [f"n{i}" for i in range(9)]
    edges = [(rng.choice(nodes), rng.choice(nodes), rng.randint(1, 9)) for _ in range(25)]
    edges += [("n0", "n1", 2), ("n1", "n2", 2), ("n0", "n2", 4)]
    got = {(r["origen"], r["destino"]): (r["km_min"], r["tramos"]) for r in shortest_route_km(_edges(spark, edges)).collect()}
    inf = (10**9, 10**9)
    best = defaultdict(lambda: inf)
    for a, b, w in edges:
        if a != b:
            best[(a, b)] = min(best[(a, b)], (w, 1))
    for k in nodes:
        for i in nodes:
            for j in nodes:
                if i == j or best[(i, k)] == inf or best[(k, j)] == inf:
                    continue
                cand = (best[(i, k)][0] + best[(k, j)][0], best[(i, k)][1] + best[(k, j)][1])
                best[(i, j)] = min(best[(i, j)], cand)
    want = {k: v for k, v in best.items() if v != inf and k[0] != k[1]}
    assert got == want
    assert got[("n0", "n2")] == (4, 1)


def test_pick_per_key_takes_the_highest_allowed_row(spark):
    schema = "k int, by int, value int, allowed boolean"
    rows = [(1, 5, 50, True), (1, 9, 90, False), (1, None, 70, True), (2, None, 20, True), (2, 3, 30, False), (3, 1, 10, False)]
    df = spark.createDataFrame(rows, schema)
    picked = pick_per_key(df, ["k"], "value", "by", "v", F.col("allowed"), [F.sum("value").alias("total")])
    assert {tuple(r) for r in picked.collect()} == {(1, 50, 210), (2, 20, 50), (3, None, 10)}
