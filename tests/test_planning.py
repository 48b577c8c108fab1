"""Empty moves against a walk through each truck's trips, and values that no declared type holds."""

from collections import Counter
from itertools import groupby

from fletera import jobs
from fletera.plans.activity import TRIP_KEY
from fletera.plans.declared_types import misfits
from fletera.sources.extract import EXTRACT_SCHEMA


def walked(rows):
    """Moves counted trip by trip; nulls come first."""
    start, end, *_, origin, destination, plate = range(len(TRIP_KEY))
    trips = [r for r in rows if None not in (r[start], r[origin], r[destination])]
    order = lambda r: (r[plate], r[start], r[end] is not None, r[end] or r[start], r[origin], r[destination])
    moves = Counter()
    for _, own in groupby(sorted(trips, key=order), key=lambda r: r[plate]):
        own = list(own)
        moves.update((a[destination], b[origin]) for a, b in zip(own, own[1:]) if a[destination] != b[origin])
    return moves


def test_empty_moves(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        expected = walked(map(tuple, jobs.raw_extract(spark, folder).select(*TRIP_KEY).distinct().collect()))
        km = {(r["origen"], r["destino"]): r["km_min"] for r in jobs.shortest_route_km(spark, folder).collect()}
        found = jobs.empty_repositioning(spark, folder).collect()
        assert {(r["desde"], r["hasta"]): r["traslados"] for r in found} == expected
        for r in found:
            way = km.get((r["desde"], r["hasta"]))
            assert (r["km_min"], r["km_vacios"]) == (way, way and way * r["traslados"])


def test_values_that_fit_no_declared_type(spark):
    # Made-up values, all stored as text.
    values = {
        "CHOFER_NRO_LEGAJO": ["7", "7.0", "7.5", "2147483648", "seven", None],
        "VIAJE_FECHA_INICIO": ["2021-03-04", "2021-03-04 10:00:00", "2021-02-30", "2021", "", "soon"],
        "PAQUETE_PRECIO": ["1.999", "1e3", "99999999999999999", "1,5", "", "-3"],
        "MATERIAL_COD": ["a" * 100, "a" * 101, "a" * 101, "", " ", None],
    }
    columns = ", ".join(f"{n} string" for n in EXTRACT_SCHEMA.names)
    rows = [tuple(values.get(n, [None] * 6)[i] for n in EXTRACT_SCHEMA.names) for i in range(6)]
    found = {(r["columna"], r["valor"]): r["filas"] for r in misfits(spark.createDataFrame(rows, columns), "t").collect()}
    assert found == {
        ("CHOFER_NRO_LEGAJO", "7.5"): 1,
        ("CHOFER_NRO_LEGAJO", "2147483648"): 1,
        ("CHOFER_NRO_LEGAJO", "seven"): 1,
        ("VIAJE_FECHA_INICIO", "2021-02-30"): 1,
        ("VIAJE_FECHA_INICIO", "2021"): 1,
        ("VIAJE_FECHA_INICIO", ""): 1,
        ("VIAJE_FECHA_INICIO", "soon"): 1,
        ("PAQUETE_PRECIO", "99999999999999999"): 1,
        ("PAQUETE_PRECIO", "1,5"): 1,
        ("PAQUETE_PRECIO", ""): 1,
        ("MATERIAL_COD", "a" * 101): 2,
    }
