"""Published extracts: replacements are one to one, unlike any original, and stay the same."""

import pytest
from pyspark.sql import functions as F

from fletera import jobs
from fletera.plans.sharing import NUMBERS, ROLES, TEXTS, _replaced, replaced_number
from fletera.sources.extract import EXTRACT_NAMES, EXTRACT_SCHEMA

KINDS = [*TEXTS, *NUMBERS]
PERSONAL = [f"{role}_{kind}" for role in ROLES for kind in [*KINDS, "FECHA_NAC"]]


def values(df, kind):
    both = [df.select(F.col(f"{role}_{kind}").alias("v")) for role in ROLES]
    return {r["v"] for r in both[0].union(both[1]).where("v is not null").distinct().collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_rows(spark, data_root, folder):
    where = f"{data_root}/{folder}"
    original = jobs.raw_extract(spark, where).unionByName(spark.read.parquet(f"{where}/fleet_extract_late.parquet"))
    shared = jobs.pseudonymous_extract(spark, where)
    assert [(f.name, f.dataType) for f in shared.schema] == [
        ("lote", shared.schema["lote"].dataType), *[(f.name, f.dataType) for f in EXTRACT_SCHEMA]
    ]
    rest = [c for c in EXTRACT_NAMES if c not in PERSONAL]
    assert original.select(rest).exceptAll(shared.select(rest)).isEmpty() and shared.count() == original.count()
    for kind in KINDS:
        before, after = values(original, kind), values(shared, kind)
        assert len(before) == len(after) and not before & after
    # Staff are told apart and found again as before.
    people = lambda df: sorted(
        r["count"] for r in df.groupBy(*[f"CHOFER_{k}" for k in KINDS], F.year("CHOFER_FECHA_NAC")).count().collect()
    )
    assert people(original) == people(shared)
    assert shared.exceptAll(jobs.pseudonymous_extract(spark, where)).isEmpty()


def test_numbers_at_the_edges_of_their_types(spark):
    edges = {"NRO_LEGAJO": 2**63 - 1, "DNI": 10**18 - 1, "TELEFONO": 2**31 - 1}
    for kind, largest in edges.items():
        given = [0, 1, 2, largest - 1, largest, -1, -largest, None]
        rows = spark.createDataFrame([(v,) for v in given], "v long").select("v", replaced_number(F.col("v"), "k", kind).alias("r"))
        found = {r["v"]: r["r"] for r in rows.collect()}
        assert found.pop(None) is None
        assert len(set(found.values())) == len(found)
        assert all((r < 0) == (v >= 0) and -largest - 1 <= r <= largest for v, r in found.items())


def test_known_numbers_keep_their_replacements(spark):
    # The key is made up for the test.
    rows = spark.createDataFrame([(12345,)] * 5, "v long")
    kept = {"NRO_LEGAJO": -736226509101106049, "DNI": -304830258362907070, "TELEFONO": -572469651}
    for kind, expected in kept.items():
        found = rows.select(replaced_number(F.col("v"), "made-up key", kind).alias("r")).collect()
        assert [r["r"] for r in found] == [expected] * 5


def test_a_repeated_number_is_worked_out_once():
    _replaced.cache_clear()
    assert len({_replaced(7, "made-up key", "DNI") for _ in range(100)}) == 1
    assert _replaced.cache_info().misses == 1
