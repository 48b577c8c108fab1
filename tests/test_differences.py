"""What a late batch and the legacy rules change, on the hand-worked extract and against a full recomputation."""

import tempfile
from decimal import Decimal

import pytest

from compare import normalize
from fletera import jobs
from fletera.plans.differences import FIGURES, TERM, term_figures
from fletera.plans.late import accepted
from fletera.sources.extract import (
    EXTRACT_NAMES,
    EXTRACT_SCHEMA,
    extract_path,
    late_extract_path,
    read_extract,
    read_usage,
    usage_path,
)
from golden import ROWS, trip_row, write_golden

D = Decimal


def with_late_rows(spark, rows):
    folder = write_golden(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    values = [tuple(r.get(c) for c in EXTRACT_NAMES) for r in rows]
    spark.createDataFrame(values, EXTRACT_SCHEMA).write.parquet(f"{folder}/fleet_extract_late.parquet")
    return folder


def test_star_reconciliation_by_hand(spark):
    folder = write_golden(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    expected = {
        ("1Q", "facturacion"): (1350, 4450),
        ("1Q", "costo_chofer"): (270, 410),
        ("1Q", "costo_combustible"): (3000, 4000),
        ("1Q", "costo_mantenimiento"): (760, 427),
        ("2Q", "facturacion"): (0, 1000),
        ("2Q", "costo_chofer"): (20, 20),
        ("2Q", "costo_combustible"): (100, 100),
        ("2Q", "costo_mantenimiento"): (0, 0),
        ("3Q", "facturacion"): (0, 0),
        ("3Q", "costo_chofer"): (0, 0),
        ("3Q", "costo_combustible"): (0, 0),
        ("3Q", "costo_mantenimiento"): (0, 47),
    }
    found = jobs.star_reconciliation(spark, folder).collect()
    assert {(r.cuatrimestre, r.medida): (r.valor_fuente, r.valor_corregido) for r in found} == expected
    assert all(r.anio == 2020 and r.diferencia == r.valor_fuente - r.valor_corregido for r in found)


def test_restatement_by_hand(spark):
    # A row sent again, a further package line of a known trip, and a new trip; all made up.
    late = [
        ROWS[0],
        trip_row(1, "2020-01-10 08:59:00", "2020-01-10 11:01:00", 10, 5),
        trip_row(1, "2020-09-01 00:00:00", "2020-09-01 01:00:00", 1, None),
    ]
    found = jobs.late_batch_restatement(spark, with_late_rows(spark, late)).orderBy("cuatrimestre").collect()
    assert [tuple(r) for r in found] == [
        (2020, "1Q", 4, 4, D(4450), D(4700), D(4410), D(4410), D(427), D(427)),
        (2020, "3Q", 0, 1, D(0), D(1000), D(0), D(110), D(47), D(47)),
    ]


def test_rows_sent_again_change_nothing(spark):
    assert jobs.late_batch_restatement(spark, with_late_rows(spark, ROWS + ROWS[:3])).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_restatement_equals_computing_everything_twice(spark, data_root, name):
    folder = f"{data_root}/{name}"
    loaded, late = (read_extract(spark, p(folder)) for p in (extract_path, late_extract_path))
    usage = read_usage(spark, usage_path(folder))
    figures = lambda m: {tuple(r[:2]): tuple(r[2:]) for r in term_figures(m, usage).select(*TERM, *FIGURES).collect()}
    before, after = figures(loaded), figures(loaded.unionByName(accepted(loaded, late)))
    none = (0,) * 4
    expected = [
        (*term, *[x for pair in zip(before.get(term, none), now) for x in pair])
        for term, now in after.items()
        if before.get(term, none) != now
    ]
    found = [tuple(r) for r in jobs.late_batch_restatement(spark, folder).collect()]
    assert normalize(found) == normalize(expected)
