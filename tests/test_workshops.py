"""Workshop jobs against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest

from fletera import jobs
from fletera.plans.activity import EXECUTION_KEY
from fletera.plans.workshops import merge_duplicate_workshops
from fletera.sources.extract import read_workshop_entries


def errors(a, b):
    """Typing errors between two texts, by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def grouped(rows):
    """Groups by comparing all pairs of one city."""
    group = {i: i for i, *_ in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    whole = [(i, *map(str.lower, rest)) for i, *rest in rows if None not in rest]
    for (i, n, a, c), (j, m, b, d) in combinations(whole, 2):
        if c == d and abs(len(n) - len(m)) < 3 and errors(n, m) + errors(a, b) <= 2:
            x, y = sorted((top(i), top(j)))
            group[y] = x
    sizes = Counter(map(top, group))
    return sorted((i, top(i), sizes[top(i)]) for i in group)


def made_up_entries():
    rng = random.Random(2)
    names = ["Taller Uno", "Taller Dos", "A", "", "Ñandú"]
    rows = [(900, None, "x", "y"), (901, "x", None, "y"), (902, "x", "y", None)]
    for i in range(300):
        text = list(f"{rng.choice(names)}|Calle {rng.choice([1, 12, 123])}")
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randrange(len(text))
            if text[at] != "|":
                text[at] = rng.choice(["", "é", "xx", text[at].upper(), "9"])
        name, address = "".join(text).split("|")
        rows.append((i, name, address, rng.choice(["Rosario", "ROSARIO", "Salta"])))
    return rows


def test_entries_made_twice(spark):
    keep = lambda df, name: df.persist()
    rows = made_up_entries()
    found = merge_duplicate_workshops(spark.createDataFrame(rows, "entry_id long, name string, address string, city string"), keep)
    assert sorted(map(tuple, found.collect())) == grouped(rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_entries_made_twice(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = [tuple(r) for r in read_workshop_entries(spark, folder).select("entry_id", "name", "address", "city").collect()]
    assert sorted(map(tuple, jobs.merged_workshop_entries(spark, folder).collect())) == grouped(rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_materials_used_together(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = jobs.raw_extract(spark, folder).where("ORDEN_TRABAJO_FECHA is not null and MATERIAL_COD is not null")
    baskets = {}
    for *key, code in rows.select(*EXECUTION_KEY, "MATERIAL_COD").collect():
        baskets.setdefault(tuple(key), set()).add(code)
    count = Counter(s for b in baskets.values() for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    n = len(baskets)
    expected = {}
    for items, times in count.items():
        if len(items) > 1 and 100 * times >= n:
            for one in items:
                rest = tuple(x for x in items if x != one)
                trust = times / count[rest]
                expected[rest, one] = (times, round(trust, 9), round(trust / (count[(one,)] / n), 9))
    found = jobs.materials_used_together(spark, folder).collect()
    assert {(tuple(r[0]), r[1]): (r[2], round(r[3], 9), round(r[4], 9)) for r in found} == expected
    assert expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_trucks_of_every_run_of_terms(spark, data_root, name):
    folder = f"{data_root}/{name}"
    served = {}
    rows = jobs.raw_extract(spark, folder).dropna(subset=["TALLER_MAIL", "CAMION_PATENTE", "ORDEN_TRABAJO_FECHA"])
    for mail, plate, day in rows.select("TALLER_MAIL", "CAMION_PATENTE", "ORDEN_TRABAJO_FECHA").distinct().collect():
        served.setdefault(mail, {}).setdefault((day.year, f"{(day.month - 1) // 4 + 1}Q"), set()).add(plate)
    terms = sorted({t for own in served.values() for t in own})
    expected = {}
    for mail, own in served.items():
        for i in range(len(terms)):
            for j in range(i, len(terms)):
                sets = [own.get(t, set()) for t in terms[i : j + 1]]
                if any(sets):
                    expected[mail, *terms[i], *terms[j]] = len(set.union(*sets)), len(set.intersection(*sets))
    found = {tuple(r[:5]): tuple(r[5:]) for r in jobs.workshop_trucks_by_term_run(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for run, (union, common) in expected.items():
        assert all(abs(a - b) <= 0.05 * union for a, b in zip(found[run], (union, common))), run
