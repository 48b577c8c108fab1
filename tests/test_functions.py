import datetime as dt

from pyspark.sql import functions as F

from fletera.functions.calendar import days_between, hours_between, term_first_day, term_label, term_last_day, years_between
from fletera.functions.text import strip_numeric_suffix


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_boundaries_crossed(spark):
    rows = [
        (ts("2020-01-10 08:59:00"), ts("2020-01-10 11:01:00"), 3, 0),
        (ts("2020-01-10 10:59:00"), ts("2020-01-10 11:01:00"), 1, 0),
        (ts("2020-01-10 23:00:00"), ts("2020-01-11 01:00:00"), 2, 1),
        (ts("2020-02-01 00:00:00"), ts("2020-02-02 00:00:00"), 24, 1),
        (ts("2020-03-10 00:00:00"), ts("2020-03-10 00:00:00"), 0, 0),
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz, h int, d int")
    out = df.select(hours_between("s", "e").alias("hh"), days_between("s", "e").alias("dd"), "h", "d").collect()
    assert [(r.hh, r.dd) for r in out] == [(r.h, r.d) for r in out]


def test_age_is_year_difference(spark):
    df = spark.createDataFrame([(ts("1990-12-31 00:00:00"), ts("2020-01-01 00:00:00"))], "b timestamp_ntz, e timestamp_ntz")
    assert df.select(years_between("b", "e")).first()[0] == 30


def test_terms(spark):
    df = spark.createDataFrame(
        [(ts("2020-01-01 00:00:00"),), (ts("2020-04-30 23:59:00"),), (ts("2020-05-01 00:00:00"),), (ts("2021-12-31 10:00:00"),)],
        "t timestamp_ntz",
    )
    out = df.select(
        term_label("t").alias("q"),
        F.year("t").alias("y"),
    ).select("q", term_first_day("y", "q").alias("f"), term_last_day("y", "q").alias("l")).collect()
    assert [r.q for r in out] == ["1Q", "1Q", "2Q", "3Q"]
    assert str(out[0].f) == "2020-01-01" and str(out[0].l) == "2020-04-30"
    assert str(out[2].f) == "2020-05-01" and str(out[2].l) == "2020-08-31"
    assert str(out[3].f) == "2021-09-01" and str(out[3].l) == "2021-12-31"


def test_strip_numeric_suffix(spark):
    cases = [
        ("Filtro1", "Filtro"),
        ("Filtro 12", "Filtro 1"),
        ("Filtro", "Filtro"),
        ("Correa 7", "Correa "),
        ("Aceite$", "Aceite"),
        ("Junta-", "Junta"),
        ("", ""),
        (None, None),
        ("Bujía9", "Bujía"),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "d string")
    got = [r[0] for r in df.select(strip_numeric_suffix("d")).collect()]
    assert got == [b for _, b in cases]
