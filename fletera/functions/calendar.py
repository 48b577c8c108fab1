"""Date and time column expressions.

Differences between timestamps count *boundaries crossed*, the way the legacy
warehouse counts them: 23:00 to 01:00 the next day is one day, 10:59 to 11:01
is one hour.  Spark's ``timestampdiff`` counts whole elapsed units instead, so
these helpers are built from calendar fields.

A term (cuatrimestre) is four months: '1Q' January-April, '2Q' May-August and
'3Q' September-December.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Midnights crossed from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``."""
    s, e = _col(start), _col(end)
    return days_between(s, e) * F.lit(24) + F.hour(e) - F.hour(s)


def years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Year boundaries crossed; the legacy warehouse uses it as a person's age."""
    return F.year(_col(end)) - F.year(_col(start))


def term_number(ts: ColumnOrName) -> Column:
    """1, 2 or 3: the four-month term of the year ``ts`` falls in."""
    return (F.floor((F.month(_col(ts)) - F.lit(1)) / F.lit(4)) + F.lit(1)).cast("int")


def term_label(ts: ColumnOrName) -> Column:
    """'1Q', '2Q' or '3Q' for ``ts``; null for a null timestamp."""
    return F.concat(term_number(ts).cast("string"), F.lit("Q"))


def label_number(label: ColumnOrName) -> Column:
    """The term number of a '1Q'/'2Q'/'3Q' label."""
    return F.substring(_col(label), 1, 1).cast("int")


def term_first_day(year: ColumnOrName, label: ColumnOrName) -> Column:
    """First day (a date) of the term ``label`` of ``year``."""
    q = label_number(label)
    return F.make_date(_col(year), (q - F.lit(1)) * F.lit(4) + F.lit(1), F.lit(1))


def term_last_day(year: ColumnOrName, label: ColumnOrName) -> Column:
    """Last day (a date) of the term ``label`` of ``year``."""
    q = label_number(label)
    return F.last_day(F.make_date(_col(year), q * F.lit(4), F.lit(1)))


def midnight(day: ColumnOrName) -> Column:
    """A date read as a zone-less timestamp at 00:00:00."""
    return _col(day).cast("timestamp_ntz")
