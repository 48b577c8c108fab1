"""Secrets in texts: patterns that stand alone, and parts that only count together.

A key of letters and digits is no finding by itself, nor is a host name.  Next
to an access identifier they are a usable credential.  Weak candidates are
therefore joined with the stretch of text around each identifier, and reported
only inside one.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fletera.llm.tables import blocks, id_and_text

Span = tuple[int, int, str]

# Findings by themselves, in the order in which equal starts are listed.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "key", "endpoint"]

# Parts of a credential.
IDENTIFIER = re.compile(r"(?:client_id|user(?:name)?|login|account)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]+", re.IGNORECASE | re.ASCII)
KEY = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9._:@/-]+")

# How far from an identifier its other parts may lie; a blank line ends the scope.
REACH = 300


def standing_alone(text: str) -> list[Span]:
    found = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def merged(stretches: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches in order, those that overlap or touch made one."""
    whole: list[tuple[int, int]] = []
    for low, high in sorted(stretches):
        if whole and low <= whole[-1][1]:
            whole[-1] = (whole[-1][0], max(high, whole[-1][1]))
        else:
            whole.append((low, high))
    return whole


def scope(text: str, start: int, end: int) -> tuple[int, int]:
    """The stretch around an identifier in which its other parts count."""
    before = text.rfind("\n\n", max(0, start - REACH), start)
    after = text.find("\n\n", end, end + REACH)
    return max(0, start - REACH) if before < 0 else before, min(len(text), end + REACH) if after < 0 else after


def looks_random(key: str) -> bool:
    """Upper and lower case letters and digits together, as generated keys have and words haven't."""
    return any(map(str.isupper, key)) and any(map(str.islower, key)) and any(map(str.isdigit, key))


def overlapping(spans: list[tuple[int, int]], low: int, high: int) -> list[tuple[int, int]]:
    """Those of the spans, which are in order and apart, that reach into a stretch."""
    return spans[bisect_right(spans, low, key=lambda x: x[1]) : bisect_left(spans, high, key=lambda x: x[0])]


def linked(text: str, alone: list[Span]) -> list[Span]:
    """Weak candidates that lie beside an identifier.

    A key counts beside an identifier; an endpoint counts where the scope also
    holds a key or an assigned secret.  A part that reaches beyond the scope
    counts as a whole.  Parts that touch a finding there aren't repeated.
    """
    names = [(a, b) for a, b, kind in alone if kind == "access"]
    names += [m.span() for m in IDENTIFIER.finditer(text)]
    if not names:
        return []
    taken = merged((a, b) for a, b, _ in alone)
    starts = [a for a, _ in taken]

    def free(a: int, b: int) -> bool:
        i = bisect_left(starts, b)
        return i == 0 or taken[i - 1][1] <= a

    all_keys = [m.span() for m in KEY.finditer(text) if looks_random(m[0])]
    endpoints = [m.span() for m in ENDPOINT.finditer(text)]
    found = set()
    for low, high in merged(scope(text, a, b) for a, b in names):
        beside = lambda spans: [(a, b) for a, b in overlapping(spans, low, high) if free(max(a, low), min(b, high))]
        keys = beside(all_keys)
        found |= {(a, b, "key") for a, b in keys}
        if keys or any(kind != "access" and a < high and low < b for a, b, kind in alone):
            found |= {(a, b, "endpoint") for a, b in beside(endpoints)}
    return list(found)


def secrets_in(text: str) -> tuple[list[Span], list[Span]]:
    """Findings that stand alone, and all findings, each by start and then by kind."""
    alone = standing_alone(text)
    order = lambda x: (x[0], KINDS.index(x[2]))
    return sorted(alone, key=order), sorted(alone + linked(text, alone), key=order)


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("alone", pa.bool_())])


def found_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans of every document: start, end (exclusive), kind, and whether it stands alone.

    Places count characters of the whole text.  A null or empty text has no
    spans, and repeated rows each give their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = []
            for text in block.column("text").to_pylist():
                alone, every = secrets_in(text)
                own = set(alone)
                rows.append([{"start": a, "end": b, "kind": kind, "alone": (a, b, kind) in own} for a, b, kind in every])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(rows, pa.list_(_SPAN))], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<start:int,end:int,kind:string,alone:boolean>>"
    return id_and_text(docs).mapInArrow(run, schema)


def masked(text: str, mask: str = "[secret]") -> str:
    """``text`` with every finding replaced; findings that overlap are replaced as one."""
    parts, done = [], 0
    for start, end, _ in secrets_in(text)[1]:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every finding in ``text`` masked; null texts stay null and all other columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = pa.array([x and masked(x) for x in block.column("text").to_pylist()], pa.string())
            yield block.set_column(block.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(run, docs.schema)
