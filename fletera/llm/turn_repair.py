"""The cheapest repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  Each turn can be kept, given another role or
deleted, and empty turns can be inserted anywhere.

The repair is weighted CYK parsing.  A symbol of the grammar, (p, q), derives the
stretches that lead from state p of a conversation to state q; its rules are
(p, q) -> (p, r) (r, q).  A cell holds, for every symbol, the least (cost, audit)
that turns a span of turns into such a stretch, insertions before, inside and after
it included.  Cells are combined from short spans to long ones.  Every way to cut a
span gives the same cell, since each stretch passes the cut in some state r; so a
span is cut in the middle alone, and work grows with the length of a conversation,
not with its cube.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# Added to a turn that stays although its text breaks off.
CUT_OFF = 3

# States: nothing said yet, after the system's turn, after a user's, after an assistant's.
STATES = range(4)
FOLLOWING = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SOUND_ENDS = (0, 3)

# Turns of a conversation that go into one value before the values are joined.
CHUNK = 1 << 16

Cell = dict[tuple[int, int], tuple[int, str]]


def _combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    cell: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in STATES:
            if (r, q) in right:
                more, rest = right[r, q]
                found = (cost + more, audit + rest)
                if (p, q) not in cell or found < cell[p, q]:
                    cell[p, q] = found
    return cell


def _insertions() -> Cell:
    """The cell of an empty span: inserted turns only.  Two lead from any state to any that can follow."""
    few: Cell = {(p, q): (COSTS[INSERT], INSERT) for (p, role), q in FOLLOWING.items() if role != "s"}
    few |= {(p, p): (0, "") for p in STATES}
    return _combined(few, few)


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def _turn(symbol: str) -> Cell:
    """The cell of one turn.

    Its symbol is the initial of its role (``-`` for any but s, u and a), in upper
    case if the text breaks off, or ``x`` if the turn must go.
    """
    cell: Cell = {(p, p): (COSTS[DELETE], DELETE) for p in STATES}
    if symbol != "x":
        extra = CUT_OFF if symbol.isupper() or symbol == "_" else 0
        for (p, role), q in FOLLOWING.items():
            if role == symbol.lower():
                cell[p, q] = (COSTS[KEEP] + extra, KEEP)
            elif role != "s":
                cell[p, q] = (COSTS[REROLE] + extra, REROLE)
    return _combined(_combined(INSERTIONS, cell), INSERTIONS)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and edits, in order, that make a conversation sound; of equal costs the edits first in ASCII order."""
    spans = [_turn(s) for s in symbols] or [INSERTIONS]
    while len(spans) > 1:
        whole = [_combined(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = whole + spans[2 * len(whole) :]
    return min(spans[0][0, q] for q in SOUND_ENDS if (0, q) in spans[0])


def _steps(symbols: str) -> Iterator[tuple[str, int | None, str | None, int]]:
    """Each edit with the place of its turn (none if inserted), the turn's new role (none if unchanged) and cost."""
    state = at = 0
    for edit in _remembered(symbols)[1]:
        symbol = None if edit == INSERT else symbols[at]
        place = None if edit == INSERT else at
        at += edit != INSERT
        role = None
        cost = COSTS[edit]
        if edit in (INSERT, REROLE):
            role = "assistant" if state == 2 else "user"
        if edit in (KEEP, REROLE) and (symbol.isupper() or symbol == "_"):
            cost += CUT_OFF
        if edit != DELETE:
            state = FOLLOWING[state, role[0] if role else symbol.lower()]
        yield edit, place, role, cost


@lru_cache(maxsize=1 << 14)
def _short(symbols: str) -> tuple[int, str]:
    return cheapest_edits(symbols)


def _remembered(symbols: str) -> tuple[int, str]:
    """Most short conversations look like an earlier one."""
    return _short(symbols) if len(symbols) <= 32 else cheapest_edits(symbols)


def _edits(batches: Iterable[pa.RecordBatch], rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "step", "edit", "place", "new_role", "cost"]
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        made: list[tuple] = []
        for conv_id, symbols in zip(batch.column("conv_id").to_pylist(), batch.column("symbols").to_pylist()):
            for step, (edit, place, role, cost) in enumerate(_steps(symbols)):
                made.append((conv_id, step, edit, place, role, cost))
                if len(made) == rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names)
                    made = []
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names)


def _initial(role: str = "role") -> Column:
    return F.substring(role, 1, 1)


def examined(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the conversation (from 0), first ``fault`` and whether their role may follow.

    Order is by turn, missing ones first, then by role and text.  Faults: ``blank``
    (no character but white space), ``duplicate`` (role and text seen earlier) and
    ``truncated`` (doesn't end with a full stop, question or exclamation mark).
    Missing roles and texts count as one space, and turns without a conv_id as one
    conversation.  ``misplaced`` tells that the roles of this turn and the one before
    can't follow each other.
    """
    clean = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    # Both windows work on the partitions of conversations, so turns are dealt once.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("seen") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    pair = F.concat(F.lag(_initial()).over(order), _initial())
    dealt = clean.repartition("conv_id").withColumn("seen", F.row_number().over(same))
    return dealt.select(
        "conv_id",
        "turn",
        "role",
        "text",
        (F.row_number().over(order) - 1).cast("long").alias("place"),
        fault.alias("fault"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("misplaced"),
    )


def edits(found: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation of ``examined`` turns, one row for each step.

    ``place`` names the edited turn and is null for inserted ones; ``new_role`` is null
    where the role stays.
    """
    known = F.when(_initial().isin("s", "u", "a"), _initial()).otherwise("-")
    cut_off = F.when(known == "-", "_").otherwise(F.upper(known))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", cut_off).otherwise(known)
    short = found.select("conv_id", "place", F.floor(F.col("place") / CHUNK).alias("chunk"), symbol.alias("symbol"))
    in_order = lambda key, value: F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda one: one[value]), ""
    )
    chunks = short.groupBy("conv_id", "chunk").agg(in_order("place", "symbol").alias("symbols"))
    whole = chunks.groupBy("conv_id").agg(in_order("chunk", "symbols").alias("symbols"))
    id_type = found.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(_edits, f"conv_id {id_type}, step long, edit string, place long, new_role string, cost long")


def repaired(found: DataFrame) -> DataFrame:
    """The steps that repair ``examined`` turns, in order of ``step``, with role and text as they are afterwards.

    Rows whose edit is D hold deleted turns as they were; all others form the repaired
    conversation.  Inserted turns have an empty text.
    """
    steps = edits(found)
    same = steps["conv_id"].eqNullSafe(found["conv_id"]) & (steps["place"] == found["place"])
    return steps.join(found, same, "left").select(
        steps["conv_id"],
        "step",
        "edit",
        "cost",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _digests(batches: Iterable[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Cost, edits and digest of each conversation; its steps come one after the other, and no text is held."""
    columns = ("conv_id", "edit", "cost", "line")
    steps = chain.from_iterable(zip(*(batch.column(c).to_pylist() for c in columns)) for batch in batches)
    for conv_id, own in groupby(steps, itemgetter(0)):
        total, audit, digest, between = 0, [], hashlib.sha256(), b""
        for _, edit, cost, line in own:
            total += cost
            audit.append(edit)
            if edit != DELETE:
                digest.update(between + line.encode())
                between = b"\n"
        values = [pa.array([conv_id], id_type), pa.array([total]), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])]
        yield pa.RecordBatch.from_arrays(values, ["conv_id", "cost", "audit", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and a digest of the repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal``
    neighbours whose roles can't follow each other.  The digest covers the lines
    ``role:text``.  Conversations without turns don't occur; an empty table gives an
    empty result.  Other columns are ignored.
    """
    found = examined(turns)
    count = lambda c: F.count(F.when(c, 1))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = found.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        count(F.col("misplaced")).alias("illegal"),
    )
    steps = repaired(found).select("conv_id", "step", "edit", "cost", F.concat_ws(":", "role", "text").alias("line"))
    id_type = found.schema["conv_id"].dataType
    digests = (
        steps.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .mapInArrow(
            partial(_digests, id_type=to_arrow_type(id_type)),
            f"conv_id {id_type.simpleString()}, cost long, audit string, repaired_sha256 string",
        )
        .withColumnRenamed("conv_id", "of")
    )
    return faults.join(digests, faults["conv_id"].eqNullSafe(digests["of"])).drop("of")
