"""Conversations from messages that quote each other.

Mail and forum messages repeat what they answer behind ``>`` signs, level
within level.  The quotes tell who answers whom; for training they are
repetition.  Here every message is cut into its own words and the passages it
quotes, passages are matched with the messages that first said them, and the
messages come back in threads without their quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fletera.llm.tables import blocks, keep_written

_MARKS = re.compile(r"(?:[ \t]*>)+[ \t]?")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n{2,}")
_ATTRIBUTION = re.compile(r"\n?[^\n]*\b(?:wrote|schrieb|a écrit|escribió)\s?:\s*$")


def passages(text: str) -> list[tuple[int, str]]:
    """Consecutive lines of one quote level, as (level, text without the marks); level 0 is the author's own."""
    found: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        if not found or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(line[marks.end() :] if marks else line)
    return [(level, "\n".join(lines)) for level, lines in found]


def sentences(passage: str) -> list[tuple[int, int]]:
    """Hash and length of each sentence, whatever its case, line breaks and spacing."""
    plain = (" ".join(x.split()).casefold() for x in _SENTENCE_END.split(passage))
    return [(xxhash.xxh3_64_intdigest(x.encode()) - (1 << 63), len(x)) for x in plain if x]


def own_words(parts: list[tuple[int, str]]) -> str:
    """The author's own passages; a line that only announces a quote is left out."""
    kept = []
    for i, (level, text) in enumerate(parts):
        if level == 0:
            quoted_next = i + 1 < len(parts)
            kept.append((_ATTRIBUTION.sub("", text) if quoted_next else text).strip("\n"))
    return "\n".join(x for x in kept if x)


_PASSAGE = pa.struct([("level", pa.int32()), ("hash", pa.int64()), ("length", pa.int32())])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        own, said = [], []
        for text in block.column("text").to_pylist():
            parts = passages(text or "")
            own.append(text and own_words(parts))
            said.append([{"level": level, "hash": h, "length": n} for level, part in parts for h, n in sentences(part)])
        columns = [*(block.column(c) for c in ("conv_id", "turn", "role")), pa.array(own, pa.string()), pa.array(said, pa.list_(_PASSAGE))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "role", "text", "said"])


def linked(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, with its place among the replies.

    Returns conv_id, turn, role, text, parent (the turn it answers, null for
    none), thread (the turn that began its chain of replies) and depth (replies
    between the two).  Within a thread, turn order puts every message after the
    one it answers.

    A quoted sentence belongs to the first earlier message of the conversation
    whose author wrote it.  Of the messages a reply quotes, it answers the one
    quoted at the lowest level, and there the one with the most quoted text,
    then the latest.  Rows repeated in all columns are one message; different
    messages of one turn stay apart but share their replies.  Messages without
    conv_id or turn, and those that quote nothing known, answer nothing.
    A null text stays null.
    """
    schema = "conv_id long, turn int, role string, text string, said array<struct<level:int,hash:long,length:int>>"
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("int"), "role", "text").distinct()
    parsed = keep_written(rows.mapInArrow(_parse, schema), "parsed-messages")
    said = parsed.select("conv_id", "turn", F.explode("said").alias("s")).select("conv_id", "turn", "s.*")
    # One row for each sentence of a conversation, however often it was said.
    first = said.where("level = 0").groupBy("conv_id", "hash").agg(F.min("turn").alias("parent"))
    quoted = said.where("level > 0").join(first, ["conv_id", "hash"]).where("parent < turn")
    found = quoted.groupBy("conv_id", "turn", "level", "parent").agg(F.sum("length").alias("length"))
    best = F.min_by("parent", F.struct("level", -F.col("length"), -F.col("parent")))
    parents = found.groupBy("conv_id", "turn").agg(best.alias("parent"))
    threads = thread_of(keep_written(parents, "message-parents"))
    joined = parsed.drop("said").join(threads, ["conv_id", "turn"], "left")
    return joined.select(
        "conv_id",
        "turn",
        "role",
        "text",
        "parent",
        F.coalesce("thread", "turn").alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )


def thread_of(parents: DataFrame) -> DataFrame:
    """Follow each (conv_id, turn, parent) to the first message of its chain.

    Every round doubles the steps taken, so a chain of n replies needs log2(n)
    rounds.  Parents precede their replies, so chains end.
    """
    reached = parents.select("*", F.col("parent").alias("thread"), F.lit(1).alias("depth"))
    while True:
        onward = reached.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        joined = reached.join(onward, ["conv_id", "thread"], "left")
        step = joined.select(
            "conv_id",
            "turn",
            "parent",
            F.coalesce("next", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"),
        )
        step = keep_written(step, "message-threads")
        reached = step.drop("moved")
        if step.where("moved").isEmpty():
            return reached
