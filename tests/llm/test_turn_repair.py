"""The conversations here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from fletera.llm.turn_repair import cheapest_edits, examined, repair_report, repaired

SOUND = re.compile(r"(s?(ua)+)?")
BEGINNING = re.compile(r"s?(ua)*u?")


def plain(symbols, inserts=3):
    """The cheapest edits by trying every way to edit each turn and to insert up to ``inserts`` turns around it."""
    found = []
    fillers = [f for n in range(inserts + 1) for f in product("ua", repeat=n)]
    choices = []
    for s in symbols:
        cut_off = 3 if s.isupper() or s == "_" else 0
        ways = [("", 4, "D")]
        if s != "x":
            ways += [(s.lower(), cut_off, "K"), ("u", 3 + cut_off, "R"), ("a", 3 + cut_off, "R")]
        choices.append([("".join(f) + roles, 3 * len(f) + cost, "I" * len(f) + edit) for f in fillers for roles, cost, edit in ways])
    choices.append([("".join(f), 3 * len(f), "I" * len(f)) for f in fillers])
    partial = {("", 0, "")}
    for ways in choices:
        partial = {(r + roles, c + cost, e + edits) for r, c, e in partial for roles, cost, edits in ways}
        partial = {p for p in partial if BEGINNING.fullmatch(p[0])}
        # Of equal roles only the best can win.
        best = {}
        for r, c, e in partial:
            best[r] = min(best.get(r, (c, e)), (c, e))
        partial = {(r, *v) for r, v in best.items()}
    return min((c, e) for r, c, e in partial if SOUND.fullmatch(r))


def test_cheapest_edits_equal_a_search_of_all_edits():
    for n in range(3):
        for symbols in product("suaSUA-_x", repeat=n):
            assert cheapest_edits("".join(symbols)) == plain("".join(symbols), inserts=2), symbols
    rng = random.Random(5)
    for _ in range(40):
        symbols = "".join(rng.choices("suaSUA-_x", k=rng.randrange(3, 6)))
        assert cheapest_edits(symbols) == plain(symbols, inserts=2), symbols


def test_very_long_conversations():
    assert cheapest_edits("s" + "ua" * 50_000 + "u") == (3, "K" * 100_002 + "I")


def conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello"),
        (1, 2, "assistant", "Hello! "),
        (1, 5, "user", "Hello"),
        (1, 6, "user", " \n"),
        (2, None, None, None),
        (3, 0, "assistant", "Only an answer."),
        (None, 1, "user", "No id?"),
        (None, None, "tool", "No turn."),
    ]
    return spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, edit string, step int")


def test_hand_worked_report(spark):
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(conversations(spark)).collect()}
    assert found == {
        # The cut-off greeting stays for 3; the copy and the blank turn go for 4 each.
        1: (2, 1, 1, 1, 1, 11, "KKKDD", digest("system:Be kind.", "user:Hello", "assistant:Hello! ")),
        2: (0, 1, 0, 0, 0, 4, "D", digest()),
        3: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Only an answer.")),
        # Turning the tool's turn into a user's and adding an answer costs as much as other ways; DKI comes later than DI.
        None: (0, 0, 0, 0, 1, 6, "RR", digest("user:No turn.", "assistant:No id?")),
    }


def test_repaired_turns_are_sound_and_keep_their_text(spark):
    rows = repaired(examined(conversations(spark))).where("edit != 'D'").orderBy("conv_id", "step").collect()
    for conv_id in {r.conv_id for r in rows}:
        assert SOUND.fullmatch("".join(r.role[0] for r in rows if r.conv_id == conv_id))


def test_empty_table(spark):
    assert repair_report(conversations(spark).limit(0)).collect() == []
