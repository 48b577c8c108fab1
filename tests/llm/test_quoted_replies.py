"""Threads from quotes, on a short exchange made up for the test."""

from fletera.llm.quoted_replies import linked

MESSAGES = [
    (1, 0, "user", "Does the pump run? It was off yesterday."),
    (1, 1, "assistant", "On Monday, Ann wrote:\n> Does the pump\n> run?\nYes, since noon."),
    (1, 2, "user", "What about the valve?"),
    (1, 3, "user", "> > It was  OFF yesterday.\n> Yes, since noon.\nThank you."),
    (1, 4, "assistant", ">> Does the pump run?\n> Something nobody said.\nNo idea."),
    (2, 1, "user", "> Does the pump run?\nAnother conversation."),
    (2, None, "user", None),
    (None, 3, "user", "> x"),
]


def test_quotes_become_threads(spark):
    rows = spark.createDataFrame(MESSAGES + MESSAGES[1:2], "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["turn"]): (r["parent"], r["thread"], r["depth"], r["text"]) for r in linked(rows).collect()}
    assert got == {
        (1, 0): (None, 0, 0, "Does the pump run? It was off yesterday."),
        (1, 1): (0, 0, 1, "Yes, since noon."),
        (1, 2): (None, 2, 0, "What about the valve?"),
        (1, 3): (1, 0, 2, "Thank you."),
        (1, 4): (0, 0, 1, "No idea."),
        (2, 1): (None, 1, 0, "Another conversation."),
        (2, None): (None, None, 0, None),
        (None, 3): (None, 3, 0, ""),
    }
    assert linked(rows).count() == len(MESSAGES)
    assert linked(rows.limit(0)).collect() == []
