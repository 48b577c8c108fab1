"""Small tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, key string"


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = ["the", "Of", "stone", "x's", "don't", "42", "naïve", "日本", "ÉTÉ", "a|b", "<end>", "word.", "🙂", "Σας"]
    made: list[str | None] = [None, "", " ", "\n", "one", "a  b\n\n c ", "\ttab\x0bvt\x1c", "z" * 5000, "<|endoftext|> x", "é é"]
    for _ in range(n):
        words = [rng.choice(vocabulary) + rng.choice(["", "", ",", "s"]) for _ in range(rng.choice([3, 8, 60, 400]))]
        made.append("".join(w + rng.choice([" ", " ", " ", "\n", "  "]) for w in words))
    return made + made[-3:] + [made[-1]] * 5


def table(spark, values=None, partitions: int = 3):
    """Documents with a third of the rows in one source, nulls, a repeated row, and columns named like an operator's own."""
    values = texts() if values is None else values
    rows = [
        (i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 5 if i % 3 else 0}", len(t or ""), "x", None, "y")
        for i, t in enumerate(values)
    ]
    return spark.createDataFrame(rows + rows[-1:] if rows else [], COLUMNS).repartition(partitions)
