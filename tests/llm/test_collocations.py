import random
import re
from collections import Counter

from fletera.llm import collocations as module
from fletera.llm.collocations import collocations
from fletera.llm.tables import keep_written


def plain(rows, longest, least, best):
    """The same report by counting every phrase in plain Python."""
    frequency, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    frequency.setdefault(lang, Counter())[tuple(words[i : i + n])] += 1
    report = []
    for lang, f in frequency.items():
        long_enough = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covers = {}
        for p, a in long_enough.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    part = p[i : i + n]
                    covers[part] = max(covers.get(part, 0), a)
        kept = []
        for p, a in long_enough.items():
            if 100 * covers.get(p, 0) >= 50 * a:
                continue
            cuts = [(1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:best], 1):
            report.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(report)


def made_up_texts(seed=3, n=300):
    rng = random.Random(seed)
    vocabulary = ["New", "york", "times", "ÉTÉ", "été", "a", "of", "the", "日本", "x\x1c", "end", "rare%d"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", ";"]
    rows = [(None, None), ("en", ""), ("en", " . "), (None, "word"), ("en", "a " * 5000)]
    for i in range(n):
        words = []
        for _ in range(rng.choice([1, 5, 40])):
            word = rng.choice(vocabulary)
            words.append(word % rng.randrange(50) if "%" in word else word)
            if word == "New" and rng.random() < 0.8:
                words += ["york", "times"]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(w + rng.choice(gaps) for w in words)))
    return rows + rows[-3:]


def answer(df):
    return sorted(tuple(r) for r in df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


def test_report_equals_a_count_of_all_phrases(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, word string, id long").repartition(4)
    for longest, best in ((3, 2000), (3, 5), (4, 50)):
        assert answer(collocations(docs, longest=longest, best=best)) == plain(rows, longest, 10, best)


def test_tables_without_frequent_phrases(spark, empty):
    assert answer(collocations(empty)) == []
    rare = spark.createDataFrame([("en", "one two"), ("en", None)], "lang string, text string")
    assert answer(collocations(rare)) == []


def test_places_of_the_longest_phrases_are_not_written(spark, monkeypatch):
    written = []
    monkeypatch.setattr(module, "keep_written", lambda df, name: written.append(name) or keep_written(df, name))
    docs = spark.createDataFrame([("en", "one two three four " * 20)], "lang string, text string")
    assert collocations(docs).count()
    assert "occurrences-2" in written and "phrases-3" in written and "occurrences-3" not in written
