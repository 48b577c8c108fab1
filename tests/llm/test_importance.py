import math
import re
from collections import Counter

import numpy as np
import xxhash

from fletera.llm.importance import BUCKETS, PRIOR, resampled
from fletera.llm.words import mixed


def features(text):
    """Buckets of the words of a text and of each word with the one before it."""
    found, before = [], 0
    for word in re.findall(r"[^ \t-\r]+", text or ""):
        h = xxhash.xxh3_64_intdigest(word.encode())
        pair = (before * 3 + h) % 2**64
        found += [(0, int(mixed(np.array([h], np.uint64))[0]) % BUCKETS), (1, int(mixed(np.array([pair], np.uint64))[0]) % BUCKETS)]
        before = h
    return found


def test_weights_and_draw_equal_a_plain_version(spark, docs):
    rows = docs.collect()
    good = {r.doc_id for r in rows if r.doc_id % 3 == 0}
    labels = spark.createDataFrame([(r.doc_id, int(r.doc_id in good)) for r in rows], "doc_id long, quality int")
    raw = Counter(f for r in rows for f in features(r.text))
    target = Counter(f for r in rows if r.doc_id in good for f in features(r.text))
    total = [sum(n for (kind, _), n in raw.items() if kind == k) + 0.01 * BUCKETS for k in (0, 1)]
    target_total = [sum(n for (kind, _), n in target.items() if kind == k) + PRIOR * BUCKETS for k in (0, 1)]

    def ratio(feature):
        p = (raw[feature] + 0.01) / total[feature[0]]
        return math.log((target[feature] + PRIOR * BUCKETS * p) / target_total[feature[0]] / p)

    found = resampled(docs, labels, k=20).collect()
    for r in found:
        assert abs(r.log_weight - sum(map(ratio, features(r.text))) / 2) < 1e-4
    drawn = sorted((r.gumbel for r in found), reverse=True)[:20]
    assert {r.gumbel for r in found if r.kept} == set(drawn)
