import hashlib
import re

from fletera.llm.exact_copies import TextTable, exact_copies
from rows import table, texts


def plain(rows):
    """Groups of equal texts in plain Python: id -> (smallest id, size, digest)."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)
    found = []
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, min(ids), len(ids), n == 0, digest) for n, i in enumerate(sorted(ids))]
    return sorted(found)


def answer(df):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect())


def test_groups_equal_a_plain_grouping(docs):
    expected = plain([(r.doc_id, r.text) for r in docs.collect()])
    by_id = lambda rows: sorted((i, k, n, h) for i, k, n, _, h in rows)
    found = answer(exact_copies(docs))
    assert by_id(found) == by_id(expected)
    assert sum(r[3] for r in found) == sum(r[3] for r in expected)


def test_tables_without_room_deal_their_records_again(spark):
    # Made-up texts: some longer than a whole table, half of all rows the same.
    values = [f"text {i % 40} " * (1 + i % 7) for i in range(200)] + ["same  text"] * 200 + ["long " * 500] * 3
    docs = table(spark, values, partitions=5).dropDuplicates(["doc_id"])
    assert answer(exact_copies(docs, table_bytes=1000)) == plain(list(enumerate(values)))


def test_one_row_stays_where_ids_repeat_or_are_missing(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (None, "c")]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    stays = sorted((r.text_sha256, r.keep_id) for r in found if r.kept)
    assert stays == sorted((hashlib.sha256(t.encode()).hexdigest(), i) for t, i in [("a", 1), ("b", 1), ("c", None)])


def test_empty_table(empty):
    assert exact_copies(empty).collect() == []


def test_equal_hashes_are_told_apart_by_text():
    table = TextTable(room=10_000)
    assert [table.first(7, text, row) for row, text in enumerate([b"a", b"b", b"a", b"b", b"c"])] == [0, 1, 0, 1, 4]
    for row in range(10, 3000):
        assert table.first(row % 3, b"%d" % row, row) in (row, None)
    assert table.first(7, b"b", 9999) == 1


def test_texts_hold_copies():
    assert len(set(texts())) < len(texts())
