"""Each stage of the pipeline on small tables made up for the tests."""

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


def prose(rng, n=120):
    return " ".join(rng.choice(["stone", "river", "house", "green", "walks", "slowly", "under", "bridge", "and", "the"]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder whose documents are half prose, half symbols, and labelled as such."""
    rng = random.Random(1)
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = []
    for i in range(120):
        text = prose(rng) + "." if i % 2 else " ".join(f"{rng.choice('xyz')}{rng.choice('#$%')}{rng.randrange(99)}" for _ in range(120))
        rows.append((i, text, "en", "made", len(text)))
    # An id given twice to different texts, missing ids, a repeated row, texts that are missing or empty.
    a, b, c = (prose(rng) for _ in range(3))
    rows += [(1000, a, "en", "made", 1), (1000, b, "en", "made", 1), (None, c, None, None, None), (None, c, None, None, None)]
    rows += [(1001, a, "en", "made", 1), (1002, None, "en", "made", None), (1003, "", "en", "made", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def stage(spark, folder, name, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    return STAGES[name](spark, docs, folder)


def test_filters_keep_prose_and_drop_symbols(spark, folder):
    for name in ("quality rules", "quality classifier"):
        kept = stage(spark, folder, name)
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids = {r.doc_id for r in kept.collect() if r.doc_id is not None and r.doc_id < 120}
        assert len(ids & set(range(1, 120, 2))) >= 57, name
        assert len(ids & set(range(0, 120, 2))) <= 3, name


def test_one_row_stays_of_each_group(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id is null or doc_id >= 1000")
    rows = docs.collect()
    texts = [r.text for r in stage(spark, folder, "near duplicates", docs).collect()]
    # One row of each text; texts without words are nobody's copies.
    assert sorted(t for t in texts if t) == sorted({r.text for r in rows if r.text})
    assert sum(not t for t in texts) == 2


def test_secrets_are_masked(spark, folder):
    docs = spark.createDataFrame([(1, "the password = hunter2hunter2 is made up", "en", "s", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    (row,) = stage(spark, folder, "secrets", docs).collect()
    assert "hunter2" not in row.text and row.n_chars == len(row.text)


def test_all_stages_take_an_empty_table_and_follow_each_other(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name in STAGES:
        assert stage(spark, folder, name, none).collect() == [], name
    assert corpus_pipeline.run(spark, folder).count() > 0
