"""Each stage of the corpus pipeline on rows made up for the tests, with odd rows and clashing column names."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, found string, score0 double, row string, id int"
WORDS = "the of and river stone light house under green night water bridge seven small".split()


def rows(spark, texts):
    return spark.createDataFrame([(k, text, "en", "web", len(text or ""), "f", 0.1, "r", 1) for k, text in texts], COLUMNS)


@pytest.fixture(scope="module")
def prose():
    draw = random.Random(8)
    return [" ".join(draw.choices(WORDS, k=40)) for _ in range(6)]


def kept(frame, docs):
    assert frame.columns == docs.columns
    return sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in frame.collect())


def test_copies_and_repeated_rows_go(spark, prose):
    copy = prose[0].replace(prose[0].split()[0], "changed", 1)
    docs = rows(spark, [(1, prose[0]), (1, prose[0]), (2, copy), (3, prose[1]), (4, None), (5, ""), (6, ""), (None, prose[2])])
    assert kept(corpus_pipeline.drop_copies(spark, docs, ""), docs) == [
        (False, 1, prose[0]), (False, 3, prose[1]), (False, 4, ""), (False, 5, ""), (False, 6, ""), (True, 0, prose[2])]


def test_leaks_go(spark, prose, tmp_path):
    spark.createDataFrame([(1, prose[3])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = rows(spark, [(1, prose[0]), (2, f"{prose[1]} {prose[3]} end"), (3, None), (4, "")])
    assert [x[1] for x in kept(corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)), docs)] == [1, 3, 4]


def test_secrets_are_masked(spark, prose):
    # The credential is made up for the test.
    docs = rows(spark, [(1, "password = Zx81Qm4Tt9LkPw2c end"), (2, prose[0]), (3, None), (4, "")])
    made = corpus_pipeline.mask_secrets(spark, docs, "")
    assert kept(made, docs) == [(False, 1, "[SECRET] end"), (False, 2, prose[0]), (False, 3, ""), (False, 4, "")]
    assert {r["doc_id"]: r["n_chars"] for r in made.collect()} == {1: 12, 2: len(prose[0]), 3: None, 4: 0}


def test_rejected_documents_go(spark, sf001):
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = given.selectExpr("*", "'x' as found", "0.5D as score0", "1 as label")
    made = corpus_pipeline.keep_good(spark, docs, sf001)
    assert made.columns == docs.columns
    assert 0 < made.count() < docs.count()
    assert made.select("doc_id").distinct().count() == made.count()


def test_packing_takes_the_rest(spark, prose):
    docs = rows(spark, [(1, prose[0]), (2, None)])
    assert {r["doc_id"] for r in corpus_pipeline.pack(spark, docs, "").collect()} == {1, 2}
