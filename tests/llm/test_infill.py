"""Fill-in-the-middle texts against a brute-force version.  All texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from wattwise.llm import infill


def cut(doc_id, text, percent, suffix_first):
    """The same cut by splitting the text into a list of units."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, kind, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted(x % (len(units) + 1) for x in (first, second))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or kind % 100 >= percent:
        return len(units), "plain", None, None, text
    if order % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    parts = ["word", "If", " ", "\n", "\r\n", "é", "日本", "😀", "7", "$1", "\\", "(", "<", "P>", "<Q>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(400)]
    texts += [None, "", " ", "a", "<P>", "x<M>y", "x" * 300_000, "word 1, " * 60_000, "same text", "same text"]
    rows = [(k, text, 1, "x", 2) for k, text in enumerate(texts)]
    rows += [rows[0], (None, "a row without an id", 1, "x", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, form string, a int")


@pytest.mark.parametrize("percent, suffix_first", [(90, 20), (100, 100), (100, 0), (0, 50)])
def test_cuts_equal_brute_force_and_restore(docs, percent, suffix_first):
    made = infill.fill_in_middle(docs, percent=percent, suffix_first_percent=suffix_first)
    made = made.withColumn("back", infill.restored(F.col("output"), F.col("form")))
    key = lambda row: tuple((x is not None, x) for x in row)
    found = sorted((tuple(row) for row in made.collect()), key=key)
    want = sorted(((r["doc_id"], *cut(r["doc_id"], r["text"], percent, suffix_first), r["text"] or "")
                   for r in docs.collect()), key=key)
    assert found == want


def test_no_rows(docs):
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_landed_documents(spark, sf001):
    given = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = infill.document_infills(spark, sf001).collect()
    assert len(rows) == len(given)
    for r in rows:
        n, form, prefix, middle, output = cut(r["doc_id"], given[r["doc_id"]], 90, 20)
        assert tuple(r)[1:5] == (n, form, prefix, middle)
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((given[r["doc_id"]] or "").encode()).hexdigest()
