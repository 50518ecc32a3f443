"""The manifest's digests against a tree built in plain Python.  All rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wattwise.llm import manifest

ROWS = "doc_id long, source string, lang string, n_chars long, text string, node string, family string, received string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields])


def grown(nodes):
    """(last digest, proofs): nodes are digests; a proof lists (before, after) for each level."""
    members, proofs = [[k] for k in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for start in runs:
            run = nodes[start:start + 8]
            for k in range(len(run)):
                for member in members[start + k]:
                    proofs[member].append(("".join(run[:k]), "".join(run[k + 1:])))
        members = [sum(members[k:k + 8], []) for k in runs]
        nodes = [digest(*nodes[k:k + 8]) for k in runs]
    return nodes[0], proofs


def expected(rows):
    """Multiset of (id, leaf, subroot, root, proof)."""
    families = {}
    for row in rows:
        families.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(*row[:5])))
    order = sorted(families, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: (sorted(families[x]), *grown([node for *_, node in sorted(families[x])])) for x in order}
    root, upper = grown([trees[x][1] for x in order])
    return sorted((str(doc_id if known else None), node, trees[x][1], root, tuple(proof + above))
                  for x, above in zip(order, upper) for (known, doc_id, node), proof in zip(trees[x][0], trees[x][2]))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "fr": 9}, {"en": 600, None: 65, "": 1, "Z": 64, "é": 7, "a": 2},
                                   {f"l{k}": 1 + k % 3 for k in range(70)}])
def test_trees_equal_plain_python(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "RANGE", 64)  # so that several windows share a family
    draw, rows = random.Random(4), []
    for lang, n in sizes.items():
        for _ in range(n):
            text = draw.choice([None, "", "Some Text", "é\n", "x" * 5000])
            rows.append((len(rows), draw.choice(["web", None]), lang, draw.choice([None, 3]), text, "x", "y", "z"))
    draw.shuffle(rows)
    if len(rows) > 50:  # repeated rows and rows without an id
        rows += [rows[0], rows[0], (None, *rows[1][1:]), (rows[2][0], "other", *rows[2][2:])]
    made = manifest.manifest(spark.createDataFrame(rows, ROWS))
    found = sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["proof"]))) for r in made.collect())
    assert found == expected(rows)


def test_changed_rows_do_not_verify(spark):
    rows = [(k, "web", "en" if k % 3 else None, 1, f"text {k}", "x", "y", f"text {k}" if k % 5 else "changed")
            for k in range(200)]
    checked = manifest.verified_rows(spark.createDataFrame(rows, ROWS), received={"text": "received"}).collect()
    assert len(checked) == 200
    assert all(r["verified"] == (r["doc_id"] % 5 > 0) for r in checked)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in checked)


def test_no_rows(spark):
    made = manifest.verified_rows(spark.createDataFrame([], ROWS))
    assert made.count() == 0 and made.columns[-1] == "verified"


def test_proof_digest_joins_all_siblings(spark):
    made = manifest.manifest(spark.createDataFrame([(k, "a", "b", 1, "t", "", "", "") for k in range(20)], ROWS))
    for r in made.withColumn("digest", manifest.proof_digest(F.col("proof"))).collect():
        assert r["digest"] == digest(*[x for pair in r["proof"] for x in pair])
