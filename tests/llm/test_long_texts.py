"""Texts with very many matches or tokens: same results, in time that grows with their length."""

import random
import re
import time

import numpy as np

from wattwise.llm.packing import Packer, Piece
from wattwise.llm.secret_scan import ACCESS, HEX, scan_secrets


def test_many_secrets_in_one_text(spark):
    # Random strings made up for the test; none is a real credential.
    rng = random.Random(1)
    words = [rng.choice(["prose é", "AKIA" + "".join(rng.choices("ABCDEF0123456789", k=16)),
                         "".join(rng.choices("0123456789abcdef", k=32))]) for _ in range(1500)]
    texts = [(1, " ".join(words)), (2, words[0]), (3, ""), (4, None)]
    found = {row["doc_id"]: row["found"] for row in scan_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for doc, text in texts:
        want = sorted((m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS), (2, HEX))
                      for m in re.finditer(pattern, text or ""))
        assert [tuple(x) for x in found[doc] if x["kind"] in (1, 2)] == want


def test_cutting_a_long_document_copies_no_rest():
    ids = np.arange(16 << 20, dtype="<u4").tobytes()
    packer = Packer((2048, 256, 2048), 0)
    began = time.process_time()
    packer.add(Piece(1, 0, memoryview(ids + ids[:40]), 0, (16 << 20) + 10))
    # Copying the rest at each of 8,192 cuts would move 270 GB.
    assert time.process_time() - began < 5
    assert [len(x) for x in packer.pool] == [10] and isinstance(packer.pool[0].ids, bytes)
    assert b"".join(piece.ids for piece, _, _ in packer.rows) == ids
