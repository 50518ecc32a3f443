"""Find benchmark items that leaked into documents, allowing for edits.

An item may differ from its copy by so many edits.  Split into one piece more
than that, at least one piece must appear unchanged.  One automaton finds the
exact hits of all pieces in a single pass over a text; around each hit the edit
distance is measured with Myers' bit-parallel method, whose columns are single
integers.

Texts are compared in lower case with white space as single blanks.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattwise.llm.storage import table

# Edits allowed for each character of an item.
EDIT_SHARE = 0.06
# Characters of items that are searched together; more items take further passes.
BLOCK_CHARS = 8_000_000


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


class Item:
    """A benchmark item with its error budget and the bit masks of its characters."""

    def __init__(self, key: int, text: str, edit_share: float):
        self.key, self.text, self.budget = key, text, int(len(text) * edit_share)
        self.masks: dict[str, int] = {}
        for k, char in enumerate(text):
            self.masks[char] = self.masks.get(char, 0) | 1 << k

    def pieces(self) -> Iterator[tuple[int, str]]:
        """Equal pieces that cover the item, one more than its error budget."""
        n = self.budget + 1
        cuts = [len(self.text) * k // n for k in range(n + 1)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:]))

    def nearest(self, text: str) -> tuple[int, int]:
        """Least edit distance between the item and any part of ``text``, and where that part ends.

        ``up`` and ``down`` hold the vertical differences of a column of the
        distance table, one bit for each character of the item.
        """
        size = len(self.text)
        full, top = (1 << size) - 1, 1 << (size - 1)
        up, down, distance = full, 0, size
        best = distance, 0
        for at, char in enumerate(text, 1):
            same = self.masks.get(char, 0)
            diagonal = (((same & up) + up) ^ up) | same | down
            rise, fall = down | ~(diagonal | up) & full, up & diagonal
            distance += bool(rise & top) - bool(fall & top)
            rise, fall = rise << 1 & full, fall << 1 & full
            up, down = (fall | ~(diagonal | rise)) & full, rise & diagonal
            best = min(best, (distance, at))
        return best


def _search(rows: list[tuple[int, str]], edit_share: float):
    def run(batches):
        items = [Item(key, text, edit_share) for key, text in rows]
        places: dict[str, list[tuple[Item, int]]] = {}
        for item in items:
            for at, piece in item.pieces():
                places.setdefault(piece, []).append((item, at + len(piece)))
        automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            automaton.add_word(piece, found)
        automaton.make_automaton()
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                out += [(doc, *x) for x in leaks(automaton, plain(text))]
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                             ["id", "item_id", "distance", "start", "end"])
    return run


def leaks(automaton: ahocorasick.Automaton, text: str) -> list[tuple[int, int, int, int]]:
    """(item, distance, start, end) of the nearest copy of each item found in ``text``."""
    best: dict[int, tuple[int, int, int]] = {}
    tried = set()
    for end, found in automaton.iter(text):
        for item, offset in found:
            start = end + 1 - offset
            if (item.key, start) in tried:
                continue
            tried.add((item.key, start))
            first = max(0, start - item.budget)
            if text.startswith(item.text, max(0, start)):
                distance, at = 0, max(0, start) - first + len(item.text)
            else:
                distance, at = item.nearest(text[first:start + len(item.text) + item.budget])
            if distance <= item.budget:
                new = distance, max(0, first + at - len(item.text)), first + at
                best[item.key] = min(best.get(item.key, new), new)
    return [(key, *x) for key, x in sorted(best.items())]


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text",
                    edit_share: float = EDIT_SHARE) -> DataFrame:
    """One row for each document and item found in it: id, item_id, distance
    (edits), start and end (characters of the document in lower case with
    single blanks; start is exact up to the edits).

    Items that are null, empty or blank are never found, nor are null or empty
    documents; rows that repeat a document or an item repeat its results.  The
    items are searched in blocks of bounded size, however many there are.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    given = items.select(F.col(item_col).cast("long").alias("key"), F.col(item_text_col).alias("text"))
    chars = given.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    schema = "id long, item_id long, distance long, start long, end long"
    found = None
    for block in range(blocks):
        rows = given.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).collect()
        known = [(row["key"], plain(row["text"])) for row in rows if plain(row["text"])]
        part = texts.mapInArrow(_search(known, edit_share), schema)
        found = part if found is None else found.union(part)
    return found.withColumnRenamed("id", id_col)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` that appear, up to small edits, in ``documents``."""
    return benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
