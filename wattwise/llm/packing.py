"""Pack tokenised documents into fixed-length training sequences.

A sequence has room for so many tokens, segments and tokens that bear loss.
Each document is cut into full sequences and a rest.  The rests wait in a pool;
a sequence is filled from it by the dot-product rule: of the pieces that fit
all limits, take the one whose demands point most along the room that is left.
When none fits whole, the largest piece is cut to fill the gap.  What remains
at the end of a partition becomes sequences whose lengths are powers of two,
which need no padding either.

Each partition packs what it reads, so nothing is shuffled, and a repeated task
gives the same sequences.
"""

from __future__ import annotations

import base64
import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattwise.llm.storage import table

# How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
POOL = 1024
SEGMENT_LIMIT = 256


def encoder(ranks_file: str) -> tiktoken.Encoding:
    """Byte-level encoder from a file of ranks; its end-of-text string in a text is the special token."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


@dataclass
class Piece:
    doc: int | None
    start: int
    ids: bytes | memoryview  # cutting a view copies nothing
    quiet: int  # leading tokens of the document that bear no loss
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def demand(self) -> tuple[int, int, int]:
        return len(self), 1, len(self) - min(max(self.quiet - self.start, 0), len(self))

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:4 * size], self.quiet, self.doc_tokens),
                Piece(self.doc, self.start + size, self.ids[4 * size:], self.quiet, self.doc_tokens))


class Packer:
    """Sequences of one partition; ``rows`` gathers the placed pieces."""

    def __init__(self, limits: tuple[int, int, int], first_id: int):
        self.limits = np.array(limits, float)
        self.next_id = first_id
        self.pool: list[Piece | None] = []
        self.demands = np.zeros((0, 3))
        self.rows: list[tuple[Piece, int, int]] = []

    def add(self, piece: Piece) -> None:
        size = int(min(self.limits[0], self.limits[2]))
        while len(piece) >= size:
            full, piece = piece.cut(size)
            self.close([full])
        if len(piece):
            # A copy, so that a waiting rest does not hold its whole document.
            piece.ids = bytes(piece.ids)
            self.pool.append(piece)

    def close(self, pieces: list[Piece]) -> None:
        """Write pieces as one full sequence, or as several whose lengths are powers of two."""
        total = sum(map(len, pieces))
        room, at = self.length(total), 0
        for piece in pieces:
            while len(piece):
                part, piece = piece.cut(min(len(piece), room - at))
                self.rows.append((part, self.next_id, at))
                at += len(part)
                total -= len(part)
                if at == room:
                    self.next_id += 1
                    room, at = self.length(total), 0

    def length(self, total: int) -> int:
        return total if total == self.limits[0] else 1 << max(total.bit_length() - 1, 0)

    def drain(self, keep: int) -> None:
        """Fill sequences until at most ``keep`` pieces wait."""
        if len(self.pool) <= keep:
            return
        demands = np.array([x.demand() for x in self.pool], float)
        waiting = len(self.pool)
        while waiting > keep:
            left, taken = self.limits.copy(), []
            while left[0] > 0 and left[1] > 0:
                fits = (demands <= left).all(axis=1)
                best = int(np.argmax(np.where(fits, demands @ (left / self.limits**2), -1)))
                if fits[best]:
                    taken.append(self.pool[best])
                    left -= demands[best]
                    demands[best] = np.inf
                    self.pool[best] = None
                    waiting -= 1
                    continue
                best = int(np.argmax(np.where(np.isinf(demands[:, 0]), -1, demands[:, 0])))
                piece = self.pool[best]
                quiet = 0 if piece is None else len(piece) - piece.demand()[2]
                size = int(min(left[0], left[2] + quiet))
                if piece is None or not 0 < size < len(piece):
                    break
                part, self.pool[best] = piece.cut(size)
                taken.append(part)
                left -= part.demand()
                demands[best] = self.pool[best].demand()
            self.close(taken)
        self.pool = [x for x in self.pool if x is not None]


def _pack(file: str | None, limits: tuple[int, int, int], end_id: int, keep_ids: bool):
    def run(batches):
        model = encoder(file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

        def encoded(texts: pa.Array) -> list[bytes]:
            return [model.encode_to_numpy(x, allowed_special="all").astype("<u4", copy=False).tobytes() if x else b""
                    for x in texts.to_pylist()]

        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4").tobytes()

        def placed() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            pieces = [x for x, _, _ in rows]
            out = {"id": [x.doc for x in pieces], "start": [x.start for x in pieces], "length": [len(x) for x in pieces],
                   "ids_crc32": [zlib.crc32(x.ids) for x in pieces], "doc_tokens": [x.doc_tokens for x in pieces],
                   "sequence_id": [x for _, x, _ in rows], "offset": [x for _, _, x in rows],
                   "loss_tokens": [x.demand()[2] for x in pieces]}
            arrays = [pa.array(x, pa.int64()) for x in out.values()]
            if keep_ids:
                ids = [np.frombuffer(x.ids, "<i4") for x in pieces]
                arrays.append(pa.array(ids, pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(arrays, [*out, *["ids"] * keep_ids])

        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                prompts = encoded(part.column("prompt"))
                texts = encoded(part.column("text"))
                for doc, prompt, text in zip(part.column("id").to_pylist(), prompts, texts):
                    ids = prompt + text + end
                    packer.add(Piece(doc, 0, memoryview(ids), len(prompt) // 4, len(ids) // 4))
                    if len(packer.pool) >= POOL:
                        packer.drain(POOL // 2)
                yield placed()
        packer.drain(0)
        yield placed()
    return run


def pack_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
                   ranks_file: str | None = None, length: int = 2048, segments: int = SEGMENT_LIMIT,
                   loss_tokens: int | None = None, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset and loss_tokens, with ``keep_ids`` also the token ids.

    A document is the ids of its prompt, which bear no loss, then those of its
    text and ``end_id``.  Each of its tokens lies in exactly one piece.  No
    sequence exceeds ``length`` tokens, ``segments`` pieces or ``loss_tokens``
    (default: ``length``) tokens with loss.  Null texts count as empty and give
    the end id alone; repeated rows are packed each; other columns are ignored.
    """
    prompt = F.coalesce(F.col(prompt_col), F.lit("")) if prompt_col else F.lit("")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       prompt.alias("prompt"))
    schema = ("id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
              "loss_tokens long") + ", ids array<int>" * keep_ids
    limits = (length, segments, min(loss_tokens or length, length))
    return rows.mapInArrow(_pack(ranks_file, limits, end_id, keep_ids), schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` in sequences of 2048 tokens."""
    return pack_sequences(table(spark, data_dir, "documents"))
