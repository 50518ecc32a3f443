"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is cut into pieces by the vocabulary's split pattern, and each piece is
encoded alone.  Many distinct pieces are merged together: pieces of like length
are the rows of a padded matrix of token ids, and in every round each row merges
its leftmost pair of the lowest rank, then closes the gap.  Ranks of pairs come
from a hash table of all pairs that make a token.  Ids of frequent pieces are
kept, so a word that returns costs one lookup.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from wattwise.llm.storage import table
from wattwise.llm.words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
ID_BITS, ID_MASK = 21, 2**21 - 1
SPREAD = np.int64(0x1E3779B97F4A7C15)
# Cells of one matrix; a longer piece has a matrix of its own.
CELLS = 1 << 17
# Token ids and pieces that one worker keeps; beyond that it starts anew.
KEPT = 2_000_000
# Pieces without ids that wait for being merged together.
WAITING = 100_000
# Characters that are split at a time, and ids that are decoded at a time.
PART = 1 << 20


class PairTable:
    """Hash table from a pair of token ids to the id of their joined token; an entry holds all three."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray):
        if joined.max(initial=0) >= ID_MASK:
            raise ValueError(f"token ids must be below {ID_MASK}")
        self.last = np.int64((1 << int(2 * len(joined) + 2).bit_length()) - 1)
        self.entries = np.full(self.last + 1, -1)
        pairs, slot = self._slots(left, right)
        while len(pairs):
            free = self.entries[slot] < 0
            self.entries[slot[free]] = (pairs << ID_BITS | joined)[free]
            rest = self.entries[slot] >> ID_BITS != pairs
            pairs, joined, slot = pairs[rest], joined[rest], (slot[rest] + 1) & self.last

    def _slots(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = left.astype(np.int64) << ID_BITS | right
        return pairs, (pairs * SPREAD >> 24) & self.last

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each joined pair, or NONE."""
        pairs, slot = self._slots(left, right)
        found = self.entries[slot]
        hit = found >> ID_BITS == pairs
        out = np.where(hit, found & ID_MASK, NONE).astype(np.int32)
        at = np.flatnonzero(~hit & (found >= 0))
        while len(at):  # another pair's entry; look at the next one
            slot[at] = (slot[at] + 1) & self.last
            found = self.entries[slot[at]]
            hit = found >> ID_BITS == pairs[at]
            out[at[hit]] = found[hit] & ID_MASK
            at = at[~hit & (found >= 0)]
        return out


def _class(pattern: str, top: int) -> str:
    """The characters below ``top`` of a Unicode class, as ranges for a regular expression.

    They come from the library that defines the encoding, since Unicode
    versions differ in what they count as a letter.
    """
    probe = tiktoken.Encoding("class", pat_str=pattern, special_tokens={}, mergeable_ranks={bytes([k]): k for k in range(256)})
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, top)]))
    codes = np.frombuffer(probe.decode(probe.encode_ordinary(every)).encode("utf-32-le"), np.uint32).astype(np.int64)
    ends = np.flatnonzero(np.diff(codes, append=-1) != 1)
    starts = np.concatenate([[0], ends[:-1] + 1])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(codes[starts], codes[ends]))


@lru_cache
def _split_pattern(pattern: str, top: int) -> re.Pattern:
    """``pattern`` with its classes \\p{L}, \\p{N}, \\s and \\S spelled out."""
    def spelled(found: re.Match) -> str:
        if found[0] == r"\S":
            return f"[^{_class(r'\s', top)}]"
        inside = re.sub(r"\\p\{\w\}|\\s", lambda x: _class(x[0], top), found[0])
        return inside if found[0].startswith("[") else f"[{inside}]"
    return re.compile(re.sub(r"\[[^]]*\]|\\p\{\w\}|\\[sS]", spelled, pattern))


def _parts(text: str) -> Iterator[str]:
    """A long text in parts; no piece reaches from a non-blank into a blank."""
    at = 0
    while len(text) - at > PART:
        cut = re.compile(r"(?<=[^\s\x85]) ").search(text, at + PART)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class Encoder:
    """Encodes by the ranks of tokens; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        pairs = []
        for token, rank in self.ranks.items():
            for k in range(1, len(token)):
                left, right = self.ranks.get(token[:k]), self.ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs.append((left, right, rank))
        left, right, joined = np.array(pairs, np.int32).reshape(-1, 3).T
        self.pairs = PairTable(left, right, joined)
        self.single = np.array([self.ranks[bytes([k])] for k in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.size = 0

    def split(self, text: str) -> list[str]:
        """The pieces of a text; characters beyond the first plane need the larger pattern."""
        wide = len(text.encode("utf-16-le")) > 2 * len(text)
        return _split_pattern(self.pattern, 0x110000 if wide else 0x10000).findall(text)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as 32-bit numbers."""
        sizes = np.array([len(x) for x in pieces])
        order = np.argsort(sizes, kind="stable")
        out = [b""] * len(pieces)
        while len(order):
            cells = (sizes[order[:CELLS]] + 1) * np.arange(1, min(len(order), CELLS) + 1)
            rows = max(1, int(np.searchsorted(cells, CELLS, "right")))
            self._merge_rows(pieces, order[:rows], sizes, out)
            order = order[rows:]
        return out

    def _merge_rows(self, pieces: list[bytes], rows: np.ndarray, sizes: np.ndarray, out: list[bytes]) -> None:
        size, joined = sizes[rows], self.pairs.joined
        # One column more than the longest row, so that every token has a right neighbour.
        cells = np.full((len(rows), size.max() + 1), NONE)
        cells[np.arange(cells.shape[1]) < size[:, None]] = self.single[
            np.frombuffer(b"".join([pieces[k] for k in rows]), np.uint8)]
        while True:
            # Work on flat views; a merged token stays in its left half's cell and the
            # other cell is empty until the next compaction.
            ids, width, empty = cells.reshape(-1), cells.shape[1], 0
            after, before = np.arange(1, len(ids) + 1) % len(ids), np.arange(-1, len(ids) - 1)
            rank = np.full(len(ids), NONE)
            at = np.flatnonzero(ids[after] < NONE)
            rank[at] = joined(ids[at], ids[after[at]])
            while True:
                least = rank.reshape(-1, width).min(axis=1)
                going = least < NONE
                if 2 * going.sum() <= len(rows) or 2 * empty > len(ids):
                    break
                at = np.flatnonzero(rank.reshape(-1, width) == np.where(going, least, -1)[:, None])
                at = at[self._first_merges(at, at // width, ids, after, before, least)]
                gone = after[at]
                ids[at], ids[gone], rank[gone] = least[at // width], NONE, NONE
                after[at] = after[gone]
                before[after[at]] = at
                rank[at] = joined(ids[at], ids[after[at]])
                rank[before[at]] = joined(ids[before[at]], ids[at])
                empty += len(at)
            # Finished rows leave, the others close their gaps.
            full = cells < NONE
            for k in np.flatnonzero(~going):
                out[rows[k]] = cells[k, full[k]].tobytes()
            if not going.any():
                return
            rows, cells, full = rows[going], cells[going], full[going]
            size = full.sum(axis=1)
            moved = np.full((len(rows), size.max() + 1), NONE)
            moved[np.arange(moved.shape[1]) < size[:, None]] = cells[full]
            cells = moved

    def _first_merges(self, at: np.ndarray, row: np.ndarray, ids: np.ndarray, after: np.ndarray, before: np.ndarray,
                      least: np.ndarray) -> np.ndarray:
        """Which of the lowest pairs, at cells ``at``, each row merges now: its leftmost,
        and those like it that would come next, one after the other."""
        order = np.arange(len(at))
        overlaps = np.zeros(len(at), bool)
        overlaps[1:] = after[at[:-1]] == at[1:]
        chosen = np.flatnonzero((order - np.maximum.accumulate(np.where(overlaps, 0, order))) % 2 == 0)
        at, row = at[chosen], row[chosen]
        token, left = least[row], ids[before[at]]
        touches = np.flatnonzero(after[at[:-1]] == before[at[1:]]) + 1
        left[touches] = token[touches]
        # Once a merge makes a pair of lower rank, that pair is the row's next.
        lower = np.minimum(self.pairs.joined(left, token), self.pairs.joined(token, ids[after[after[at]]])) < token
        earlier = np.cumsum(lower) - lower
        return chosen[earlier == earlier[np.searchsorted(row, row)]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; new pieces wait for others, to be merged together."""
        out: list[list[list[bytes]]] = [[] for _ in texts]
        gaps, waiting = [], 0
        for row, text in zip(out, texts):
            for part in _parts(text):
                pieces = self.split(part)
                found = list(map(self.known.get, pieces))
                row.append(found)
                if None in found:
                    at = [k for k, ids in enumerate(found) if ids is None]
                    gaps.append((found, at, [pieces[k] for k in at]))
                    waiting += len(at)
                    if waiting > WAITING:
                        self._learn(gaps)
                        gaps, waiting = [], 0
        self._learn(gaps)
        return [np.frombuffer(b"".join(map(b"".join, parts)), np.int32) for parts in out]

    def _learn(self, gaps: list[tuple[list, list[int], list[str]]]) -> None:
        """Encode pieces and put their ids into the gaps of the lists that miss them."""
        new = list(set().union(*[pieces for _, _, pieces in gaps]))
        coded = [x.encode() for x in new]
        # A piece that is a token is not merged, even where merges would not lead to it.
        whole = [self.ranks.get(x) for x in coded]
        merged = iter(self.merge([x for x, rank in zip(coded, whole) if rank is None]))
        ids = {x: next(merged) if rank is None else np.int32(rank).tobytes() for x, rank in zip(new, whole)}
        for found, at, pieces in gaps:
            for k, piece in zip(at, pieces):
                found[k] = ids[piece]
        self.size += len(new) + sum(map(len, ids.values())) // 4
        if self.size > KEPT:
            self.known, self.size = {}, 0
        else:
            self.known.update(ids)


def read_ranks(rank_file: str | None) -> dict[bytes, int]:
    """Tokens and ranks from a file with a base64 token and its rank on each line."""
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(rank_file: str | None, pattern: str) -> Encoder:
    """One encoder for each worker process, whatever the number of its tasks."""
    return Encoder(read_ranks(rank_file), pattern)


@lru_cache(maxsize=2)
def _tokens(rank_file: str | None) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def decode(ids: np.ndarray, tokens: dict[int, bytes]) -> bytes:
    return b"".join(b"".join(map(tokens.__getitem__, ids[k:k + PART].tolist())) for k in range(0, len(ids), PART))


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None,
                 pattern: str = PATTERN) -> DataFrame:
    """One row per input row: id and ``ids``, the token ids of the whole text.

    ``rank_file`` defaults to the many-language vocabulary in $TOKENIZER_DIR.
    Special strings are ordinary text.  A null text counts as empty and has no
    ids; null ids and repeated rows stay as they are; other columns are ignored.
    """
    def run(batches):
        encoder = _encoder(rank_file, pattern)
        for batch in batches:
            for i, j in slices(batch.column("text")):
                found = encoder.encode(batch.column("text").slice(i, j - i).to_pylist())
                at = np.cumsum([0] + [len(x) for x in found]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, j - i), ids], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ids_col: str = "ids", rank_file: str | None = None) -> DataFrame:
    """``encoded`` with a further column ``decoded``: the bytes that the token ids stand for.

    Null ids give no bytes; an id that the vocabulary lacks is an error.  A
    column that is already named ``decoded`` is replaced.
    """
    def run(batches):
        tokens = _tokens(rank_file)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(ids_col)), 0).to_numpy())
            at = 0
            while at < len(batch):  # rows of about PART ids, or one longer row
                end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PART, "right")))
                rows = batch.slice(at, end - at)
                decoded = [decode(x.values.to_numpy(), tokens) if x.is_valid else b"" for x in rows.column(ids_col)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(decoded, pa.binary())],
                                                 [*rows.schema.names, "decoded"])
                at = end

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of every text in ``documents``, and of the bytes decoded from them."""
    coded = decode_ids(encode_texts(table(spark, data_dir, "documents")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
