"""Score texts with a language model: context-tree weighting over bytes.

A text is predicted byte by byte, each byte by eight yes-or-no decisions, from
up to DEPTH bytes before it, in whichever words they lie.  For every decision a
context tree holds counts of both outcomes under all context lengths.  Each
node gives a Krichevsky-Trofimov estimate, and the tree mixes them over all
depths with weights that the training counts determine, so frequent contexts
are read deep and rare ones shallow.  The sum over a text's bytes and its end is
the logarithm of its probability, or its code length.

The model reads a text as its words in lower case, one blank behind each.  A
byte with the bytes before it is a window.  Texts are kept in blocks.  A block
lists its distinct windows and words once, in order, and deals the lists to parts
by their contexts.  Each part learns from the lists of all blocks and gives every
block its values back in the order of its list, so no window travels twice.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattwise.llm.storage import stored, table
from wattwise.llm.words import BLANKS, LOWER, Words, mix, slices, split_words, text_bytes

DEPTH = 7
# Text whose windows one task holds at a time.
BLOCK_BYTES = 12 << 20
# Text that is split into windows at a time; its arrays take many times as much.
SLICE_BYTES = 1 << 20
# Parts that the lists of a block are dealt to.
PARTS = 256
PART_OF_PAIR = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(PARTS)).astype(np.uint16)
BLANK = 0x20
# Stands before every text: a line feed, which no word has.
START = 0x0A
# Key of a text's end among those of its words.
END = 0

BLOCKS = "block string, id array<long>, train array<boolean>, size array<long>, text binary"
LISTS = "block string, word boolean, part int, keys binary, counts binary"
PART = ("word boolean, part int, keys binary, counts binary, blocks array<string>, places array<binary>, tokens long, known long, "
        "tops array<struct<last: int, node: int, zeros: double, ones: double, total: double>>")


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers: all their first bytes, then all second ones, and so on."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _packed_steps(ascending: np.ndarray) -> bytes:
    return _packed(np.diff(ascending, prepend=0))


def _unpacked_steps(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.int64))


def _joined(texts: pa.Array) -> pa.Array:
    """Each text as the model reads it: the start, then every word with a blank behind it."""
    data, at = text_bytes(texts)
    # A place before each text for its start and one behind it for a blank.
    begin = at[:-1] + 2 * np.arange(len(texts))
    letters = np.full(len(data) + 2 * len(texts), BLANK, np.uint8)
    inside = np.ones(len(letters), bool)
    inside[begin] = inside[at[1:] + 2 * np.arange(len(texts)) + 1] = False
    letters[inside] = LOWER[data]
    blank = BLANKS[letters]
    letters[blank] = BLANK
    letters[begin] = START
    kept = ~blank
    kept[1:] |= kept[:-1]
    kept[begin] = True
    offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(kept, begin, dtype=np.int64))]) if len(texts) else np.zeros(1)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters[kept])])


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and key of every word, and of the end of every text."""
    ends = np.arange(words.n_texts)
    return np.concatenate([words.text, ends]), np.concatenate([words.hash.view(np.int64), np.full(len(ends), END)])


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every text, and the blank behind it, with its context.

    The first byte of a text stands for all that lies before it.
    The latest byte of the context comes first, the predicted byte last, so
    contexts that end alike are neighbours in order.
    """
    data, at = text_bytes(texts)
    begin, size = at[:-1], np.diff(at)
    padded = np.concatenate([np.zeros(DEPTH, np.uint8), data])
    # Eight bytes at every place, read as one number whose highest byte is the latest.
    key = np.ndarray(len(data), "<i8", padded, strides=(1,)) & -256
    for place in range(DEPTH - 1):
        here = begin[size > place]
        before = (1 << 8 * (DEPTH - place)) - 256
        key[here + place] = key[here + place] & ~before | data[here].astype(np.int64) * 0x01010101010101 & before
    following = np.append(data[1:], np.uint8(BLANK))
    following[at[1:][size > 0] - 1] = BLANK
    return np.repeat(np.arange(len(size)), size), key | following


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _blocks(batches):
    """Texts (id, train, text) in blocks, one row each."""
    held, size = [], 0

    def block():
        rows = pa.Table.from_batches(held)
        data, at = text_bytes(rows.column("text").combine_chunks())
        return pa.RecordBatch.from_pylist([{
            "block": uuid.uuid4().hex, "id": rows.column("id").to_numpy(), "train": rows.column("train").to_numpy(),
            "size": np.diff(at), "text": _packed(data)}], pa.schema([
                ("block", pa.string()), ("id", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())),
                ("size", pa.list_(pa.int64())), ("text", pa.binary())]))

    for batch in batches:
        for i, j in slices(batch.column("text"), SLICE_BYTES):
            held.append(batch.slice(i, j - i))
            size += len(text_bytes(held[-1].column("text"))[0])
            if size >= BLOCK_BYTES:
                yield block()
                held, size = [], 0
    if held:
        yield block()


def _read(size: np.ndarray, text: bytes) -> list[tuple[int, int, np.ndarray, np.ndarray, pa.Array]]:
    """A block's texts in slices: from and to which text, text and key of each token, and the texts as the model reads them."""
    data = _unpacked(text, np.uint8)
    texts = pa.Array.from_buffers(pa.large_string(), len(size), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int64)), pa.py_buffer(data)])
    out = []
    for i, j in slices(texts, SLICE_BYTES):
        part = texts.slice(i, j - i)
        out.append((i, j, *_tokens(split_words(part)), _joined(part)))
    return out


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each occurs; sorts ``keys`` in place."""
    keys.sort()
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    return keys[first], np.diff(first, append=len(keys))


def _listed(read: list, word: bool, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct words or windows in order, and how often each occurs in training."""
    keys = np.empty(sum(len(key) if word else len(text_bytes(joined)[0]) for _, _, _, key, joined in read), np.int64)
    # Those of training fill the array from its start, the others from its end.
    first, last = 0, len(keys)
    for i, j, owner, key, joined in read:
        if not word:
            owner, key = _windows(joined)
        learn = train[i:j][owner]
        n = np.count_nonzero(learn)
        keys[first:first + n], keys[last - len(key) + n:last] = key[learn], key[~learn]
        first, last = first + n, last - len(key) + n
    (seen, count), (other, _) = _distinct(keys[:first]), _distinct(keys[first:])
    return _merged([seen, other], [count, np.zeros(len(other), np.int64)]) if len(other) else (seen, count)


def _dealt(key: np.ndarray, word: bool) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys by part, and where each part begins.  Windows whose last two bytes of context are equal share one."""
    part = key.astype(np.uint16) % PARTS if word else PART_OF_PAIR[(key >> 8 * (DEPTH - 1)).astype(np.uint16)]
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(PARTS + 1))


def _lists(batches):
    """For each block and part, the words and the windows that the block has there."""
    for batch in batches:
        for row in range(batch.num_rows):
            block, train, size, text = (batch.column(x)[row] for x in ("block", "train", "size", "text"))
            read = _read(size.values.to_numpy(), text.as_py())
            for word in (True, False):
                key, count = _listed(read, word, train.values.to_numpy(zero_copy_only=False))
                order, at = _dealt(key, word)
                parts = np.flatnonzero(np.diff(at))
                own = [order[at[p]:at[p + 1]] for p in parts]
                n = len(parts)
                yield pa.RecordBatch.from_arrays([
                    pa.array([block.as_py()] * n, pa.string()), pa.array([word] * n, pa.bool_()), pa.array(parts, pa.int32()),
                    pa.array([_packed_steps(key[x]) for x in own], pa.binary()),
                    pa.array([_packed(count[x]) for x in own], pa.binary())], ["block", "word", "part", "keys", "counts"])


def _part(group: pa.Table) -> pa.Table:
    """The lists of all blocks in one: distinct keys with their counts, and the places of each block's keys among them.

    Adds how many tokens and distinct tokens training has, or, for windows, the
    counts and log probabilities of the two-byte contexts.
    """
    word = group.column("word")[0].as_py()
    lists = [_unpacked_steps(x.as_py()) for x in group.column("keys")]
    key, count = _merged(lists, [_unpacked(x.as_py(), np.int64) for x in group.column("counts")])
    tops = [] if word else _subtree(pa.table({"key": key, "count": count}), predict=False).slice(len(key)).select(
        ["last", "node", "zeros", "ones", "total"]).group_by(["last", "node"]).aggregate(
            [(x, "sum") for x in ("zeros", "ones", "total")]).rename_columns(["last", "node", "zeros", "ones", "total"]).to_pylist()
    kinds = pa.struct([("last", pa.int32()), ("node", pa.int32()), *((x, pa.float64()) for x in ("zeros", "ones", "total"))])
    return pa.table({
        "word": [word], "part": pa.array([group.column("part")[0].as_py()], pa.int32()),
        "keys": [_packed_steps(key)], "counts": [_packed(count)], "blocks": [group.column("block").to_pylist()],
        "places": [[_packed_steps(np.searchsorted(key, x)) for x in lists]],
        "tokens": [int(count.sum()) if word else 0], "known": [int(np.count_nonzero(count)) if word else 0],
        "tops": pa.array([[x | {"node": int(x["node"])} for x in tops]], pa.list_(kinds))})


def _scored(blocks: pa.Table, values: pa.Table) -> pa.Table:
    """The sums over each text of a block, from the values of the block's words and windows.

    ``base`` sums the logarithms of half more than each token's count.
    """
    ids, train, size = (blocks.column(x)[0].values for x in ("id", "train", "size"))
    read = _read(size.to_numpy(), blocks.column("text")[0].as_py())
    n, known, base, score = sums = np.zeros((4, len(ids)))
    for word in (True, False):
        keys, _ = _listed(read, word, np.ones(len(ids), bool))
        order, at = _dealt(keys, word)
        value = np.empty(len(keys), np.int64 if word else np.float32)
        for row in np.flatnonzero(values.column("word").to_numpy() == word):
            part = values.column("part")[row].as_py()
            value[order[at[part]:at[part + 1]]] = _unpacked(values.column("values")[row].as_py(), value.dtype)
        for i, j, owner, key, joined in read:
            if not word:
                owner, key = _windows(joined)
            by_key = np.argsort(key)  # lookups in order are several times faster
            x, owner = value[np.searchsorted(keys, key[by_key])], owner[by_key]
            if word:
                n[i:j] = np.bincount(owner, minlength=j - i)
                known[i:j] = np.bincount(owner, x > 0, j - i)
                base[i:j] = np.bincount(owner, np.log10(x + 0.5), j - i)
            else:
                score[i:j] = np.bincount(owner, x, j - i)
    return pa.table({"id": ids, "train": train, **dict(zip(("n", "known", "base", "score"), sums))})


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers (Stirling's series, six steps up)."""
    y = x + 6
    steps = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - steps


# Of the numbers up to 4096, and a half more than those.
_WHOLE, _HALF = log_gamma(np.arange(4096) + 1.0), log_gamma(np.arange(4096) + 0.5)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the KT estimator gives to all outcomes seen at a node."""
    many = zeros + ones >= len(_WHOLE)
    few, also = (np.where(many, 0, x).astype(np.int64) for x in (zeros, ones))
    out = _HALF[few] + _HALF[also] - _WHOLE[few + also] - np.log(np.pi)
    z, o = zeros[many], ones[many]
    out[many] = log_gamma(z + 0.5) + log_gamma(o + 0.5) - log_gamma(z + o + 1) - np.log(np.pi)
    return out


def _mixed(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a node that mixes its own estimate with its subtrees, and its own share."""
    total = np.logaddexp(own, below) - np.log(2)
    return total, np.exp(own - np.log(2) - total)


def _subtree(group: pa.Table, predict: bool = True) -> pa.Table:
    """The trees of some two-byte contexts, with all windows that end in these, from the longest contexts to those two bytes.

    Returns each window with its eight predictions, and for each decision the
    counts and the log probability of the two-byte context.  Without ``predict``
    the predictions stay 0.
    """
    key, count = group.column("key").to_numpy(), group.column("count").to_numpy().astype(float)
    order = np.argsort(key)
    key, count = key[order], count[order]
    # Distinct contexts with the byte behind them, longest first; the place of each among the next shorter ones.
    seen, shorter = [(key, count)], []
    for _ in range(DEPTH - 2):
        longer, counts = seen[-1]
        codes, place = np.unique(longer >> 16 << 8 | longer & 255, return_inverse=True)
        seen.append((codes, np.bincount(place, counts, len(codes))))
        shorter.append(place.astype(np.int32))
    chances = np.zeros((len(key), 8), np.float32)
    tops = []
    for level in range(8):
        mixes, first, total = [], None, None
        for depth, (codes, counts) in enumerate(seen):
            bit, node = codes >> (7 - level) & 1, codes >> (8 - level)
            edge = np.concatenate([[True], node[1:] != node[:-1]])
            here = np.cumsum(edge) - 1
            ones = np.bincount(here, counts * bit)
            zeros = np.bincount(here, counts) - ones
            own = _estimate(zeros, ones)
            if depth:
                below = np.bincount(here[shorter[depth - 1][first]], total, len(own))
                total, share = _mixed(own, below)
            else:
                total, share = own, np.ones(len(own))
            first = np.flatnonzero(edge)
            if not predict:
                continue
            guess = (np.where(bit, ones[here], zeros[here]) + 0.5) / (zeros + ones + 1)[here]
            mixes.append((share[here] * guess, 1 - share[here]))
        tops.append((codes[first] >> 16 & 255, 1 << level | (codes[first] & 255) >> (8 - level), zeros, ones, total))
        if not predict:
            continue
        chance, rest = mixes.pop()
        for place in reversed(shorter):
            part, left = mixes.pop()
            chance, rest = chance[place] + rest[place] * part, rest[place] * left
        chances[:, level] = chance
    last, node, zeros, ones, total = (np.concatenate(x) for x in zip(*tops))
    n, m = len(key), len(node)
    flat = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * 8), pa.array(chances.ravel()))
    return pa.table({
        "key": pa.concat_arrays([pa.array(key), pa.nulls(m, pa.int64())]),
        "chances": pa.concat_arrays([flat, pa.nulls(m, flat.type)]),
        "last": pa.array(np.concatenate([key >> (8 * DEPTH) & 255, last]).astype(np.int32)),
        **{name: pa.concat_arrays([pa.nulls(n, pa.float64()), pa.array(x.astype(float))])
           for name, x in (("node", node), ("zeros", zeros), ("ones", ones), ("total", total))}})


def _part_values(parts: DataFrame) -> DataFrame:
    """For each block and part, the values of the block's keys there: training counts of
    words, log10 probabilities of the last bytes of windows after the others."""
    # At most 256 * 255 rows: the decisions after each single byte.
    tops = parts.select(F.inline("tops")).groupBy("last", "node").agg(
        *[F.sum(x).alias(x) for x in ("zeros", "ones", "total")]).toPandas()
    one = np.zeros((4, 256, 256))
    one[:3, tops["last"], tops["node"]] = tops[["zeros", "ones", "total"]].to_numpy().T
    total, one[3] = _mixed(_estimate(one[0], one[1]), one[2])
    root = np.zeros((3, 256))
    root[:2] = one[:2].sum(1)
    root[2] = _mixed(_estimate(root[0], root[1]), total.sum(0))[1]

    def scores(key: np.ndarray, count: np.ndarray) -> np.ndarray:
        chances = _subtree(pa.table({"key": key, "count": count})).column("chances").slice(0, len(key))
        chances = chances.combine_chunks().flatten().to_numpy().reshape(-1, 8)
        symbol, last = key & 255, key >> (8 * DEPTH) & 255
        score = np.zeros(len(key))
        for level in range(8):
            bit, node = symbol >> (7 - level) & 1, 1 << level | symbol >> (8 - level)
            p = chances[:, level].astype(float)
            for zeros, ones, share in ((x[last, node] for x in (one[0], one[1], one[3])), (x[node] for x in root)):
                p = share * (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1) + (1 - share) * p
            score += np.log10(p)
        return score.astype(np.float32)

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                word, part, keys, counts, blocks, places = (batch.column(x)[row].as_py() for x in (
                    "word", "part", "keys", "counts", "blocks", "places"))
                value = _unpacked(counts, np.int64)
                if not word:
                    value = scores(_unpacked_steps(keys), value)
                for block, place in zip(blocks, places):
                    yield pa.RecordBatch.from_pylist(
                        [{"block": block, "word": word, "part": part, "values": _packed(value[_unpacked_steps(place)])}],
                        pa.schema([("block", pa.string()), ("word", pa.bool_()), ("part", pa.int32()), ("values", pa.binary())]))

    return parts.select("word", "part", "keys", "counts", "blocks", "places").mapInArrow(
        run, "block string, word boolean, part int, values binary")


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, train, n_tokens (words and one end), n_known
    (tokens that occur in training), train_tokens, base_score and score.

    The model learns from the rows where ``train`` holds.  ``score`` is its log10
    probability of the text; ``base_score`` is that of smoothed word counts.
    Words are compared in lower case (A-Z).  A null, empty or blank text has
    its end alone.  Repeated rows count and are scored each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(train, F.lit(False)).alias("train"),
                        F.col(text_col).alias("text"))
    blocks = stored(texts.mapInArrow(_blocks, BLOCKS), "blocks")
    parts = stored(blocks.mapInArrow(_lists, LISTS).groupBy("word", "part").applyInArrow(_part, PART), "parts")
    total, known = parts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    return blocks.groupBy("block").cogroup(_part_values(parts).groupBy("block")).applyInArrow(
        _scored, "id long, train boolean, n double, known double, base double, score double").select(
        F.col("id").alias(id_col), "train", F.col("n").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n") * math.log10(total + 0.5 * (known + 1))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents``, by a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
