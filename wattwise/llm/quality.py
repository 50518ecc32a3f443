"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few measures of its bytes and words.  Each measure is
cut into bins and has a lookup table of scores; some pairs of measures have a
table of their own.  Boosting visits the measures in turn and fits one shallow
tree at a time to what the tables do not explain yet, so each table shows what
its measure contributes.  A score is the sum of the looked-up values.

The model is fitted on a bounded sample of labelled texts; every text is
scored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wattwise.llm.storage import stored, table
from wattwise.llm.words import mix, slices, split_words, text_bytes

# Labelled texts that the model is fitted on, at most (about).
SAMPLE_ROWS = 20_000
TELLING_WORDS = 300
BINS, COARSE = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 60, 40, 6
RATE, SMOOTHING = 0.2, 5.0

_CLASSES = np.full(256, 6)
_CLASSES[[*range(97, 123), *range(128, 256)]] = 0
_CLASSES[48:58] = 1
_CLASSES[[32, 9, 11, 12, 13]] = 2
_CLASSES[10] = 3
_CLASSES[[ord(x) for x in ".,;:!?'\"()-"]] = 4
_CLASSES[65:91] = 5


def measures(texts: pa.Array, telling: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of numbers for each text; ``telling`` are hashes of word beginnings
    that speak for and against the label."""
    words = split_words(texts)
    data, at = text_bytes(texts)
    n_bytes, n = np.diff(at), len(texts)
    owner = np.repeat(np.arange(n), n_bytes)
    shares = np.bincount(owner * 7 + _CLASSES[data], minlength=7 * n).reshape(n, 7) / np.maximum(n_bytes, 1)[:, None]
    count = np.maximum(words.counts(), 1)

    def share(hit: np.ndarray) -> np.ndarray:
        return np.bincount(words.text, hit, n) / count

    size = words.end - words.start
    last = _CLASSES[words.data[words.end - 1]] if len(size) else size
    again = np.zeros(len(size), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    _, first = np.unique(mix(words.hash + words.text.astype(np.uint64)), return_index=True)
    new = np.zeros(len(size), bool)
    new[first] = True
    told = [np.bincount(words.text, np.isin(words.head, x), n) for x in telling]
    return np.column_stack([
        np.log1p(n_bytes), shares, share(size), share(size == 1), share(size > 15), share(last == 6), share(again), share(new),
        *told, *(x / count for x in told)]).astype(np.float32)


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    base: float = 0.0
    tables: np.ndarray = field(default_factory=lambda: np.zeros(0))
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: np.ndarray = field(default_factory=lambda: np.zeros((0, COARSE, COARSE)))

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1."""
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for k in range(bins.shape[1]):
            total += self.tables[k][bins[:, k]]
        for (a, b), values in zip(self.pairs, self.pair_tables):
            total += values[bins[:, a] * COARSE // BINS, bins[:, b] * COARSE // BINS]
        return 1 / (1 + np.exp(-total))


def _best_cut(up: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of bins into a left and a right part."""
    u, w = np.cumsum(up)[:-1], np.cumsum(weight)[:-1]
    gain = u**2 / (w + SMOOTHING) + (up.sum() - u)**2 / (weight.sum() - w + SMOOTHING)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(up: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step function over the bins with at most 2**depth values."""
    if depth and len(up) > 1:
        cut = _best_cut(up, weight)[1]
        return np.concatenate([_tree(up[:cut], weight[:cut], depth - 1), _tree(up[cut:], weight[cut:], depth - 1)])
    return np.full(len(up), up.sum() / (weight.sum() + SMOOTHING))


def _quadrants(up: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts both measures of a pair once."""
    a, b = _best_cut(up.sum(1), weight.sum(1))[1], _best_cut(up.sum(0), weight.sum(0))[1]
    out, gain = np.zeros_like(up), 0.0
    for rows in (slice(0, a), slice(a, None)):
        for cols in (slice(0, b), slice(b, None)):
            u, w = up[rows, cols].sum(), weight[rows, cols].sum() + SMOOTHING
            out[rows, cols] = u / w
            gain += u * u / w
    return gain, out


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the tables on measures ``x`` and labels ``y``; without rows every score is 0.5."""
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, k], steps)) if len(x) else np.zeros(0) for k in range(x.shape[1])]
    model = AdditiveModel(edges, tables=np.zeros((x.shape[1], BINS)))
    bins, total = model.bins(x), np.full(len(x), model.base)
    if len(y):
        model.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        total += model.base

    def gradients(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(ROUNDS if len(y) else 0):
        for k in range(x.shape[1]):
            step = RATE * _tree(*gradients(bins[:, k], BINS))
            model.tables[k] += step
            total += step[bins[:, k]]
    coarse = bins * COARSE // BINS
    shape = COARSE, COARSE

    def pair(a: int, b: int) -> tuple[float, np.ndarray]:
        return _quadrants(*(g.reshape(shape) for g in gradients(coarse[:, a] * COARSE + coarse[:, b], COARSE**2)))

    if len(y):
        every = [(a, b) for a in range(x.shape[1]) for b in range(a)]
        model.pairs = sorted(every, key=lambda ab: -pair(*ab)[0])[:PAIRS]
        model.pair_tables = np.zeros((len(model.pairs), *shape))
    for _ in range(PAIR_ROUNDS):
        for k, (a, b) in enumerate(model.pairs):
            step = RATE * pair(a, b)[1]
            model.pair_tables[k] += step
            total += step[coarse[:, a], coarse[:, b]]
    return model


def _distinct_heads(batches):
    for batch in batches:
        for i, j in slices(batch.column("text")):
            words = split_words(batch.column("text").slice(i, j - i))
            _, first = np.unique(mix(words.head + words.text.astype(np.uint64)), return_index=True)
            label = batch.column("label").slice(i, j - i).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(words.head[first].view(np.int64)), pa.array(label[words.text[first]])],
                                             ["word", "label"])


def _measured(telling):
    def run(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                x = measures(batch.column("text").slice(i, j - i), telling)
                rows = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(i, j - i), rows], ["label", "x"])
    return run


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> tuple[AdditiveModel, tuple[np.ndarray, np.ndarray]]:
    """Fit on texts of ``docs`` with a label in ``labels`` (id, label 0 or 1).

    At most about ``sample_rows`` labels are used, chosen by a hash of the id.
    Null ids and labels are left out.  Returns the model and its telling words
    """
    given = labels.toDF("id", "label").dropna().select("id", F.col("label").cast("int").alias("label"))
    share = min(1.0, sample_rows / max(given.count(), 1))
    chosen = given.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The chosen labels are bounded by sample_rows.
    sample = stored(texts.join(F.broadcast(chosen), "id").select("text", "label"), "labelled")
    total, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    words = sample.mapInArrow(_distinct_heads, "word long, label int").groupBy("word").agg(
        F.sum("label").alias("ones"), F.count("*").alias("n")).where(F.col("n") >= max(5, total // 400))
    odds = F.log((F.col("ones") + 0.5) / (F.col("n") - F.col("ones") + 0.5)) - float(np.log((ones + 0.5) / (total - ones + 0.5)))
    weight = odds * F.sqrt("n")
    telling = tuple(
        np.array([r["word"] for r in words.where((sign * odds > 1.5) & (sign * weight > 6)).orderBy((sign * weight).desc(), "word")
                  .limit(TELLING_WORDS).collect()], np.int64).view(np.uint64) for sign in (1, -1))
    rows = sample.mapInArrow(_measured(telling), "label int, x array<float>").toPandas()
    width = measures(pa.array([""]), telling).shape[1]
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, width), np.float32)
    return fit(x, rows["label"].to_numpy(float)), telling


def _scored(models):
    def run(batches):
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.column("text").slice(i, j - i)
                scores = [pa.array(model.score(measures(part, telling))) for model, telling in models]
                rest = [batch.column(k).slice(i, j - i) for k in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*rest, *scores], [*batch.schema.names[:-1], *(f"score{k}" for k in range(len(models)))])
    return run


def score_texts(docs: DataFrame, models: list, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, with score0, score1, ... of the trained
    ``models`` (chance of label 1).  A null text scores as an empty one."""
    rows = docs.select(*[F.col(x).alias(f"_{k}") for k, x in enumerate(keep)], F.col(text_col).alias("text"))
    kinds = [f"_{k} {docs.schema[x].dataType.simpleString()}" for k, x in enumerate(keep)]
    schema = ", ".join([*kinds, *(f"score{k} double" for k in range(len(models)))])
    out = rows.mapInArrow(_scored(models), schema)
    return out.select(*[F.col(f"_{k}").alias(x) for k, x in enumerate(keep)], *out.columns[len(keep):])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text in ``documents``; a third of the ids is held out from training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, labels.where(~held_out).select("doc_id", "quality"))
    return score_texts(docs, [model]).select(
        "doc_id", held_out.alias("held_out"), F.col("score0").alias("score"),
        (F.col("score0") >= 0.5).cast("int").alias("predicted"))
