"""Prepare ``documents`` for language-model training, stage by stage.

Each stage takes what the one before it kept, as a table on shared storage,
and hands on documents with the same columns; the last one packs them.  Rows
of ``documents`` may have further columns of any name; they pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wattwise.llm import decontaminate, near_duplicates, packing, quality, secret_scan
from wattwise.llm.storage import stored, table


def whole_rows(docs: DataFrame) -> DataFrame:
    """``text`` beside the whole row, whose columns then clash with no other."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality model or the toxicity model rejects.

    Null and empty texts are scored like any other, repeated rows alike.
    """
    labels = table(spark, sf_dir, "labels")
    models = [quality.train(docs, labels.select("doc_id", x)) for x in ("quality", "toxic")]
    scored = quality.score_texts(whole_rows(docs), models, keep=("row",))
    return scored.where("score0 >= 0.5 and score1 < 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one of equal rows.

    Null and empty texts are no copies of each other; rows without an id stay.
    """
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    docs = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        docs.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct())


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none, rows without an id stay."""
    leaks = decontaminate.benchmark_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mask; no document goes, and null texts stay null."""
    found = secret_scan.scan_secrets(whole_rows(docs), keep=("row",))
    text = secret_scan.redacted(F.col("row.text"), F.col("found"))
    masked = F.col("row").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return found.select(masked.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences of 2048 tokens; a null text counts as empty."""
    return packing.pack_sequences(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
