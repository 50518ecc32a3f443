"""Fill-in-the-middle training texts: cut a text in three and move the middle last.

A text is a row of units: a longest run of the letters A-Z and a-z, or any
other single character.  Two cut points are drawn from hashes of the id, so a
rerun cuts alike.  One regular expression for each row, with the units of
prefix and middle as counted quantifiers, captures all three parts in a single
match.  Its groups are possessive: each run of letters is taken whole, and no
text, however long, makes the match go back or nest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattwise.llm.storage import table

UNIT = "[A-Za-z]+|[^A-Za-z]"
COUNTED_UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
MARKS = ["<P>", "<S>", "<M>"]


def _draws(id_text: Column) -> list[Column]:
    """Four numbers below 2**32 for each id."""
    digest = F.sha2(F.concat(F.lit("1:"), id_text), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 90,
                   suffix_first_percent: int = 20) -> DataFrame:
    """One row per input row: id, n (units), form, prefix_chars, middle_chars and output.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``.  Plain texts stay as they are and have no lengths:
    those not drawn by ``percent``, empty texts, and texts that hold a mark
    themselves, which could not be told from ours.  A null text counts as
    empty, a null id draws like an empty one, repeated rows are cut alike, and
    other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    first, second, kind, order = _draws(F.coalesce(F.col("id").cast("string"), F.lit("")))
    marked = F.greatest(*[F.instr("text", mark) for mark in MARKS]) > 0
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    rows = rows.select(
        "id", "text", "n", F.least(first % (F.col("n") + 1), second % (F.col("n") + 1)).alias("a"),
        F.greatest(first % (F.col("n") + 1), second % (F.col("n") + 1)).alias("b"),
        F.when((F.col("text") == "") | marked | (kind % 100 >= percent), "plain")
        .when(order % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    pattern = F.format_string(rf"(?s)\A({COUNTED_UNIT}{{%d}}+)({COUNTED_UNIT}{{%d}}+)(.*)", "a", F.expr("b - a"))
    moved = F.when(F.col("form") == "spm", "<S>$3<P>$1<M>$2").otherwise("<P>$1<S>$3<M>$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, moved))
    return rows.select("id", "n", "form", output.alias("output")).select(
        F.col("id").alias(id_col), "n", "form",
        F.expr("case form when 'psm' then instr(output, '<S>') - 4"
               " when 'spm' then instr(output, '<M>') - instr(output, '<P>') - 3 end").cast("long").alias("prefix_chars"),
        F.expr("if(form <> 'plain', length(output) - instr(output, '<M>') - 2, null)").cast("long").alias("middle_chars"),
        "output")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    return (F.when(form == "psm", F.regexp_replace(output, r"(?s)\A<P>(.*?)<S>(.*?)<M>(.*)", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, r"(?s)\A<S>(.*?)<P>(.*?)<M>(.*)", "$2$3$1"))
            .otherwise(output))


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text of ``documents`` with its middle moved last, and of the text restored from that."""
    moved = fill_in_middle(table(spark, data_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
