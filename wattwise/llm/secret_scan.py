"""Find credentials in texts: known forms, and strings that look random.

Three forms are matched as they are written (assignments, access keys, hex
strings).  Besides, every long run of code characters is put to a battery of
randomness tests under the encoding that its characters suggest: chi-squared
tests of the symbols and of the symbol classes, a runs test and a serial
correlation test.  Prose, paths and identifiers fail at least one of them; keys
and tokens pass.  A test of many strings rejects some random ones by chance, so
the share of wrong rejections is controlled (Benjamini-Hochberg) over the whole
corpus, separately for each length class, since short strings give weak
evidence.

Everything is built-in column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wattwise.llm.storage import stored, table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CODE = r"[A-Za-z0-9+/_=-]{20,}"
MIN_VALUE = 12
# Share of wrong rejections among the strings rejected as not random.
FALSE_REJECTIONS = 0.05

# Encoding: pattern, symbols in order, and (class, its share of the symbols).
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef", (("[0-9]", 10 / 16), ("[a-f]", 6 / 16))),
    ("^[0-9A-F]+$", "0123456789ABCDEF", (("[0-9]", 10 / 16), ("[A-F]", 6 / 16))),
    ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (("[A-Z]", 26 / 32), ("[2-7]", 6 / 32))),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
     (("[A-Z]", 26 / 64), ("[a-z]", 26 / 64), ("[0-9]", 10 / 64), ("[^A-Za-z0-9]", 2 / 64))),
)
# Matches gathered in one list before the lists are joined: adding to a list copies it.
BLOCK = 128
SPAN = "array<struct<start:int,end:int,value:string>>"


def _spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of ``pattern``: start, end (code points) and a group's text.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    parts = F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), F.transform(whole, F.length).alias("size"),
                         value.alias("value"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + x["size"]
        return F.struct(end.alias("at"), F.array_append(state["found"], F.struct(
            begin.alias("start"), end.alias("end"), x["value"].alias("value"))).alias("found"))

    def placed(parts: Column) -> Column:
        def block(state: Column, k: Column) -> Column:
            start = F.struct(state["at"].alias("at"), F.array().cast(SPAN).alias("found"))
            return F.aggregate(F.slice(parts, k * BLOCK + 1, F.lit(BLOCK)), start, step, lambda end: F.struct(
                end["at"].alias("at"), F.array_append(state["found"], end["found"]).alias("found")))

        last = F.greatest(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int"))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
        return F.aggregate(F.sequence(F.lit(0), last), start, block, lambda state: F.flatten(state["found"]))

    # As a list of one, the parts are worked out once and not for every block.
    spans = F.transform(F.array(parts), placed)[0]
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (within a few percent; 0.5 below 0)."""
    z = F.greatest(z, F.lit(0.0))
    return F.exp(-0.717 * z - 0.416 * z * z) / 2


def _chi_tail(x: Column, freedom: float) -> Column:
    """Chance that a chi-squared value exceeds x, by the cube-root approximation."""
    spread = 2 / (9 * freedom)
    return _tail((F.pow(x / freedom, F.lit(1 / 3)) - (1 - spread)) / spread**0.5)


def _battery(value: Column, symbols: str, classes: tuple[tuple[str, float], ...]) -> Column:
    """Chance of a string at least this odd if its symbols were drawn at random."""
    k, n = len(symbols), F.length(value).cast("double")
    chars = F.split(value, "")
    seen = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    symbol_test = _chi_tail(F.greatest(seen * k / n - n, F.lit(0.0)), k - 1)
    of_class = [F.length(F.regexp_replace(value, f"[^{c[1:-1]}]" if c[1] != "^" else f"[{c[2:-1]}]", "")) for c, _ in classes]
    distance = reduce(Column.__add__, [F.pow(o - n * p, F.lit(2.0)) / (n * p) for o, (_, p) in zip(of_class, classes)])
    class_test = _chi_tail(distance, len(classes) - 1)
    ranks = F.transform(chars, lambda c: F.instr(F.lit(symbols), c) - (k + 1) / 2)
    pairs = F.arrays_zip(F.slice(ranks, 1, F.length(value) - 1).alias("a"), F.slice(ranks, 2, F.length(value) - 1).alias("b"))
    changes = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + F.when(x["a"] * x["b"] < 0, 1.0).otherwise(0.0))
    runs_test = 2 * _tail(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    products = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x["a"] * x["b"])
    serial_test = 2 * _tail(F.abs(products) / ((k * k - 1) / 12) / F.sqrt(n - 1))
    return F.least(F.lit(1.0), 4 * F.least(symbol_test, class_test, runs_test, serial_test))


def _oddness(value: Column) -> Column:
    """Negative log of the battery's result, in tenths, under the inferred encoding."""
    out = _battery(value, *ENCODINGS[-1][1:])
    for pattern, symbols, classes in reversed(ENCODINGS[:-1]):
        out = F.when(value.rlike(pattern), _battery(value, symbols, classes)).otherwise(out)
    return F.floor(-10 * F.log(F.greatest(out, F.lit(1e-300)))).cast("int")


def _limits(tested: DataFrame) -> dict[int, int]:
    """For each length class, from which oddness on strings are rejected as not random.

    The counts by class and oddness have a few thousand rows at any corpus size.
    """
    counts: dict[int, dict[int, int]] = {}
    for row in tested.groupBy("size_class", "odd").count().collect():
        counts.setdefault(row["size_class"], {})[row["odd"]] = row["count"]
    limits = {}
    for size_class, by_odd in counts.items():
        total, rejected = sum(by_odd.values()), 0
        limits[size_class] = 1 << 30
        for odd in sorted(by_odd, reverse=True):
            rejected += by_odd[odd]
            if 2.718281828459045 ** (-odd / 10) <= FALSE_REJECTIONS * rejected / total:
                limits[size_class] = odd
    return limits


def scan_secrets(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, and ``found``: its spans as an array of
    (start, kind number in KINDS, end), by start, then kind.

    Positions count code points; ends are exclusive.  Spans of one kind do not
    overlap, spans of different kinds may.  A null or empty text has none;
    repeated rows are scanned each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = [F.filter(_spans(text, ASSIGN, 2), lambda x: F.length(x["value"]) >= MIN_VALUE), _spans(text, ACCESS),
            _spans(text, HEX)]
    tested = F.transform(_spans(text, CODE), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), _oddness(x["value"]).alias("odd"),
        F.floor(F.log2((x["end"] - x["start"]).cast("double"))).cast("int").alias("size_class")))
    known = F.concat(*[_of_kind(spans, k) for k, spans in enumerate(base)])
    rows = stored(docs.select(F.struct(*keep).alias("row"), known.alias("known"), tested.alias("tested")), "secrets")
    limits = _limits(rows.select(F.explode("tested").alias("x")).select("x.*"))
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.create_map(F.lit(0), F.lit(0))
    random = _of_kind(F.filter("tested", lambda x: x["odd"] < F.coalesce(limit[x["size_class"]], F.lit(0))), 3)
    return rows.select("row.*", F.array_sort(F.concat("known", random)).alias("found"))


def redacted(text: Column, found: Column, mask: str = "[SECRET]") -> Column:
    """The text with ``mask`` in place of each span; overlapping spans share one mask."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, x: Column) -> Column:
        fresh = x["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"))

    return F.when(F.size(found) == 0, text).otherwise(F.aggregate(found, start, step, lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text)))))


def _listed(found: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", kinds[x["kind"]], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every text of ``documents``."""
    scanned = scan_secrets(table(spark, data_dir, "documents"))
    kinds = F.transform("found", lambda x: x["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
             for k, kind in enumerate(KINDS)]
    known = F.filter("found", lambda x: x["kind"] < 3)
    return scanned.select("doc_id", *count[:3], F.sha2(_listed(known), 256).alias("base_sha256"),
                          _listed(F.col("found")).alias("spans"), count[3])
