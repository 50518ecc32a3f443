"""Number grammars and float comparisons as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number typed into free text: optional minus, ASCII digits, optional point
# with optional digits, optional exponent with at least one digit.  A leading
# '+' or '.' is a separator, so '.5' reads as 5 and '+4' as 4.
TEXT_NUMBER = r"-?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?"

# The leading number of a cell or form field, after leading white space:
# optional sign, then digits with an optional point and fraction or a point
# and digits, then an optional exponent; or the word Infinity.
LEADING_NUMBER = (r"^[\s\p{Z}\x{FEFF}]*"
                  r"([+-]?(?:Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
                  r"(?:[eE][+-]?[0-9]+)?))")


def leading_number(col: Column | str) -> Column:
    """The value of the longest numeric prefix of a string, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    tok = F.regexp_extract(c, LEADING_NUMBER, 1)
    return (F.when(tok == "", F.lit(None).cast("double"))
            .when(tok.endswith("Infinity"),
                  F.when(tok.startswith("-"), F.lit(float("-inf")))
                  .otherwise(F.lit(float("inf"))))
            .otherwise(tok.try_cast("double")))


def text_numbers(col: Column | str) -> Column:
    """Every number in a free-text string, left to right, as array<string>."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(TEXT_NUMBER), 0)


def is_bad(col: Column | str) -> Column:
    """NULL, NaN or infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))


def is_missing(col: Column | str) -> Column:
    """NULL or NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c)


def tol(ref: Column, rel: float = 1e-9) -> Column:
    """Absolute tolerance ``rel * max(1, |ref|)``."""
    return F.lit(rel) * F.greatest(F.lit(1.0), F.abs(ref))


def exceeds(x: Column, y: Column, rel: float = 1e-9) -> Column:
    """x > y + rel*max(1, |y|)."""
    return x > y + tol(y, rel)


def differs(x: Column, y: Column, rel: float = 1e-9) -> Column:
    """|x - y| > rel*max(1, |y|)."""
    return F.abs(x - y) > tol(y, rel)


def positive_part(x: Column) -> Column:
    """max(0, x), NULL when x is NULL (Spark's greatest would skip the NULL)."""
    return F.when(x.isNotNull(), F.greatest(F.lit(0.0), x))
