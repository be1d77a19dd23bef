"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: splits a double into two halves of at most 26 significant bits (Veltkamp).
_SPLITTER = 134217729.0


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, to the decimal nearest to its exact binary value.

    This is how Python's ``round`` and C's ``printf`` behave: 2.675 is stored as
    2.67499999..., so it rounds to 2.67, and an exact tie such as 0.125 goes to the even
    neighbour, 0.12. Spark's ``round`` and ``bround`` round the shortest decimal text instead
    and disagree on such values.

    The cell ``k = floor(x * 10**d)`` is taken in doubles. Whether ``x`` lies above, below or
    on the cell's midpoint ``(2k + 1) / (2 * 10**d)`` is then decided exactly, by splitting
    ``x`` into two halves whose products with ``2 * 10**d`` are exact. A cell that is off by one
    at an edge still gives the right result, because both neighbours round to that edge.

    Doubles from 2**53 / 10**d on, infinities included, lie further apart than the decimals, so
    they are their own rounded value.
    """
    if not 0 <= digits <= 6:
        raise ValueError("digits must be between 0 and 6")
    value = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    x = F.when(F.abs(value) < F.lit(2.0**53 / scale), value)
    twice = 2.0 * scale
    k = F.floor(x * F.lit(scale))
    midpoint = (k * 2 + 1).cast("double")
    c = x * F.lit(_SPLITTER)
    high = c - (c - x)
    low = x - high
    side = (high * F.lit(twice) - midpoint) + low * F.lit(twice)
    cell = (
        F.when(side > 0, k + 1)
        .when(side < 0, k)
        .otherwise(F.when(F.pmod(k, F.lit(2)) == 0, k).otherwise(k + 1))
    )
    rounded = cell.cast("double") / F.lit(scale) + F.lit(0.0)
    return F.coalesce(rounded, value)


def number_text(col: Column | str) -> Column:
    """Write a double as a short decimal that reads back to the same value (98.3, 0.0, -0.16).

    Values from ten million up are written out as well, up to 28 digits before the point.
    """
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,10)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.rlike(r"E\d"), F.coalesce(plain, text)).otherwise(text)


def safe_number(col: Column | str, digits: int = 2, fallback: float | None = 0.0) -> Column:
    """A value as a rounded double; text is parsed, and missing, NaN or unparsable gives ``fallback``."""
    x = F.col(col) if isinstance(col, str) else col
    as_double = x.try_cast("double")
    cleaned = F.nanvl(as_double, F.lit(None).cast("double"))
    rounded = round_half_even(cleaned, digits)
    return rounded if fallback is None else F.coalesce(rounded, F.lit(float(fallback)))
