"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regimeframe.functions.numeric import round_half_even

# White-space characters removed from both ends of a text: tab, line feed, vertical tab, form
# feed, carriage return, the information separators U+001C to U+001F, space, next line,
# no-break space, Ogham space mark, the spaces U+2000 to U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind; plain ``trim`` removes only spaces.

    A character-set trim runs in linear time, also on very long texts with long inner runs of
    white space, where an anchored regular expression would backtrack.
    """
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def count_char(text: Column | str, char: str) -> Column:
    """Number of occurrences of a single character."""
    t = _col(text)
    return (F.length(t) - F.length(F.replace(t, F.lit(char), F.lit("")))).cast("int")


def json_field(document: Column | str, schema, field: str, default=None) -> Column:
    """A field of a JSON text column parsed with a declared schema, or ``default`` when absent."""
    parsed = F.from_json(_col(document), schema)
    value = parsed[field]
    return value if default is None else F.coalesce(value, F.lit(default))


def decimal_text(value: Column | str, digits: int, signed: bool = False) -> Column:
    """A number with a fixed count of decimals, optionally always with its sign; null stays null.

    The value is rounded first, so the text never depends on how the formatter breaks ties, and
    nothing prints as a negative zero.
    """
    rounded = round_half_even(_col(value), digits)
    return F.when(rounded.isNotNull(), F.format_string(f"%{'+' * signed}.{digits}f", rounded))
