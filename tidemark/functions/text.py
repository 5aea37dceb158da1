"""Text record shaping: delimiter splits, validity tests and line formatting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer with no blanks.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal number such as -73.949314, 12, 0.5 or .5 (no exponent, no blanks).
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_carriage_returns(line: Column | str) -> Column:
    """Delete every carriage return, wherever it is in the line."""
    return F.translate(_c(line), "\r", "")


def split_fields(line: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty and trailing fields."""
    return F.split(_c(line), re.escape(delimiter), -1)


def field(fields: Column, n: int) -> Column:
    """Field ``n`` (1-based) of a split, null when the line is shorter."""
    return F.get(fields, n - 1)


def is_integer_text(text: Column) -> Column:
    """True for an optionally signed integer that fits in a bigint."""
    return text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull()


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_TEXT)


def format_delimited(cols: Sequence[Column], sep: str = "\t") -> Column:
    """Join values into one line; a null value becomes an empty field."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def concat_around(left: Column | str, word: str, right: Column | str) -> Column:
    """``left || word || right`` with no trimming; null if either side is null."""
    return F.concat(_c(left), F.lit(word), _c(right))
