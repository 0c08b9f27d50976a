"""Strict text-to-number parsing as column expressions.

A number field is valid when, after removing leading and trailing characters of code
U+0020 or below, it is an optional ``+`` or ``-`` followed by ASCII digits that fit the
target type. Everything else (decimals, words, full-width digits, overflow) is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing control characters and spaces (code points U+0000 to U+0020).
# ``\z`` anchors at the very end; ``$`` would also match before a final line break.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(c: Column | str) -> Column:
    """Remove leading and trailing characters of code U+0020 or below."""
    return F.regexp_replace(_col(c), _EDGE_CONTROLS, "")


def strict_integer(c: Column | str, type_name: str = "int") -> Column:
    """Parse a signed decimal integer of ``type_name`` (``int`` or ``bigint``), else null."""
    t = trim_controls(c)
    return F.when(t.rlike(_SIGNED_DIGITS), t.try_cast(type_name)).otherwise(F.lit(None).cast(type_name))


def plain_decimal(c: Column | str) -> Column:
    """Integers as plain decimal text, with a leading ``-`` for negatives; null stays null."""
    return _col(c).cast("string")
