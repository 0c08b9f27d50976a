"""Hashes used to place rows on shards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_hash32(s: Column | str) -> Column:
    """32-bit string hash: ``h = 31 * h + c`` over UTF-16 code units, wrapped to signed 32 bits.

    This is the JVM's own string hash, which many partitioners use, so it is evaluated by
    the JVM through ``reflect`` on ``java.util.Objects.hashCode``: no Python, and no
    per-character expression tree. The empty string and null both give 0.
    """
    c = F.col(s) if isinstance(s, str) else s
    return F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), c).cast("int")
