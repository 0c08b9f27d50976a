"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"[ \t-\r]"

BROADCAST_ROWS = 100_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, evaluating ``value`` once per row however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text between white space, in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES + "+"), "")


def shingle_hashes(tokens: Column, size: int) -> Column:
    """A 64-bit hash for each run of ``size`` consecutive tokens; empty if there are fewer."""

    def runs(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(0)))
        return F.transform(
            starts, lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, size)))
        )

    return let(F.transform(tokens, lambda t: F.xxhash64(t)), runs)


def join_lookup(rows: DataFrame, lookup: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join ``rows`` with a stored ``lookup``, broadcast only if its counted rows are few.

    The lookup's rows must be narrow. Beyond ``BROADCAST_ROWS`` Spark shuffles both sides and
    splits skewed keys.
    """
    few = lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(lookup) if few else lookup, on, how)


__all__ = ["BROADCAST_ROWS", "SPACES", "checkpoint", "join_lookup", "let", "shingle_hashes", "words"]
