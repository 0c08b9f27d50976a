"""Finding benchmark passages in documents by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import checkpoint

#: Lower-cases A-Z and turns every other ASCII character that is no digit or letter to a space.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

RESULT = "struct<n_words: bigint, spans: array<int>, items: array<string>>"


def fold_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or b"").translate(FOLD).split()


class PhraseSearch:
    """Wu-Manber search for every run of ``window`` words of the given benchmark items.

    An item with fewer words is one shorter phrase. Phrases of one length share a shift table:
    the block of words under the window's end says how far the next possible match lies. A
    shift of zero opens that block's bucket, whose phrases are compared word by word.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int = 10, block: int = 3):
        phrases: dict[int, dict[tuple, set]] = {}
        for item, text in items:
            tokens = fold_words(text)
            length = min(window, len(tokens))
            for at in range(len(tokens) - length + 1 if length else 0):
                phrase = tuple(tokens[at : at + length])
                phrases.setdefault(length, {}).setdefault(phrase, set()).add(item)
        self.tables = [(n, *self._table(n, min(n, block), found)) for n, found in sorted(phrases.items())]

    @staticmethod
    def _table(length: int, block: int, phrases: dict[tuple, set]) -> tuple[int, dict, dict]:
        shifts: dict[tuple, int] = {}
        buckets: dict[tuple, dict[tuple, set]] = {}
        for phrase, items in phrases.items():
            for end in range(block, length + 1):
                part = phrase[end - block : end]
                shifts[part] = min(shifts.get(part, length), length - end)
            buckets.setdefault(phrase[-block:], {})[phrase] = items
        return block, shifts, buckets

    def find(self, tokens: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges of all occurrences, and the items they come from."""
        spans, items = [], set()
        for length, block, shifts, buckets in self.tables:
            free, end, last = length - block + 1, length, len(tokens)
            while end <= last:
                part = tuple(tokens[end - block : end])
                shift = shifts.get(part, free)
                if not shift:
                    found = buckets[part].get(tuple(tokens[end - length : end]))
                    if found:
                        spans.append((end - length, end))
                        items |= found
                end += shift or 1
        return spans, items


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[int]:
    """Ranges as a flat list of starts and ends, in order, with overlaps joined."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def _search(spark, items: list[tuple], window: int):
    table = spark.sparkContext.broadcast(PhraseSearch(items, window))

    @F.arrow_udf(RESULT)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, old in zip(texts, before):
            tokens, old = fold_words(text.as_py()), old.as_py() or {"spans": [], "items": []}
            spans, ids = table.value.find(tokens)
            spans += zip(old["spans"][::2], old["spans"][1::2])
            ids = sorted({*old["items"], *(i for i in ids if i is not None)})
            rows.append({"n_words": len(tokens), "spans": merge_spans(spans), "items": ids})
        return pa.array(rows, pa.struct({"n_words": pa.int64(), "spans": pa.list_(pa.int32()), "items": pa.list_(pa.string())}))

    return search


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    part_bytes: int = 32 << 20,
    into: str = "leak",
) -> DataFrame:
    """Add the column ``into``: which benchmark passages each document repeats.

    It holds ``n_words``, ``spans`` (starts and ends, in words, of the text covered by phrases
    of ``window`` benchmark words) and ``items`` (their ids as sorted strings). Null or empty
    texts have no words. An item without an id still marks words. A column named ``into`` is
    replaced; others stay.

    The search table sent to each executor holds ``part_bytes`` of benchmark text at most on
    average; a larger benchmark is searched for in several passes with a checkpoint between.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("i"), F.col(item_text).cast("binary").alias("t"))
    items = items.where("t is not null")
    size = items.agg(F.sum(F.length("t"))).first()[0] or 0
    parts = max(1, ceil(size / part_bytes))
    found: Column = F.lit(None).cast(RESULT)
    for part in range(parts):
        own = items if parts == 1 else items.where(F.pmod(F.xxhash64("i", "t"), F.lit(parts)) == part)
        search = _search(spark, [tuple(r) for r in own.collect()], window)
        docs = docs.withColumn(into, search(F.col(text).cast("binary"), found))
        if parts > 1:
            docs, found = checkpoint(docs), F.col(into)
    return docs


def hit_words(leak: Column) -> Column:
    """How many words of a document lie in benchmark passages."""
    ends = F.transform(leak["spans"], lambda at, i: F.when(i % 2 == 1, at).otherwise(-at))
    return F.aggregate(ends, F.lit(0).cast("bigint"), lambda total, x: total + x)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that repeat no benchmark passage, with their columns as they were."""
    found = find_leaks(docs.withColumn("_row", F.struct("*")), benchmark, into="_leak", **options)
    return found.where(F.size("_leak.spans") == 0).select("_row.*")
