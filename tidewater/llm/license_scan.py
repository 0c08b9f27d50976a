"""Licence notices in documents, retrieved by MinHash bands and verified by containment."""

from __future__ import annotations

import json
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import let, shingle_hashes

#: Whole licence texts, standard headers and common short wordings, by SPDX id.
NOTICES = [
    (row["license"], row["text"])
    for row in map(json.loads, Path(__file__).with_name("license_notices.jsonl").read_text("utf-8").splitlines())
]

SHINGLE = 5
#: Shingles in half a window. A notice is looked up by its runs of this many shingles.
HALF = 16
#: Bands of a window: its least hashes in order. A run found whole in a window is half of it, so
#: the run's own least hash is among these but for a chance of 1 in 100,000.
BANDS = 12
#: Least hashes that a run is looked up by, should a word of it have changed.
RUN_BANDS = 3
#: Notices compared at once; more are taken in turns within the same pass.
AT_ONCE = 50


def notice_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and all non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-/:-`{-\x7f]+"), "")


def _least(shingles: Column, count: int) -> Column:
    """The MinHash sketch of a set of shingles: its ``count`` least hashes."""
    return F.slice(F.sort_array(shingles), 1, count)


def window_keys(shingles: Column) -> Column:
    """The bands of all windows of two halves, each starting at the middle of the one before."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(shingles), F.lit(1)), F.lit(HALF))
    return F.flatten(F.transform(starts, lambda at: _least(F.slice(shingles, at, 2 * HALF), BANDS)))


def _prepared(docs: DataFrame, notices: list[tuple[str, str]]) -> list[tuple[str, list[int], list[int], list[int]]]:
    """Per notice: its id, shingles, and keys for single shingles (short notices) or windows."""
    own = docs.sparkSession.createDataFrame(notices, "id string, text string")
    own = own.select("id", shingle_hashes(notice_words(F.col("text")), SHINGLE).alias("s"))
    starts = F.sequence(F.lit(1), F.size("s"), F.lit(HALF))
    runs = F.transform(starts, lambda at: _least(F.slice("s", at, HALF), RUN_BANDS))
    short = F.size("s") < HALF
    none = F.array().cast("array<bigint>")
    rows = own.where(F.size("s") > 0).select(
        "id", F.array_distinct("s"), F.when(short, F.col("s")).otherwise(none), F.when(short, none).otherwise(F.flatten(runs))
    )
    return [tuple(r) for r in rows.collect()]


def _longs(values: list[int]) -> Column:
    """A constant array."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>") if values else F.array().cast("array<bigint>")


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    notices: list[tuple[str, str]] | None = None,
    min_share: float = 0.8,
    min_short_share: float = 1.0,
    into: str = "licenses",
) -> DataFrame:
    """Add the column ``into``: the licences whose notices a document holds, in order of id.

    Each entry has ``license`` and ``share``, the part of the notice's five-word shingles that
    the document contains (``min_share`` or more, the best of a licence's notices; a notice of
    less than half a window needs ``min_short_share``, all of it unless told otherwise, as one
    word can make it another licence's).
    Of notices that the same words speak for, the one that they match best is reported. Windows
    over the whole text are looked up by MinHash bands; notices shorter than half a window are
    looked up by windows of one shingle. Documents without a notice, and null texts, get an
    empty array. Notices of fewer than five words are not searched for. ``into`` is replaced
    if it exists. Everything happens within the row, so nothing is shuffled or broadcast.
    """
    table = _prepared(docs, NOTICES if notices is None else notices)
    groups = [table[i : i + AT_ONCE] for i in range(0, len(table), AT_ONCE)]

    def matches(own: Column, keys: Column) -> Column:
        found = [_matches(own, keys, group, min_share, min_short_share) for group in groups]
        return _best(reduce(F.concat, found)) if found else F.array().cast(FOUND)

    shingles = shingle_hashes(notice_words(F.col(text)), SHINGLE)
    return docs.withColumn(into, let(shingles, lambda own: let(window_keys(own), lambda keys: matches(own, keys))))


FOUND = "array<struct<license: string, share: double, held: array<bigint>>>"


def _matches(own: Column, keys: Column, group: list, min_share: float, min_short_share: float) -> Column:
    single = F.array_intersect(own, _longs(sorted({k for n in group for k in n[2]})))
    wide = F.array_intersect(keys, _longs(sorted({k for n in group for k in n[3]})))

    def verify(hits: Column) -> Column:
        found = [
            F.when(
                F.arrays_overlap(hits, _longs(one + many)),
                F.struct(
                    F.lit(name).alias("license"),
                    F.lit(len(shingles)).alias("size"),
                    F.lit(float(min_short_share if one else min_share)).alias("least"),
                    F.array_intersect(_longs(shingles), own).alias("held"),
                ),
            )
            for name, shingles, one, many in group
        ]
        enough = F.filter(F.array(*found), lambda x: F.coalesce(F.size(x["held"]) / x["size"] >= x["least"], F.lit(False)))
        held = F.transform(
            enough, lambda x: F.struct(x["license"], (F.size(x["held"]) / x["size"]).alias("share"), x["held"].alias("held"))
        )
        return F.when(F.size(hits) > 0, held).otherwise(F.array().cast(FOUND))

    return let(F.concat(single, wide), verify)


def _best(found: Column) -> Column:
    """One entry for each licence, with its highest share.

    A notice is left out if another licence's matches all the shingles that it does, and more
    of them or a greater share of its own.
    """

    def better(x: Column, y: Column) -> Column:
        more = (F.size(y["held"]) > F.size(x["held"])) | (y["share"] > x["share"])
        return (x["license"] != y["license"]) & more & (F.size(F.array_except(x["held"], y["held"])) == 0)

    def own_words(all_found: Column) -> Column:
        return F.filter(all_found, lambda x: ~F.exists(all_found, lambda y: better(x, y)))

    def entry(name: Column, all_found: Column) -> Column:
        shares = F.transform(F.filter(all_found, lambda x: x["license"] == name), lambda x: x["share"])
        return F.struct(name.alias("license"), F.array_max(shares).alias("share"))

    def names(all_found: Column) -> Column:
        return F.transform(F.array_sort(F.array_distinct(all_found["license"])), lambda n: entry(n, all_found))

    return let(let(found, own_words), names)
