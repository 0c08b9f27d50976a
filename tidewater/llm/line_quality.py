"""Document quality by line-first cleaning."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import let, shingle_hashes, words

WORD = r"[^ \t-\r]+"
SYMBOLS = "[^#*$%&|<>]+"

#: Marks that a sentence seldom repeats: symbols, and doubled exclamation or question marks.
NOISE_MARKS = r"[#*$%&<>{}=~^\\]|[!?]{2,}"
#: Marks between the entries of menus and link lists.
MENU_MARKS = r"[|»›•·→]"
SENTENCE_MARKS = r"[.,;:!?…。、，؟।]"
#: Bits for a word's place in its text, next to the upper bits of a hash: any text fits.
PLACE_BITS = 29

#: Characters of a line that may hold no sentence mark.
UNMARKED = 300
#: Longest line that a notice's phrase makes a notice; in a longer one it is part of a text.
NOTICE_LINE = 200

#: Phrases of notices around a text.
NOTICES = (
    "all rights reserved",
    "accept cookies",
    "we use cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "subscribe to our",
    "sign up for",
    "enable javascript",
    "powered by",
    "click here",
    "follow us",
    "skip to content",
    "back to top",
)


def _marks(line: Column, pattern: str) -> Column:
    """Characters of ``line`` in matches of ``pattern``."""
    return F.length(line) - F.length(F.regexp_replace(line, pattern, ""))


def line_fails(line: Column, unmarked: int = UNMARKED, notice_line: int = NOTICE_LINE) -> Column:
    """Whether a line breaks the punctuation, menu or notice rule. Blank lines pass.

    Punctuation: noise marks are a twentieth of the line or more, or ``unmarked`` characters
    or more hold no sentence mark. Menu: three menu marks or more, and a twentieth of the line.
    Notice: a known phrase in a line of up to ``notice_line`` characters.
    """
    size = F.length(line)
    noise = let(_marks(line, NOISE_MARKS), lambda n: n * 20 >= size)
    menu = let(_marks(line, MENU_MARKS), lambda n: (n >= 3) & (n * 20 >= size))
    marked = let(_marks(line, f"{NOISE_MARKS}|{MENU_MARKS}"), lambda n: (n * 20 >= size) & (n > 0) & (noise | menu))
    endless = (size >= unmarked) & ~line.rlike(SENTENCE_MARKS)
    notice = let(F.lower(line), lambda low: reduce(or_, (low.contains(phrase) for phrase in NOTICES)))
    return marked | endless | ((size <= notice_line) & notice)


def repeated_words(tokens: Column, window: int = 5) -> Column:
    """How many words lie in a run of ``window`` words that the text holds twice or more."""

    def covered(places: Column) -> Column:
        spans = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(window)), F.lit(window)))
        return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, n: total + n)

    def equal_next(ranked: Column, same: Callable[[Column, Column], Column]) -> Column:
        """The members of a sorted array that equal a neighbour; beyond its ends there is none."""
        return F.filter(ranked, lambda x, i: same(x, F.get(ranked, i + 1)) | same(x, F.get(ranked, i - 1)))

    def alike(hashes: Column) -> Column:
        """Runs that share the upper hash bits with another: the lower bits hold their place."""
        packed = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(i))
        close = let(F.sort_array(packed), lambda p: equal_next(p, lambda x, y: F.shiftrightunsigned(x.bitwiseXOR(y), PLACE_BITS) == 0))
        return F.transform(close, lambda p: p.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int"))

    def places(hashes: Column) -> Column:
        runs = F.transform(alike(hashes), lambda i: F.struct(F.get(hashes, i).alias("h"), i.alias("i")))
        same = let(F.sort_array(runs), lambda r: equal_next(r, lambda x, y: x["h"] == y["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    return let(let(shingle_hashes(tokens, window), places), covered)


def quality(text: Column, max_loss: float = 0.5, unmarked: int = UNMARKED, notice_line: int = NOTICE_LINE) -> Column:
    """Quality measures of a text and the verdict, as one struct.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier line), ``n_repeat_words`` (see `repeated_words`),
    ``base_failed`` (under 10 words, or over 20 % of them repeated), ``clean_text`` (the text
    without failing lines), ``kept``: not ``base_failed``, and failing lines held at most
    ``max_loss`` of the text's characters. A null text has no words and stays null. See
    `line_fails` for ``unmarked`` and ``notice_line``.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.split(whole, "\n")

    def measures(w: Column) -> list[Column]:
        return [
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ]

    def doubles(ls: Column) -> Column:
        return (F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint")

    found = F.struct(
        let(words(text), lambda w: F.struct(*measures(w))).alias("w"),
        F.length(F.regexp_replace(whole, SYMBOLS, "")).cast("bigint").alias("n_symbols"),
        let(F.filter(lines, lambda x: x.rlike(WORD)), doubles).alias("n_dup_lines"),
        F.array_join(F.filter(lines, lambda x: ~line_fails(x, unmarked, notice_line)), "\n").alias("clean"),
    )

    def verdict(m: Column) -> Column:
        failed = (m["w"]["n_words"] < 10) | (m["w"]["n_repeat_words"] * 100 > m["w"]["n_words"] * 20)
        lost = F.length(whole) - F.length(m["clean"])
        return F.struct(
            m["w"]["n_words"].alias("n_words"),
            m["w"]["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"),
            m["n_dup_lines"].alias("n_dup_lines"),
            m["w"]["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (lost <= F.length(whole) * max_loss)).alias("kept"),
            F.when(text.isNotNull(), m["clean"]).alias("clean_text"),
        )

    return let(found, verdict)


def assess(docs: DataFrame, text: str = "text", into: str = "quality", **rules: float) -> DataFrame:
    """Add `quality` of the column ``text`` by ``rules`` as the struct column ``into``, replacing one of that name."""
    return docs.withColumn(into, quality(F.col(text), **rules))


def clean(docs: DataFrame, text: str = "text", **rules: float) -> DataFrame:
    """The documents that are kept by ``rules`` (see `quality`), without their failing lines; other columns stay as they are."""
    # Exploding a list of one or no verdict filters without judging the text twice.
    passed = F.filter(F.array(quality(F.col(text), **rules)), lambda q: q["kept"])
    judged = docs.select(F.struct("*").alias("_row"), F.explode(passed).alias("_quality"))
    column = {c: F.col("_row").getField(c) for c in docs.columns} | {text: F.col("_quality.clean_text")}
    return judged.select(*(column[c].alias(c) for c in docs.columns))
