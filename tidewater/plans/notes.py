"""A search index of the landed notes."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.windows import number_rows
from tidewater.session import stored_table
from tidewater.sources.tables import text_lines

TERM = r"([\p{L}\p{M}\p{N}]+)"


def composed(text: Column) -> Column:
    """``text`` in Unicode's composed form (NFC), in Arrow batches: Spark has no such function."""

    @F.arrow_udf("string")
    def nfc(texts: pa.Array) -> pa.Array:
        return pa.array((t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()), pa.string())

    return nfc(text)


def first_copies(lines: DataFrame) -> DataFrame:
    """The names of the notes that landed first among those with the same lines in the same order.

    A note is compared by its length and two sums of 64-bit hashes of (place, line), so even a
    very long one is never gathered in one place.
    """
    placed = number_rows(lines, ["file_name"], ["line_no"], "_place")
    digest = [F.sum(F.xxhash64(F.lit(seed), "_place", "line").cast("decimal(38,0)")).alias(f"_d{seed}") for seed in (1, 2)]
    notes = placed.groupBy("file_name").agg(F.count("*").alias("_n"), *digest, F.min("arrived_at").alias("_landed"))
    return notes.groupBy("_n", "_d1", "_d2").agg(F.min(F.struct("_landed", "file_name"))["file_name"].alias("file_name"))


def note_search_index(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Which note holds which term, how often and where first; copies of a note count once.

    Terms are runs of letters, marks and numbers in lower case and composed form. The index is
    stored as a table in ``path``, or in a new folder in the session's shared storage.
    """
    lines = text_lines(spark, tables).select("file_name", "line_no", "arrived_at", "line")
    counted = lines.join(first_copies(lines), "file_name", "left_semi")
    terms = F.explode(F.regexp_extract_all(composed(F.lower("line")), F.lit(TERM))).alias("term")
    found = counted.select("file_name", "line_no", terms).groupBy("term", "file_name")
    held = found.agg(F.count("*").alias("cnt"), F.min("line_no").alias("first_line"))
    held = stored_table(held, "note_terms")
    return stored_table(held.join(held.groupBy("term").agg(F.count("*").alias("notes")), "term"), "note_search_index", path)
