"""Word counts over the free-text note lines.

Words are cut by :func:`tidewater.functions.text.words`. Arrival order is
``(arrived_at, file_name, line_no)`` and, within a line, word position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import words
from tidewater.operators.scan import Agg, running
from tidewater.sources.tables import text_lines

LINE_ORDER = ["arrived_at", "file_name", "line_no"]


def word_occurrences(lines: DataFrame) -> DataFrame:
    """One row per word occurrence with its 0-based position in the line."""
    return lines.select(*LINE_ORDER, F.posexplode(words("line")).alias("pos", "word"))


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences per distinct word; partial counts are combined before the shuffle."""
    return word_occurrences(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def batch_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """How often each word occurs across all landed note files."""
    return count_words(text_lines(spark, tables))


def running_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """At every occurrence of a word, how many times it has occurred so far.

    Frequent words are hot keys; the ordered scan splits each word's occurrences into
    range buckets and carries counts between them.
    """
    occ = word_occurrences(text_lines(spark, tables)).withColumn("_one", F.lit(1))
    counted = running(occ, [*LINE_ORDER, "pos"], [Agg("count", "_one", "cnt")], keys=["word"], many_at_once=True)
    return counted.select("file_name", "line_no", F.col("pos").cast("int"), "word", "cnt")


def resumable_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Final word totals; the checkpointed streaming job in
    :func:`tidewater.streaming.jobs.start_word_count` must end with exactly these counts."""
    return batch_word_count(spark, tables)
