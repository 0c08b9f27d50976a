"""Raw ``sensor_id,ts,vc`` lines from the landing inbox, parsed into typed readings.

A line is cut at commas; fields after the third are ignored. ``sensor_id`` is the first
field exactly as written. ``ts`` (64-bit) and ``vc`` (32-bit) must be strict integers
(see :mod:`tidewater.functions.parsing`). Lines with fewer than three fields or an
invalid number are bad and go to quarantine with their file name, line number and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.parsing import strict_integer

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def reading_fields(line: Column) -> tuple[Column, Column, Column, Column]:
    """``(sensor_id, ts, vc, good)`` parsed from a ``sensor_id,ts,vc`` text column."""
    parts = F.split(line, ",", -1)
    sensor_id = F.get(parts, 0)
    ts = strict_integer(F.get(parts, 1), "bigint")
    vc = strict_integer(F.get(parts, 2), "int")
    good = (F.size(parts) >= 3) & ts.isNotNull() & vc.isNotNull()
    return sensor_id, ts, vc, good


def parse_sensor_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``sensor_id``, ``ts``, ``vc`` and ``good`` to a frame of raw lines."""
    sensor_id, ts, vc, good = reading_fields(F.col(line_col))
    return lines.withColumns(
        {"sensor_id": sensor_id, "ts": ts, "vc": vc, "good": F.coalesce(good, F.lit(False))}
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    """Typed readings from the good lines: file_name, line_no, arrived_at, sensor_id, ts, vc."""
    keep = [c for c in parsed.columns if c not in ("good", "line")]
    return parsed.where("good").select(*keep)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """The bad lines with their coordinates and text."""
    return parsed.where(~F.col("good")).select("file_name", "line_no", "line")


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every text file landed under ``folder``, with file name and line number.

    Files are split into lines by Spark's text reader, in parallel even within one large
    file; only ``\n`` ends a line, so carriage returns stay part of the line. Line numbers
    are a running count per file along (block start, position within the block), computed
    by the ordered scan, so a huge file is numbered by many tasks.
    """
    from tidewater.operators.scan import Agg, running

    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("line"),
            F.lit(1).alias("_one"),
        )
    )
    numbered = running(raw, ["_block", "_pos"], [Agg("count", "_one", "_n")], keys=["file_name"])
    return numbered.select("file_name", F.col("_n").cast("int").alias("line_no"), "arrived_at", "line")


def lines_of_files(files: DataFrame, text_col: str = "_text") -> DataFrame:
    """Explode whole-file text into (file_name, line_no, arrived_at, line)."""
    # A final line break ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col(text_col), r"\n\z", "")
    exploded = files.select(
        "file_name", "arrived_at", F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line")
    )
    return exploded.select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "arrived_at", "line"
    )
