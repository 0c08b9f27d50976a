"""Tables published update by update: readers see an update whole or not at all, and once.

An update's rows first go to a folder of their own, where no reader looks. One small file in the
table's log then names that folder; putting it in place is a single rename. A job that fails
before that step leaves nothing to see, and one that is run again after it changes nothing.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(spark: SparkSession, path: str):
    """The file system of ``path``, and a function that makes its paths."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    return jvm.org.apache.hadoop.fs.FileContext.getFileContext(root.toUri(), conf), jvm.org.apache.hadoop.fs.Path


def _entry(path: str, update: int) -> str:
    return f"{path}/log/{int(update):012d}"


def is_published(spark: SparkSession, path: str, update: int) -> bool:
    files, at = _files(spark, path)
    return files.util().exists(at(_entry(path, update)))


def reveal(spark: SparkSession, path: str, update: int, folder: str) -> None:
    """Make ``folder`` the content of ``update``. It fails if the update has been published."""
    draft = f"{path}/drafts/{uuid4()}"
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.text(draft)
    files, at = _files(spark, path)
    files.mkdir(at(f"{path}/log"), None, True)
    written = next(s.getPath() for s in files.util().listStatus(at(draft)) if s.getPath().getName().startswith("part-"))
    jvm = spark.sparkContext._jvm
    no_overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    files.rename(written, at(_entry(path, update)), no_overwrite)


def publish(parts: dict[str, DataFrame], path: str, update: int) -> bool:
    """Add the rows of each named part to the table at ``path`` as one ``update``; False if it was there already."""
    spark = next(iter(parts.values())).sparkSession
    if is_published(spark, path, update):
        return False
    folder = f"data/{uuid4()}"
    for name, rows in parts.items():
        rows.withColumn("update", F.lit(update).cast("bigint")).write.parquet(f"{path}/{folder}/{name}")
    reveal(spark, path, update, folder)
    return True


def published(spark: SparkSession, path: str, part: str) -> DataFrame | None:
    """The rows of ``part`` in all published updates, with their ``update``; None before the first."""
    files, at = _files(spark, path)
    if not files.util().exists(at(f"{path}/log")):
        return None
    # One short line for each update.
    folders = [r.value for r in spark.read.text(f"{path}/log").collect()]
    return spark.read.parquet(*(f"{path}/{folder}/{part}" for folder in folders)) if folders else None
