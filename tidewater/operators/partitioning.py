"""User-level data layout: the shard of each row, and tables with one folder per shard.

Every function returns the rows unchanged plus a ``shard`` column in ``0..n-1``. Where the shard
follows from the row, it is a label and moves no rows: a shard with a hot key, or with all rows,
is still worked on by many tasks, and `write_shards` gives it a folder of many files. The even
layouts take the shard from the partition a deterministic exchange placed the row in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.hashing import string_hash32


def by_key(df: DataFrame, n: int, key: str) -> DataFrame:
    """All rows of one key share a shard, picked by a hash of the key; null is one key."""
    return labelled(df, F.pmod(F.xxhash64(F.col(key)), F.lit(n)))


def labelled(df: DataFrame, shard: Column) -> DataFrame:
    """Add the ``shard`` that an expression computes from the row."""
    return df.withColumn("shard", shard.cast("int"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write a table with one folder per shard; each task adds its own file to a folder."""
    df.write.partitionBy("shard").parquet(path)


def random_spread(df: DataFrame, n: int, id_col: str, seed: int = 42) -> DataFrame:
    """Seeded pseudo-random shard from a hash of the row id: stable under reruns and retries."""
    return labelled(df, F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(n)))


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Even round-robin spread; Spark sorts rows before dealing them so retries agree."""
    return df.repartition(n).withColumn("shard", F.spark_partition_id())


def rescale(df: DataFrame, n: int) -> DataFrame:
    """Change the shard count: merge whole shards when shrinking, spread evenly when growing."""
    m = df.rdd.getNumPartitions()
    out = df.coalesce(n) if n < m else df.repartition(n)
    return out.withColumn("shard", F.spark_partition_id())


def replicate(df: DataFrame, n: int) -> DataFrame:
    """Every row once in each of ``n`` shards; for small tables only."""
    return df.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))


def single(df: DataFrame) -> DataFrame:
    """All rows in shard 0."""
    return labelled(df, F.lit(0))


def by_string_hash(df: DataFrame, n: int, key: str) -> DataFrame:
    """Shard by the 32-bit string hash of ``key`` modulo ``n``, never negative; null goes to 0."""
    shard = F.coalesce(F.pmod(string_hash32(key), F.lit(n)), F.lit(0))
    return labelled(df, shard)


def by_modulo(df: DataFrame, n: int, value: str) -> DataFrame:
    """Shard by an integer column modulo ``n``, never negative; null goes to 0."""
    return labelled(df, F.coalesce(F.pmod(F.col(value), F.lit(n)), F.lit(0)))
