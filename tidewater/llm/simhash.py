"""Near-duplicate documents by SimHash fingerprints, linked through a pigeonring filter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.columns import checkpoint, join_lookup
from tidewater.llm.components import connected_components

BITS = 64
BLOCK = 1 << 15


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text over runs of ``shingle`` words, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it is set in more
    than half of the runs' XXH64 hashes (seed 42), repeats included. A text with fewer words
    is one run; one without words has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[k:] for k in range(shingle))) if len(tokens) >= shingle else [tokens]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column of a text column, computed in Arrow batches."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    return prints(text.cast("binary"))


def near_pairs(prints: DataFrame, max_bits: int = 2, segments: int = 16) -> DataFrame:
    """All pairs ``a < b`` of the distinct values in column ``fp`` that differ in at most ``max_bits``.

    A fingerprint is a ring of equal segments. If two differ in ``max_bits`` bits or fewer,
    some segment starts a chain in which every first ``n`` segments together differ in at most
    ``n * max_bits / segments`` bits. The part of the chain whose budget is below one bit must
    be equal, so it is the join key; the longer parts are checked in the join, before the full
    distance. Only linked pairs leave the join.
    """
    if BITS % segments or not 0 <= max_bits < segments:
        raise ValueError("segments must divide 64 and exceed max_bits")
    width = BITS // segments
    budget = [n * max_bits // segments for n in range(segments + 1)]
    equal = max(n for n in range(segments + 1) if budget[n] == 0) * width
    turns = F.explode(F.array(*(F.lit(s * width) for s in range(segments))))
    ring = prints.select("fp").distinct().select("fp", turns.alias("turn"))
    turned = F.expr(f"shiftleft(fp, turn) | shiftrightunsigned(fp, ({BITS} - turn) % {BITS})")
    ring = ring.select("fp", "turn", F.when(F.col("turn") == 0, F.col("fp")).otherwise(turned).alias("ring"))
    low = ring.select("turn", F.col("ring").bitwiseAND(F.lit(_mask(equal))).alias("start"), "fp", "ring")
    a, b = low.toDF("turn", "start", "a", "ring_a"), low.toDF("turn", "start", "b", "ring_b")
    differ = F.col("ring_a").bitwiseXOR(F.col("ring_b"))
    near = F.col("a") < F.col("b")
    for allowed in range(1, max_bits):
        longest = max(n for n in range(segments + 1) if budget[n] == allowed) * width
        near &= F.bit_count(differ.bitwiseAND(F.lit(_mask(longest)))) <= allowed
    near &= F.bit_count(differ) <= max_bits
    same = (a["turn"] == b["turn"]) & (a["start"] == b["start"])
    return a.join(b, same & near).select("a", "b").distinct()


def _mask(bits: int) -> int:
    """The lowest ``bits`` bits set, as a signed 64-bit integer."""
    return -1 if bits >= BITS else (1 << bits) - 1


def _grouped(docs: DataFrame, key: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """Per row: ``id``, ``body`` (a hash of the text), ``fp`` and ``root``, one fingerprint of its group."""
    print_of = fingerprints(F.col(text), shingle).alias("fp")
    prints = checkpoint(docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("body"), print_of))
    roots = checkpoint(connected_components(near_pairs(prints, max_bits)).toDF("fp", "root"))
    return join_lookup(prints, roots, ["fp"], "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """Per row of ``docs``: its ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; the component
    is the smallest key reachable over links. Null texts and texts without words share
    fingerprint 0 and are linked like any other. Rows with a null key get the component of
    their group, which is null only if no member has a key. Other columns are ignored.
    """
    rows = _grouped(docs, key, text, shingle, max_bits)
    # Stored first, so that Spark can split the rows of a very large group among tasks.
    lowest = checkpoint(rows.groupBy("root").agg(F.min("id").alias("component_id")))
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return rows.join(lowest, "root").select(F.col("id").alias(key), hexed, "component_id")


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row of ``docs`` for each group of `near_duplicates`: that with the smallest key.

    Null keys come last; of rows that share the smallest key, one stays. Columns are as before.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("id").cast("string")), F.lit(""))
    order = F.struct(F.col("id").isNull(), "id", "body", name.alias("name"))
    first = _grouped(docs, key, text, shingle, max_bits).groupBy("root").agg(F.min(order).alias("first"))
    first = first.select(F.col("first.name").alias("_name"), F.col("first.body").alias("_body")).distinct()
    own = F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")).alias("_name")
    rows = docs.select(F.struct("*").alias("_row"), own, F.xxhash64(text).alias("_body"))
    return rows.join(first, ["_name", "_body"], "left_semi").dropDuplicates(["_name", "_body"]).select("_row.*")
