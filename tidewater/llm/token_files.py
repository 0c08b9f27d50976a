"""Token ids of a corpus in ORC files, ordered by document id.

Ids are integer columns, which ORC packs with run-length encoding. Row indexes and Bloom filters
on the document id let a reader skip stripes, and Spark reads the stripes of a file in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.word_cuts import SPACE, cut_words, gap_table, joined, text_slices
from tidewater.operators.scan import bucket_count

GAPS = gap_table(b" \t\n\v\f\r")

#: Words encoded in one call: the tokenizer is slow on single words and on long texts.
WORDS_A_CALL = 200


@dataclass
class WordEncoder:
    """Token ids of texts from a tokenizer that drops white space and encodes what stands between
    it alone. A distinct word is encoded once; up to ``remember`` words are kept with their ids."""

    tokenizer: Tokenizer
    remember: int = 1_000_000
    seen: dict[bytes, bytes] = field(default_factory=dict)

    def _learn(self, words: list[bytes]) -> None:
        """Encode words that end with a space, many in one text, and tell their ids apart by their places."""
        text = b"".join(words).decode(errors="replace")
        found = self.tokenizer.encode(text, add_special_tokens=False)
        before = np.cumsum(np.frombuffer(text.encode("utf-32-le"), np.uint32) == SPACE)
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64)
        owner = before[spans[::2]]
        ids, stops = np.array(found.ids, np.int32).tobytes(), 4 * np.cumsum(np.bincount(owner, minlength=len(words)))
        at = 0
        for word, stop in zip(words, stops.tolist()):
            self.seen[word], at = ids[at:stop], stop

    def _packed(self, words: list[bytes]) -> list[bytes]:
        new = [w for w in words if w not in self.seen]
        if len(self.seen) + len(new) > self.remember:
            self.seen.clear()
            new = words
        for at in range(0, len(new), WORDS_A_CALL):
            self._learn(new[at : at + WORDS_A_CALL])
        return [self.seen[w] for w in words]

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Token ids of each text with ``end_id`` after them; a null text is empty."""
        flat, bounds = joined(texts, b" ")
        cuts = cut_words(flat, GAPS)
        packed = self._packed(cuts.distinct.to_pylist())
        firsts = np.searchsorted(cuts.starts, bounds)
        # The end id is one more word, after the last of each text.
        codes = np.insert(cuts.codes, firsts[1:], len(packed))
        packed.append(np.int32(end_id).tobytes())
        _, edges, ids = pa.array(packed, pa.large_binary()).take(pa.array(codes)).buffers()
        offsets = np.frombuffer(edges, np.int64)[firsts + np.arange(len(firsts))] // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, np.int32)[: offsets[-1]]))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(Tokenizer.from_str(definition))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 1, files: int | None = None
) -> None:
    """Encode every text and write the ids to ORC files under ``path``, in ascending ``key`` order.

    Each row has the document's ``key``, its ``ids`` with ``end_id`` last, the ``file_no`` that it
    went to and where its ids start and end among those of the file: ``before`` and ``after``. A null
    text is empty, and a null key comes first. Rows that share a key are put in order by a hash of their texts. Other columns are
    left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())
    own = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"), F.xxhash64(text).alias("tie"))
    # Texts are put in order before they are encoded: Spark reads what it orders twice.
    ordered = own.repartitionByRange(files or bucket_count(docs), "key", "tie").sortWithinPartitions("key", "tie")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, before = _encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                ids = encoder.encode(texts, end_id)
                starts = before + ids.offsets.to_numpy()
                keys = batch["key"].slice(at, len(texts))
                yield pa.record_batch([keys, pa.array(np.full(len(ids), number, np.int32)), *(pa.array(s.astype(np.int64)) for s in (starts[:-1], starts[1:])), ids], ["key", "file_no", "before", "after", "ids"])
                at, before = at + len(texts), int(starts[-1])

    kind = docs.schema[key].dataType.simpleString()
    encoded = ordered.mapInArrow(encode, f"key {kind}, file_no int, before bigint, after bigint, ids array<int>").withColumnRenamed("key", key)
    options = {"orc.bloom.filter.columns": key, "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "1000", "compression": "zstd"}
    encoded.write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of `write_token_files` with ``start``: how many ids all earlier documents have.

    A filter on the document id reaches the files, which then skip stripes without it.
    """
    rows = spark.read.orc(path)
    sizes = rows.groupBy("file_no").agg(F.max("after").alias("n"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    # One row a file.
    return rows.join(F.broadcast(offsets), "file_no").withColumn("start", F.col("before") + F.col("offset")).drop("offset", "after")


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of an array of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(rows: pa.Array) -> pa.Array:
        return pa.array((zlib.crc32(r.values.to_numpy().astype("<u4")) if r.is_valid else None for r in rows), pa.int64())

    return checksum(ids)
