"""Phrases whose words keep company, from exact counts of the frequent phrases only.

Most phrases of a corpus occur once or twice, so they are never counted by name. A first pass
keeps Misra-Gries summaries of hashed phrases, one for each range of hashes. A summary has room for
more counters than the occurrences in its range divided by the threshold, so every phrase at
or above the threshold survives. A second pass counts the survivors' texts exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.columns import checkpoint, join_lookup
from tidewater.llm.word_cuts import SPACE, WordCuts, cut_words, gap_table, text_slices
from tidewater.operators.scan import scanned_bytes
from tidewater.session import stored_table

LINE_FEED = 10
GAPS = gap_table(bytes([SPACE, LINE_FEED]))

#: Lower-cases A-Z, turns tabs into spaces and whatever ends a piece of text into line feeds.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)

SLICE_BYTES = 1 << 21

#: Hashed phrases that a task gathers before it passes them on.
KEYS_A_TASK = 1 << 20

#: Hash bits within a summary's range.
KEY_BITS = 32

#: Text for each range of hashes, so that a merged one is small in memory.
RANGE_BYTES = 1 << 19

#: Least text for a task, so that many small files do not each give a row for every range.
TASK_BYTES = 4 << 20

#: There are at most 2 to this power of ranges, as the driver knows the size of each, and as many
#: as the second number says if the size of the text is unknown.
MOST_RANGES, USUAL_RANGES = 20, 10

ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * ODD
    return h ^ (h >> np.uint64(29))


class Phrases:
    """All runs of up to ``most`` words within the pieces of some text, hashed with its language."""

    def __init__(self, text: bytes, lang: str, most: int):
        flat = np.frombuffer(text + b"\n", np.uint8)
        self.cuts: WordCuts = cut_words(flat, GAPS)
        self.words = len(self.cuts.codes)
        named = np.fromiter(map(xxhash.xxh64_intdigest, self.cuts.distinct.to_pylist()), np.uint64, len(self.cuts.distinct))
        own = named[self.cuts.codes]
        piece = np.cumsum(flat == LINE_FEED, dtype=np.int32)[self.cuts.starts]
        hashes = _mixed(own ^ np.uint64(xxhash.xxh64_intdigest(lang.encode())))
        self.hashes, self.starts = [hashes], [np.arange(self.words)]
        for size in range(2, most + 1):
            hashes = _mixed(hashes[:-1] + own[size - 1 :]) if len(hashes) else hashes
            whole = np.flatnonzero(piece[: len(hashes)] == piece[size - 1 :]) if len(hashes) else np.empty(0, np.int64)
            self.hashes.append(hashes[whole])
            self.starts.append(whole)

    def found(self, survives: np.ndarray, bits: int) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """Size, texts and counts of the phrases whose leading hash ``bits`` are marked as surviving."""
        codes, bounds = self.cuts.codes, self.cuts.bounds
        for size, (hashes, starts) in enumerate(zip(self.hashes, self.starts), 1):
            place = hashes >> np.uint64(64 - bits)
            kept = np.flatnonzero(survives[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
            starts = starts[kept]
            if not len(kept):
                continue
            coded = pa.array(hashes[kept]).dictionary_encode()
            group, first = coded.indices.to_numpy(), np.empty(len(coded.dictionary), np.int64)
            first[group[::-1]] = starts[::-1]
            # Phrases that only share the hash of their group's first one are reported one by one.
            same = np.all([codes[starts + k] == codes[first[group] + k] for k in range(size)], axis=0)
            at = np.concatenate([first, starts[~same]])
            counts = np.concatenate([np.bincount(group[same], minlength=len(first)), np.ones(np.count_nonzero(~same), np.int64)])
            sizes = bounds[at + size] - bounds[at] - 1
            stops = np.cumsum(sizes)
            letters = self.cuts.spelled[np.arange(stops[-1]) + np.repeat(bounds[at] - (stops - sizes), sizes)]
            offsets = pa.array(np.concatenate([[0], stops]), pa.int32())
            yield size, pa.Array.from_buffers(pa.binary(), len(at), [None, offsets.buffers()[1], pa.py_buffer(letters)]), counts


def _phrases(batch: pa.RecordBatch, most: int) -> Iterator[tuple[str, Phrases]]:
    """The phrases of a batch's texts, language by language and slice by slice."""
    langs = batch["lang"]
    for lang in langs.unique().to_pylist():
        for texts in text_slices(batch["text"].filter(pc.equal(langs, lang)), SLICE_BYTES):
            text = b"\n".join(texts.to_pylist()).translate(PLAIN)
            at = 0
            while at < len(text):
                # A long text is cut where a piece of it ends.
                cut = text.rfind(b"\n", at, at + SLICE_BYTES) if len(text) - at > SLICE_BYTES else len(text)
                cut = cut if cut > at else text.find(b"\n", at + 1)
                cut = cut if cut > at else len(text)
                yield lang, Phrases(text[at:cut], lang, most)
                pa.default_memory_pool().release_unused()
                at = cut


def added_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    keys, counts = (np.concatenate(c) for c in zip(*counted))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Summary:
    """A mergeable Misra-Gries summary: counts of at most ``room`` keys, each too low by at most ``lost``."""

    def __init__(self, room: int):
        self.room, self.lost = room, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in another summary's counts; small ones wait for each other."""
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > max(self.room, 1 << 16):
            self.merge()

    def merge(self) -> None:
        keys, counts = added_up([(self.keys, self.counts), *self.waiting])
        self.waiting, self.size = [], 0
        if len(keys) > self.room:
            least = int(np.partition(counts, len(counts) - self.room - 1)[len(counts) - self.room - 1])
            self.lost += least
            keys, counts = keys[counts > least], counts[counts > least] - least
        self.keys, self.counts = keys, counts

    def at_least(self, threshold: int) -> np.ndarray:
        """The keys that may occur ``threshold`` times or more, in ascending order."""
        self.merge()
        return self.keys[self.counts + self.lost >= threshold]


def _survivors(docs: DataFrame, most: int, threshold: int, bits: int) -> np.ndarray:
    """A map of ``2**bits`` bits, each set if a phrase with these leading hash bits may be frequent."""
    size = scanned_bytes(docs)
    if size is not None:
        docs = docs.coalesce(size // TASK_BYTES + docs.sparkSession.sparkContext.defaultParallelism)
    ranges = min(USUAL_RANGES if size is None else (size // RANGE_BYTES).bit_length(), bits - 3, MOST_RANGES)

    def packed(counted: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """A row for each range that keys fall into, with these and their counts."""
        keys, counts = added_up(counted)
        cuts = np.searchsorted(keys >> np.uint64(KEY_BITS), np.arange((1 << ranges) + 1, dtype=np.uint64))
        filled = np.flatnonzero(cuts[1:] > cuts[:-1])
        own = [slice(cuts[i], cuts[i + 1]) for i in filled]
        return pa.record_batch(
            {
                "range": pa.array(filled, pa.int32()),
                "mass": pa.array([int(counts[s].sum()) for s in own], pa.int64()),
                "keys": pa.array([keys[s].astype("<u4").tobytes() for s in own], pa.binary()),
                "counts": pa.array([counts[s].astype("<u4").tobytes() for s in own], pa.binary()),
            }
        )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = []
        for batch in batches:
            for _, phrases in _phrases(batch, most):
                keys = np.concatenate(phrases.hashes) >> np.uint64(64 - KEY_BITS - ranges)
                counted.append(np.unique(keys, return_counts=True))
                del phrases, keys
                if sum(len(k) for k, _ in counted) > KEYS_A_TASK:
                    yield packed(counted)
                    counted = []
        if counted:
            yield packed(counted)

    parts = stored_table(docs.mapInArrow(hashed, "range int, mass bigint, keys binary, counts binary"), "phrase-hashes")
    # One number for each range of hashes.
    mass = np.zeros(1 << ranges, np.int64)
    for number, occurrences in parts.groupBy("range").agg(F.sum("mass")).toLocalIterator():
        mass[number] = occurrences

    def surviving(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = key[0].as_py()
        summary = Summary(int(mass[number]) // threshold + 1)
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                summary.add(np.frombuffer(keys.as_buffer(), "<u4"), np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64))
        marks = np.zeros(1 << (bits - ranges), bool)
        marks[summary.at_least(threshold) >> np.uint32(KEY_BITS - bits + ranges)] = True
        yield pa.record_batch({"range": [key[0]], "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    found = parts.drop("mass").groupBy("range").applyInArrow(surviving, "range int, marks binary")
    survives = np.zeros((1 << ranges, 1 << (bits - ranges - 3)), np.uint8)
    for number, marks in found.toLocalIterator():
        survives[number] = np.frombuffer(marks, np.uint8)
    return survives.reshape(-1)


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", most: int = 3, threshold: int = 10, bits: int = 28) -> DataFrame:
    """Exact counts of the phrases of up to ``most`` words that occur ``threshold`` times or more in a language.

    Returns lang, size, phrase and n; the row with a null phrase and size 0 counts a language's words.
    The survivors of the first pass travel as a map of ``2**bits`` bits, whatever the corpus size.
    Should it fill up, the second pass counts rarer phrases too before they are left out.
    """
    if not 13 <= bits <= 32:
        raise ValueError("bits must lie between 13 and 32")
    own = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    survives = docs.sparkSession.sparkContext.broadcast(_survivors(own, most, threshold, bits))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "size", "phrase", "n"]
        for batch in batches:
            for lang, phrases in _phrases(batch, most):
                yield pa.record_batch([[lang], pa.array([0], pa.int32()), pa.array([None], pa.binary()), [phrases.words]], names)
                for size, texts, counts in phrases.found(survives.value, bits):
                    rows = len(texts)
                    yield pa.record_batch([pa.repeat(lang, rows), pa.repeat(pa.scalar(size, pa.int32()), rows), texts, counts], names)

    counts = own.mapInArrow(counted, "lang string, size int, phrase binary, n bigint")
    counts = counts.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= threshold) | (F.col("size") == 0)).withColumn("phrase", F.col("phrase").cast("string"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", most: int = 3, threshold: int = 10, cover: float = 0.5, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by how much their words keep company.

    A-Z are lower-cased. Punctuation and line breaks end a piece of text, spaces and tabs a word.
    A phrase with count ``a`` whose two parts occur ``l`` and ``r`` times scores ``a * a / (l * r)``
    in millionths; of all ways to cut it, the lowest score counts, and the shortest first part of
    equals. A phrase goes if a longer one holds it and has ``cover`` of its count or more. A null
    text is empty and a null language ``und``. Each document counts, repeated ones too. ``n`` is
    the number of words in the language.
    """
    counts = checkpoint(frequent_phrases(docs, text, lang, most, threshold))
    named = counts.where("size > 0").select("lang", "phrase", "n")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    words = F.split("phrase", " ")

    def run(first, size):
        return F.array_join(F.slice(words, first, size), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", run(F.lit(1), F.col("k")).alias("left"), run(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = join_lookup(cuts, named.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"], "inner")
    cuts = join_lookup(cuts, named.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"], "inner")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000), exact["l"] * exact["r"])
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), weakest)

    longer = phrases.where("size > 2").select("lang", "a", words.alias("words"), "size")
    inner = longer.select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
    inner = inner.select("lang", "a", "words", "part", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("at"))
    held = inner.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("part")), " ").alias("phrase")).agg(F.max("a").alias("longest"))
    free = scored.join(held, ["lang", "phrase"], "left").where(F.col("longest").isNull() | (F.col("longest") < F.col("a") * cover))

    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    # First the best of each share of a language, so that no task ranks all its phrases.
    shares = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    free = free.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= best)
    free = free.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    totals = counts.where("size = 0").select("lang", "n")
    found = join_lookup(free, totals, ["lang"], "inner")
    return found.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
