"""SentencePiece BPE encoding with seeded merge-dropout, and exact decoding."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.word_cuts import text_slices

#: Parts of up to so many characters are merged side by side. They need fewer than 64 draws.
SIDE_BY_SIDE = 20
NO_MERGE = np.iinfo(np.int32).max

SPACE, LINE_FEED = 32, 10

#: Text encoded at once, unless one text is longer.
SLICE_BYTES = 1 << 20

#: Odd numbers that keep the keys of places and of draws apart.
PLACE, DRAW = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F

#: Binary places of the chance that a merge is skipped.
CHANCE_BITS = 12


def skip_bits(keys: np.ndarray, skip: float) -> np.ndarray:
    """For each 64-bit key, 64 independent bits that are set with chance ``skip`` each.

    Bits of hashes are joined by *or* and *and*, one for each binary place of the chance.
    """
    found = np.zeros(len(keys), np.uint64)
    for place in range(CHANCE_BITS):
        h = keys + np.uint64((place + 1) * DRAW % 2**64)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(31)
        found = found | h if round(skip * 2**CHANCE_BITS) >> place & 1 else found & h
    return found if skip < 1 else ~np.zeros(len(keys), np.uint64)


@dataclass
class PieceCodec:
    """Pieces of a merge-type model with byte fallback, and segmentation by its merge order.

    A literal lower-block character, the model's stand-in for a space, is written as bytes, so
    every text decodes to itself. Symbols are numbers: first the longer pieces, best merge
    first, then characters. ``due`` has the first symbol that is as good as each longer piece.
    """

    merged: dict[str, int]
    ids: dict[str, int]
    spelled: list[bytes]
    raw: np.ndarray
    due: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> PieceCodec:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids, order, spelled, raw = {}, {}, [], np.zeros(256, np.int32)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                raw[int(piece[1:-1], 16)] = i
                spelled.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                spelled.append(b"")
            else:
                piece = piece.replace("▁", " ")
                ids[piece], order[piece] = i, -model.get_score(i)
                spelled.append(piece.encode())
        longer = sorted((p for p in ids if len(p) > 1), key=order.get)
        first: dict[float, int] = {}
        due = [first.setdefault(order[p], n) for n, p in enumerate(longer)]
        return cls({p: n for n, p in enumerate(longer)}, ids, spelled, raw, np.array(due, np.int32))

    @cached_property
    def symbols(self) -> np.ndarray:
        """The symbol of each character."""
        return np.arange(0x110000, dtype=np.int32) + len(self.merged)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all pairs of symbols that merge, in ascending order, and what they become."""
        symbol = self.merged | {c: len(self.merged) + ord(c) for p in self.merged for c in p}
        found = {symbol[p[:i]] << 32 | symbol[p[i:]]: n for p, n in self.merged.items() for i in range(1, len(p)) if p[:i] in symbol and p[i:] in symbol}
        keys = np.array(sorted(found), np.int64)
        return keys, np.array([found[k] for k in keys.tolist()], np.int32)

    @cached_property
    def tied(self) -> np.ndarray:
        """Whether other longer pieces are as good as each."""
        return np.bincount(self.due, minlength=len(self.due))[self.due] > 1

    @cached_property
    def own_ids(self) -> np.ndarray:
        """The piece id of each symbol; -1 for a character that is written as bytes."""
        ids = np.full(len(self.merged) + 0x110000, -1, np.int32)
        for piece, i in self.ids.items():
            ids[self.merged[piece] if len(piece) > 1 else len(self.merged) + ord(piece)] = i
        return ids

    def _together(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What pairs of symbols merge to, or `NO_MERGE`."""
        keys, become = self.pairs
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return np.where(keys[at] == pair, become[at], NO_MERGE)

    def _due(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How soon pairs of symbols merge: the best first, equals alike, `NO_MERGE` for never."""
        found = self._together(left, right)
        merge = found < NO_MERGE
        found[merge] = self.due[found[merge]]
        return found

    def _merge_many(self, symbols: np.ndarray, skipped: np.ndarray) -> np.ndarray:
        """Merge parts of equal length, one a row; places that merges have emptied become -1.

        The best merge of each row is due first. Merge ``n`` is left out if bit ``n`` of the row's
        ``skipped`` is set; the pair comes up again only once one of its sides has changed.
        """
        rows, size = symbols.shape
        agenda = self._due(symbols[:, :-1], symbols[:, 1:])
        after = np.tile(np.arange(1, size + 1, dtype=np.int8), (rows, 1))
        before = after - 2
        active, number = np.arange(rows), 0
        while len(active):
            at = agenda[active].argmin(1)
            best = agenda[active, at]
            going = best < NO_MERGE
            active, at, best = active[going], at[going], best[going]
            agenda[active, at] = NO_MERGE
            merge = (skipped[active] >> np.uint64(number)) & np.uint64(1) == 0
            number += 1
            row, at, best = active[merge], at[merge], best[merge]
            gone = after[row, at]
            tied = np.flatnonzero(self.tied[best])
            best[tied] = self._together(symbols[row[tied], at[tied]], symbols[row[tied], gone[tied]])
            symbols[row, at], symbols[row, gone] = best, -1
            then = after[row, gone]
            after[row, at] = then
            inner = then < size
            agenda[row[gone < size - 1], gone[gone < size - 1]] = NO_MERGE
            r, a, t = row[inner], at[inner], then[inner]
            before[r, t] = a
            agenda[r, a] = self._due(best[inner], symbols[r, t])
            first = before[row, at]
            r, f = row[first >= 0], first[first >= 0]
            agenda[r, f] = self._due(symbols[r, f], best[first >= 0])
        return symbols

    def _merge_long(self, part: np.ndarray, key: np.uint64, skip: float) -> np.ndarray:
        """The same for one part of any length: the agenda is a heap, and merges of pieces that are gone are passed over."""
        size, symbols = len(part), part.tolist()
        blocks = np.arange(3 * size // 64 + 1, dtype=np.uint64)
        skipped = np.unpackbits(skip_bits(key + blocks * np.uint64(PLACE * DRAW % 2**64), skip).astype("<u8").view(np.uint8), bitorder="little") if skip else np.zeros(3 * size)
        keys, become = self.pairs
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))

        def due(left: int, right: int) -> None:
            pair = symbols[left] << 32 | symbols[right]
            at = int(np.searchsorted(keys, pair))
            if at < len(keys) and keys[at] == pair:
                found = int(become[at])
                heapq.heappush(agenda, (int(self.due[found]), left, right, found, symbols[left], symbols[right]))

        first = self._together(part[:-1], part[1:])
        agenda = [(int(self.due[first[i]]), i, i + 1, int(first[i]), symbols[i], symbols[i + 1]) for i in np.flatnonzero(first < NO_MERGE).tolist()]
        heapq.heapify(agenda)
        number = 0
        while agenda:
            _, left, right, best, *were = heapq.heappop(agenda)
            if [symbols[left], symbols[right]] != were or after[left] != right:
                continue
            number += 1
            if skipped[number - 1]:
                continue
            symbols[left], symbols[right], then = best, -1, after[right]
            after[left] = then
            if then < size:
                before[then] = left
                due(left, then)
            if before[left] >= 0:
                due(before[left], left)
        return np.array(symbols, np.int32)

    def encode(self, texts: list[bytes | None], skip: float = 0.0, keys: np.ndarray | None = None) -> pa.Array:
        """Piece ids of UTF-8 texts; an empty text has none, a null text is null.

        No piece holds a space after another character, or a line feed, so the parts between
        them merge alone. Each merge of each part is skipped with chance ``skip``, by a hash of the
        text's key, the part's place in the text and the merge's number.
        """
        whole = ["" if not t else " " + t.decode("utf-8", "surrogateescape") for t in texts]
        chars = np.frombuffer("".join(whole).encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in whole])])
        space, end = chars == SPACE, chars == LINE_FEED
        opens = end.copy()
        opens[1:] |= end[:-1] | (space[1:] & ~space[:-1])
        opens[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(opens)
        sizes = np.diff(starts, append=len(chars))
        first = np.searchsorted(starts, bounds)
        place = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
        text_keys = np.zeros(len(texts), np.uint64) if keys is None else keys
        part_keys = np.repeat(text_keys, np.diff(first)) + place.astype(np.uint64) * np.uint64(PLACE)
        skipped = skip_bits(part_keys, skip) if skip else np.zeros(len(starts), np.uint64)

        symbols = self.symbols[chars]
        for size in range(2, SIDE_BY_SIDE + 1):
            own = np.flatnonzero(sizes == size)
            at = starts[own][:, None] + np.arange(size)
            symbols[at] = self._merge_many(symbols[at], skipped[own])
        for i in np.flatnonzero(sizes > SIDE_BY_SIDE).tolist():
            part = slice(starts[i], starts[i] + sizes[i])
            symbols[part] = self._merge_long(symbols[part], part_keys[i], skip)

        left = np.flatnonzero(symbols >= 0)
        ids, counts = self.own_ids[symbols[left]], np.ones(len(left), np.int64)
        plain = np.flatnonzero(ids < 0)
        if len(plain):
            spelled = [chr(c).encode("utf-8", "surrogateescape") for c in chars[left[plain]].tolist()]
            counts[plain] = [len(b) for b in spelled]
            byte = np.repeat(ids < 0, counts)
            ids = np.repeat(ids, counts)
            ids[byte] = self.raw[np.frombuffer(b"".join(spelled), np.uint8)]
        offsets = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(left, bounds)]
        null = pa.array([t is None for t in texts] + [False]) if None in texts else None
        offsets = pa.array(offsets, pa.int32()) if null is None else pa.array(offsets, pa.int32(), mask=np.array(null))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 text of piece ids, without the space that encoding put before it."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:]


def encode_pieces(
    spark: SparkSession, text: Column, model_file: str, skip: float = 0.1, seed: int = 0, key: Column | None = None
) -> Column:
    """Piece ids of a text column, as an array of integers; null for a null text.

    ``skip`` is the chance that a merge is left out; 0 gives the model's own segmentation. The
    same seed gives the same ids at every run. Skips are drawn for every place of every document,
    so a word that comes again is cut anew. ``key`` tells documents with the same text apart.
    """
    codec = spark.sparkContext.broadcast(PieceCodec.load(model_file))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        found, at = [pa.array([], pa.list_(pa.int32()))], 0
        for part in text_slices(texts, SLICE_BYTES):
            own = keys.slice(at, len(part)).to_numpy().view(np.uint64)
            found.append(codec.value.encode(part.to_pylist(), skip, own))
            at += len(part)
        return pa.concat_arrays(found)

    # Encoding is costly: Spark repeats a deterministic function for each use of its result.
    salt = F.xxhash64(F.lit(seed), F.lit(0) if key is None else key, text)
    return encode.asNondeterministic()(text.cast("binary"), salt)


def decode_pieces(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """The texts of a column of piece ids; null for null."""
    codec = spark.sparkContext.broadcast(PieceCodec.load(model_file))

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        own = codec.value
        return pa.array((own.decode(r.values.to_numpy().tolist()) if r.is_valid else None for r in rows), pa.binary())

    return decode(ids).cast("string")
