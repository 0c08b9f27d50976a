"""Token counts per section of a document, from one encoding of the whole document."""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the rank files' tokenizer cuts a text into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in runs longer than the pattern can match at once.
LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")

RULES = ("start", "end", "most")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file's content, and the bytes each token stands for."""
    lines = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in lines}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    lengths[list(merges.values())] = [len(token) for token in merges]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}), lengths


def _encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text. Long white space is merged without the pattern, which would cut it into
    one word, but for its last character if more text follows."""
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def attribute(sections: list[str | None], ranks: bytes, rule: str = "start") -> list[int]:
    """Tokens of each section when all sections, joined by line feeds, are encoded once.

    Token lengths give each token's span in the document, and a span belongs to the section
    that it lies in; the line feed after a section is part of it. A token over a boundary
    belongs to the section where it starts (``start``) or ends (``end``), or to the one that
    holds most of it (``most``, the earliest of equals).
    """
    encoding, lengths = _encoding(ranks)
    parts = [s or "" for s in sections]
    ids = np.asarray(_encode(encoding, "\n".join(parts)), np.int64)
    if not len(ids):
        return [0] * len(parts)
    stops = np.cumsum([len(p.encode()) + 1 for p in parts])
    ends = np.cumsum(lengths[ids])
    starts = ends - lengths[ids]
    first, last = np.searchsorted(stops, starts, "right"), np.searchsorted(stops, ends - 1, "right")
    owner = last if rule == "end" else first
    if rule == "most":
        for t in np.flatnonzero(first != last):
            cuts = np.clip(np.concatenate(([0], stops))[first[t] : last[t] + 2], starts[t], ends[t])
            owner[t] = first[t] + int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(parts)).tolist()


def section_tokens(spark: SparkSession, sections: Column, rank_file: str, rule: str = "start") -> Column:
    """Token counts for an array column of section texts, as an array in the same order.

    The counts add up to the tokens of the whole document. Null sections are empty; a null or
    empty array gives an empty one.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = spark.sparkContext.broadcast(Path(rank_file).read_bytes())

    @F.arrow_udf("array<int>")
    def count(rows: pa.Array) -> pa.Array:
        return pa.array((attribute(r.as_py() or [], ranks.value, rule) for r in rows), pa.list_(pa.int32()))

    return count(sections)
