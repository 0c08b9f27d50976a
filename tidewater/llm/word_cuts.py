"""Words of many texts at once, as numbers into a table of the distinct words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32


@dataclass
class WordCuts:
    """Words of a byte sequence, in order.

    ``starts`` has each word's place in the sequence, ``codes`` its number in ``distinct``. All
    words with a space after each are in ``spelled``, word ``i`` from ``bounds[i]`` on.
    """

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    spelled: np.ndarray
    bounds: np.ndarray


def gap_table(gaps: bytes) -> np.ndarray:
    """For each byte value, whether it stands between words."""
    table = np.zeros(256, bool)
    table[list(gaps)] = True
    return table


def cut_words(flat: np.ndarray, gaps: np.ndarray) -> WordCuts:
    """The words between the ``gaps`` of UTF-8 bytes that are empty or end with a gap."""
    inside = ~gaps[flat]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    inside[ends] = True
    spelled = flat[inside]
    bounds = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    spelled[bounds[1:] - 1] = SPACE
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(spelled)])
    coded = words.dictionary_encode()
    return WordCuts(starts, coded.indices.to_numpy(), coded.dictionary, spelled, bounds)


def text_slices(texts: pa.Array, most_bytes: int = 1 << 22) -> Iterator[pa.Array]:
    """Runs of consecutive ``texts`` of about ``most_bytes`` together; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield texts.slice(at, stop - at)
        at = stop


def joined(texts: pa.Array, gap: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts with ``gap`` after each, and where each text starts, then the end."""
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), b""), pa.scalar(b"", pa.large_binary()), pa.scalar(gap, pa.large_binary()))
    _, bounds, data = ended.buffers()
    bounds = np.frombuffer(bounds, np.int64)[ended.offset : ended.offset + len(ended) + 1]
    flat = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if len(ended) else np.empty(0, np.uint8)
    return flat, bounds - bounds[0]
