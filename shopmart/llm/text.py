"""Texts of Arrow batches as flat numpy arrays, cut into pieces of bounded size.

Operators that work on whole texts inside Spark tasks share these helpers. A piece
always holds whole rows, so only a single text longer than the bound can exceed it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What is made of a piece takes many times its size.
PIECE_BYTES = 1 << 20


def pieces(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole rows holding about max_bytes of text.

    Worker processes outlive their tasks, and Arrow keeps memory that was freed. It is given
    back before each batch, so that it doesn't add up beside what the next batches take.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each starts (one more entry than texts).

    A NULL text is an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of runs laid end to end: run i covers sizes[i] places from starts[i]."""
    total = int(sizes.sum())
    if not total:
        return np.zeros(0, np.int64)
    first = np.cumsum(sizes) - sizes
    return np.arange(total, dtype=np.int64) + np.repeat(starts - first, sizes)


def mix(values: np.ndarray) -> np.ndarray:
    """64-bit values scattered so that any of their bits can serve as a hash."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64 and of its inverse."""
    if len(_powers.get("up", ())) < size:
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, np.uint64(base))
            steps[:1] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


#: Bytes that belong to words: ASCII letters and digits, and all of any other character.
_WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class Words:
    """The words of some texts: where each starts and ends, its text, and a 64-bit hash.

    Words are runs of letters, digits and non-ASCII characters, compared without regard
    to case.
    """

    def __init__(self, texts: pa.Array):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        data, self.text_starts = flat_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
        self.n_texts = len(texts)
        inside = _WORD_BYTES[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = self.text_starts[:-1]
        cuts = cuts[cuts < len(data)]
        first[cuts] = inside[cuts]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.text = np.searchsorted(self.text_starts, self.starts, "right") - 1
        up, down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * down[self.starts])
        self.data = data

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words within a text, and each run's first word."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        whole = np.flatnonzero(self.text[:count] == self.text[n - 1 :])
        total = np.zeros(len(whole), np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + self.hashes[whole + k]
        return mix(total), whole
