"""Byte-level byte-pair encoding by ranks: merges folded over the bytes of distinct words.

Words recur, so each task encodes a word when it first meets it and looks it up from then
on. A word starts as single bytes; the neighbours whose union has the lowest rank are
joined, the leftmost first, until no union is in the vocabulary. Unions wait in a heap, so
a word of n bytes takes n log n steps, also where a text is one word of megabytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shopmart.llm.text import pieces

#: How texts are split before merging, for vocabularies of this kind.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: How many characters of words a task remembers; beyond that it starts anew.
REMEMBERED = 1 << 24


class WordMerges(dict):
    """A vocabulary of ranked byte strings, and the tokens of each word met so far."""

    def __init__(self, ranks_file: bytes, remembered: int = REMEMBERED):
        rows = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.spelled = {rank: token for token, rank in self.ranks.items()}
        self.remembered = self.room = remembered

    def __missing__(self, word: str) -> tuple[int, ...]:
        tokens = self.encode_word(word.encode())
        self.room -= len(word)
        if self.room < 0:
            self.clear()
            self.room = self.remembered - len(word)
        self[word] = tokens
        return tokens

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The tokens of one word of the split."""
        whole = self.ranks.get(word)
        if whole is not None:
            return (whole,)
        find, size = self.ranks.get, len(word)
        # The piece that starts at i ends at ends[i]; 0 where no piece starts any more.
        ends = [*range(1, size + 1), 0]
        starts = [*range(-1, size)]  # of the piece before the one that starts at i
        unions = []
        for i in range(size - 1):
            rank = find(word[i : i + 2])
            if rank is not None:
                unions.append((rank, i, i + 1, i + 2))
        heapq.heapify(unions)
        while unions:
            _, left, right, end = heapq.heappop(unions)
            if ends[left] != right or ends[right] != end:
                continue  # one of the two has been joined to another piece since
            ends[left], ends[right], starts[end] = end, 0, left
            if end < size:
                rank = find(word[left : ends[end]])
                if rank is not None:
                    heapq.heappush(unions, (rank, left, end, ends[end]))
            if left:
                before = starts[left]
                rank = find(word[before:end])
                if rank is not None:
                    heapq.heappush(unions, (rank, before, left, end))
        tokens, i = [], 0
        while i < size:
            tokens.append(self.ranks[word[i : ends[i]]])
            i = ends[i]
        return tuple(tokens)

    def encode(self, text: str) -> array:
        """The tokens of a text."""
        words = SPLIT.findall(text)
        return array("I", chain.from_iterable(map(self.__getitem__, words)))

    def decode(self, tokens: Iterable[int]) -> bytes:
        """The bytes that some tokens spell."""
        return b"".join(map(self.spelled.__getitem__, tokens))


_vocabularies: dict[int, WordMerges] = {}


def _vocabulary(ranks_file: bytes) -> WordMerges:
    key = hash(ranks_file)
    if key not in _vocabularies:
        _vocabularies[key] = WordMerges(ranks_file)
    return _vocabularies[key]


def read_ranks(path: str | None = None) -> bytes:
    """A rank file of a byte-level vocabulary, by default the one for English."""
    if path is None:
        path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def _encoded(
    batches: Iterable[pa.RecordBatch], ranks_file: bytes
) -> Iterator[tuple[pa.RecordBatch, list[array]]]:
    vocabulary = _vocabulary(ranks_file)
    for piece in pieces(batches):
        yield piece, [vocabulary.encode(t or "") for t in piece.column("text").to_pylist()]


def encode_documents(documents: DataFrame, ranks_file: bytes) -> DataFrame:
    """doc_id and tokens of every row.

    documents needs doc_id and text; other columns are ignored. A NULL or empty text has no
    tokens. Special tokens that a text spells out are ordinary text. Repeated rows are
    encoded each; an empty table gives an empty result.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, tokens in _encoded(batches, ranks_file):
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(tokens, pa.list_(pa.int32()))],
                names=["doc_id", "tokens"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, tokens array<int>")


def encoding_digests(documents: DataFrame, ranks_file: bytes) -> DataFrame:
    """Per document, the number of tokens and digests of the tokens and the bytes they spell.

    Tokens are digested as little-endian unsigned 32-bit integers. The bytes are decoded
    from the tokens. NULL, empty and repeated texts are treated as in encode_documents.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks_file)
        for piece, tokens in _encoded(batches, ranks_file):
            numbers = [np.asarray(t).astype("<u4").tobytes() for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array([len(t) for t in tokens], pa.int64()),
                    pa.array([hashlib.sha256(n).hexdigest() for n in numbers]),
                    pa.array([hashlib.sha256(vocabulary.decode(t)).hexdigest() for t in tokens]),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
