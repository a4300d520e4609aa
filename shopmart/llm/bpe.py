"""Byte-pair encoding of whole documents by an index of where each pair occurs.

Encoding a text word by word repeats the search for the next merge in every word. Here
all different words of a piece of the table are laid out side by side as one array of
tokens. An index maps each mergeable pair to all its places; the ranks that occur are
taken in ascending order, each is applied at all its places at once, and only the places
beside a merge enter the lists of other pairs. A merge can only make pairs of a higher
rank, because a vocabulary learns a token before it uses it, so one pass is exact.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shopmart.llm.text import gather, pieces

#: The split before merging, as byte-level vocabularies of this kind define it.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: A larger piece shares each merge among more words, but its words and pairs take many times
#: its size in memory.
PIECE_BYTES = 4 << 20


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves; the others follow from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PairEncoder:
    """A byte-level vocabulary with its merges, ready to encode and decode."""

    def __init__(self, definition: bytes):
        content = json.loads(definition)
        model = content["model"]
        letters = _byte_letters()
        size = 1 + max(
            [*model["vocab"].values(), *(t["id"] for t in content["added_tokens"])]
        )
        self.token_bytes = [b""] * size
        for token, number in model["vocab"].items():
            self.token_bytes[number] = bytes(letters[c] for c in token)
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        for token, number in self.added.items():
            self.token_bytes[number] = token.encode()
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile("|".join(map(regex.escape, longest_first)))
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = model["vocab"][letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        vocab = model["vocab"]
        self.size = size
        pairs = np.array([vocab[a] * size + vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.twins = np.array([a == b for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        lengths = np.array([len(t) for t in self.token_bytes], np.int64)
        self.flat_bytes = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        self.byte_sizes, self.byte_starts = lengths, np.cumsum(lengths) - lengths

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, -1 where they never merge."""
        pair = left.astype(np.int64) * self.size + right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.ranks[place], -1)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words end to end, and how many each word has."""
        sizes = np.array([len(w) for w in words], np.int64)
        tokens = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)].astype(np.int32)
        total = len(tokens)
        if not total:
            return tokens, sizes
        # A token that merges into its left neighbour leaves the chain. -1: word's edge.
        after = np.arange(1, total + 1, dtype=np.int32)
        before = np.arange(-1, total - 1, dtype=np.int32)
        ends = np.cumsum(sizes[sizes > 0])
        after[ends - 1] = -1
        before[np.concatenate([[0], ends[:-1]])] = -1
        alive = np.ones(total, bool)

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Enter the pairs that start at these places."""
            at = at[after[at] >= 0]
            if not len(at):
                return
            rank = self._rank(tokens[at], tokens[after[at]])
            found = rank >= 0
            at, rank = at[found], rank[found]
            if not len(at):
                return
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            edges = [0, *cuts.tolist(), len(at)]
            for start, stop, r in zip(edges, edges[1:], rank[edges[:-1]].tolist()):
                if r in places:
                    places[r].append(at[start:stop])
                else:
                    places[r] = [at[start:stop]]
                    heapq.heappush(active, r)

        index(np.arange(total, dtype=np.int32))
        pair_of = np.zeros(len(self.ranks), np.int64)
        pair_of[self.ranks] = self.pairs
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right = divmod(int(pair_of[rank]), self.size)
            at = at[alive[at] & (tokens[at] == left) & (after[at] >= 0)]
            at = at[tokens[after[at]] == right]
            if self.twins[rank] and len(at) > 1:
                at = self._leftmost(at, after)
            if not len(at):
                continue
            gone = after[at]
            tokens[at] = self.merged[rank]
            alive[gone] = False
            beyond = after[gone]
            after[at] = beyond
            inner = beyond >= 0
            before[beyond[inner]] = at[inner]
            earlier = before[at]
            earlier = earlier[earlier >= 0]
            index(np.unique(np.concatenate([earlier, at])))
        kept = np.concatenate([[0], np.cumsum(alive)])
        starts = np.cumsum(sizes) - sizes
        return tokens[alive], kept[starts + sizes] - kept[starts]

    @staticmethod
    def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of places in runs of one token, every other one from each run's start."""
        at = np.sort(at)
        follows = np.zeros(len(at), bool)
        follows[1:] = after[at[:-1]] == at[1:]
        number = np.arange(len(at))
        start = np.maximum.accumulate(np.where(follows, 0, number))
        return at[(number - start) % 2 == 0]

    def _split(self, text: str) -> list[str | int]:
        """Words to encode, and the numbers of added tokens that the text spells out."""
        if not any(token in text for token in self.added):
            return SPLIT.findall(text)
        found: list[str | int] = []
        start = 0
        for match in self.added_pattern.finditer(text):
            found += SPLIT.findall(text[start : match.start()])
            found.append(self.added[match[0]])
            start = match.end()
        return found + SPLIT.findall(text[start:])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token numbers of each text."""
        index: defaultdict[str | int, int] = defaultdict(count().__next__)
        number = index.__getitem__
        words_of = [np.array(list(map(number, self._split(t))), np.int32) for t in texts]
        words = [b"" if isinstance(w, int) else w.encode() for w in index]
        tokens, sizes = self.encode_words(words)
        added = {k: w for k, w in enumerate(index) if isinstance(w, int)}
        if added:
            starts = np.cumsum(sizes) - sizes
            where = np.array(list(added))
            tokens = np.insert(tokens, starts[where], list(added.values()))
            sizes[where] = 1
        starts = np.cumsum(sizes) - sizes
        return [tokens[gather(starts[w], sizes[w])] for w in words_of]

    def decode(self, tokens: np.ndarray) -> bytes:
        """The text of some tokens as UTF-8; bytes that form no character are replaced."""
        data = self.flat_bytes[
            gather(self.byte_starts[tokens], self.byte_sizes[tokens])
        ].tobytes()
        try:
            data.decode("utf-8")
            return data
        except UnicodeDecodeError:
            return data.decode("utf-8", "replace").encode()


_encoders: dict[int, PairEncoder] = {}


def _encoder(definition: bytes) -> PairEncoder:
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = PairEncoder(definition)
    return _encoders[key]


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file of a byte-level encoding, by default the one for English."""
    if path is None:
        path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        return file.read()


def _encoded(
    batches: Iterable[pa.RecordBatch], definition: bytes
) -> Iterator[tuple[pa.RecordBatch, PairEncoder, list[np.ndarray]]]:
    encoder = _encoder(definition)
    for piece in pieces(batches, max_bytes=PIECE_BYTES):
        texts = [t or "" for t in piece.column("text").to_pylist()]
        yield piece, encoder, encoder.encode(texts)


def encode_documents(documents: DataFrame, definition: bytes) -> DataFrame:
    """One row per document: doc_id, its tokens and their number.

    documents needs doc_id and text; other columns are ignored. A NULL or empty text has
    no tokens. Repeated rows are encoded each; an empty table gives an empty result.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, tokens in _encoded(batches, definition):
            sizes = np.array([len(t) for t in tokens], np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            flat = np.concatenate([*tokens, np.zeros(0, np.int32)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id").cast(pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                    pa.array(sizes),
                ],
                names=["doc_id", "tokens", "n_tokens"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, tokens array<int>, n_tokens long"
    )


def encoding_digests(documents: DataFrame, definition: bytes) -> DataFrame:
    """Per document, the number of tokens and digests of the tokens and the text they spell.

    The digests let a corpus be checked against another encoder without storing the
    tokens. NULL, empty and repeated texts are treated as in encode_documents.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, encoder, tokens in _encoded(batches, definition):
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id").cast(pa.int64()),
                    pa.array([len(t) for t in tokens], pa.int64()),
                    pa.array(
                        [hashlib.sha256(t.astype("<u4").tobytes()).hexdigest() for t in tokens]
                    ),
                    pa.array([hashlib.sha256(encoder.decode(t)).hexdigest() for t in tokens]),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
