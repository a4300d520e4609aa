"""Quality rules from how well a public vocabulary fits a text.

A vocabulary learned from ordinary writing spends few tokens on ordinary writing. Text
it fits badly (symbol noise, shouting, garbled encodings) needs more tokens for the same
characters; text that repeats itself uses few different tokens. Three measures capture
this: characters per token, the share of tokens that are mere pieces of a character, and
the entropy of the tokens. Each language, or else each script, has its band of accepted
values.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopmart.llm.text import gather, mix, pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A short text cannot reach the entropy of a long one: n tokens have log2(n) bits at most.
#: This share of that is enough; ordinary writing of 50 to 100 words has more.
MIN_EVENNESS = 0.78

#: How the vocabulary's authors split text before merging bytes.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Band:
    """Accepted values; a text outside any of them is rejected.

    min_entropy holds for texts long enough to reach it, see MIN_EVENNESS.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


#: Bands by language code, and by script for languages without one. The scripts' names
#: are those of SCRIPTS. Ordinary writing lies well inside.
BANDS = {
    "en": Band(2.15, 8.0, 0.10, 5.5),
    "de": Band(2.15, 8.0, 0.10, 5.5),
    "fr": Band(2.0, 8.0, 0.10, 5.5),
    "es": Band(2.0, 8.0, 0.10, 5.5),
    "latin": Band(1.8, 8.0, 0.20, 5.3),
    "greek": Band(0.8, 8.0, 0.70, 4.5),
    "cyrillic": Band(1.0, 8.0, 0.50, 5.0),
    "semitic": Band(0.8, 8.0, 0.70, 4.5),
    "indic": Band(0.4, 8.0, 0.95, 4.0),
    "east_asian": Band(0.4, 8.0, 0.95, 4.0),
    "other": Band(0.3, 12.0, 1.0, 4.0),
}

#: First code points of ranges, and the script of the letters from there on.
SCRIPTS = (
    (0x0041, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "other"),
    (0x0590, "semitic"),
    (0x0900, "indic"),
    (0x0E80, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x2E80, "east_asian"),
    (0xD800, "other"),
    (0x20000, "east_asian"),
    (0x323B0, "other"),
)
_SCRIPT_STARTS = np.array([first for first, _ in SCRIPTS])

MEASURES = pa.schema(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("band", pa.string()),
        ("n_tokens", pa.int64()),
        ("chars_per_token", pa.float64()),
        ("fallback_share", pa.float64()),
        ("token_entropy", pa.float64()),
    ]
)
MEASURES_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, band string, n_tokens long, "
    "chars_per_token double, fallback_share double, token_entropy double"
)

_encoders: dict[str, object] = {}


def _encoder(ranks_file: bytes):
    """The tokenizer of a rank file's contents, built once per worker process."""
    key = f"{len(ranks_file)}:{hash(ranks_file)}"
    if key not in _encoders:
        import tiktoken

        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in ranks_file.splitlines() if line)
        }
        encoding = tiktoken.Encoding(
            "vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        partial = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            try:
                token.decode("utf-8")
            except UnicodeDecodeError:
                partial[rank] = True
        _encoders[key] = encoding, partial
    return _encoders[key]


def _repeated_words(ids: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, how many words lie in a three-word window found twice or more in it."""
    windows = np.flatnonzero(text[:-2] == text[2:]) if len(ids) > 2 else np.zeros(0, np.int64)
    key = text[windows].astype(np.uint64)
    for k in range(3):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + ids[windows + k].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    same = ordered[1:] == ordered[:-1]
    twice = np.zeros(len(key), bool)
    twice[1:] |= same
    twice[:-1] |= same
    hits = windows[order[twice]]
    covered = np.zeros(len(ids), bool)
    for k in range(3):
        covered[hits + k] = True
    return np.bincount(text[covered], minlength=n_texts)


def _repeated_lines(text: str) -> int:
    seen: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if line in seen:
            repeats += 1
        elif line.strip(SPACES):
            seen.add(line)
    return repeats


def _script(text: str) -> str:
    """The script of most letters."""
    letters = "".join(filter(str.isalpha, text))
    if not letters:
        return "other"
    points = np.frombuffer(letters.encode("utf-32-le"), np.uint32)
    place = np.searchsorted(_SCRIPT_STARTS, points, "right") - 1
    totals: dict[str, int] = defaultdict(int)
    for k, n in enumerate(np.bincount(place[place >= 0], minlength=len(SCRIPTS))):
        totals[SCRIPTS[k][1]] += int(n)
    return max(sorted(totals), key=totals.__getitem__)


def _measure(
    texts: list[str], languages: list[str | None], ranks_file: bytes, bands: dict[str, Band]
) -> pa.RecordBatch:
    encoding, partial = _encoder(ranks_file)
    index: defaultdict[str, int] = defaultdict(count().__next__)
    ids_of = [np.array([index[w] for w in WORD.findall(t)], np.int64) for t in texts]
    n_words = np.array([len(x) for x in ids_of], np.int64)
    ids = np.concatenate([*ids_of, np.zeros(0, np.int64)])
    text = np.repeat(np.arange(len(texts)), n_words)
    repeated = _repeated_words(ids, text, len(texts))

    # Each different word is encoded once, with the space before it.
    tokens_of = [encoding.encode_ordinary(" " + w) for w in index]
    sizes = np.array([len(x) for x in tokens_of], np.int64)
    flat = np.fromiter((t for x in tokens_of for t in x), np.int64, int(sizes.sum()))
    first = np.cumsum(sizes) - sizes

    word_chars = [len(t) - sum(map(t.count, SPACES)) for t in texts]
    ends = np.cumsum(n_words)
    rows = []
    for k, t in enumerate(texts):
        mine = ids[ends[k] - n_words[k] : ends[k]]
        tokens = flat[gather(first[mine], sizes[mine])]
        n = len(tokens)
        share = np.unique(tokens, return_counts=True)[1] / max(n, 1)
        fertility = (word_chars[k] + len(mine)) / n if n else 0.0
        fallback = float(partial[tokens].mean()) if n else 0.0
        entropy = float(-(share * np.log2(share)).sum()) if n else 0.0
        failed = len(mine) < MIN_WORDS or 100 * repeated[k] > MAX_REPEATED_PERCENT * len(mine)
        name = languages[k] if languages[k] in bands else _script(t)
        band = bands.get(name, bands["other"])
        fits = (
            band.min_chars_per_token <= fertility <= band.max_chars_per_token
            and fallback <= band.max_fallback_share
            and entropy >= min(band.min_entropy, MIN_EVENNESS * np.log2(max(n, 1)))
        )
        rows.append(
            (
                len(mine),
                word_chars[k],
                sum(map(t.count, SYMBOLS)),
                _repeated_lines(t),
                int(repeated[k]),
                bool(failed),
                bool(fits and not failed),
                name,
                n,
                fertility,
                fallback,
                entropy,
            )
        )
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), MEASURES)],
        schema=MEASURES,
    )


def _measured(
    batches: Iterable[pa.RecordBatch], ranks_file: bytes, bands: dict[str, Band]
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Pieces of the input, each with its measures."""
    for piece in pieces(batches):
        texts = [t or "" for t in piece.column("text").to_pylist()]
        if "lang" in piece.schema.names:
            languages = piece.column("lang").to_pylist()
        else:
            languages = [None] * len(texts)
        yield piece, _measure(texts, languages, ranks_file, bands)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file of a byte-level vocabulary, by default the one for many languages."""
    if path is None:
        path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def measure(
    documents: DataFrame, ranks_file: bytes, bands: dict[str, Band] = BANDS
) -> DataFrame:
    """One row per document: doc_id, its counts and token measures, and the verdict.

    documents needs doc_id and text; lang is used where present, to choose the band.
    Other columns are ignored, whatever their names. A NULL or empty text has no words
    and fails. base_failed: under 50 words, or most words lie in repeated three-word
    windows. kept: neither that nor outside the band of the language or script. Repeated
    rows are judged one by one; an empty table gives an empty result.
    """
    columns = ["doc_id", "text", *(["lang"] if "lang" in documents.columns else [])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, measures in _measured(batches, ranks_file, bands):
            ids = piece.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, *measures.columns], names=["doc_id", *measures.schema.names]
            )

    return documents.select(*columns).mapInArrow(run, f"doc_id long, {MEASURES_DDL}")


def keep_fitting(
    documents: DataFrame, ranks_file: bytes, bands: dict[str, Band] = BANDS
) -> DataFrame:
    """The documents that pass the quality rules, with all their columns unchanged."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, measures in _measured(batches, ranks_file, bands):
            yield piece.filter(measures.column("kept"))

    return documents.mapInArrow(run, documents.schema)
