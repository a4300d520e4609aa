"""Search for benchmark items in training texts, also where words were changed.

Runs of three words of an item serve as seeds, less the commonest ones: a run that many
items share says little about any of them. At least half of an item's runs stay, so a copy
in which most runs are unbroken always has a seed. Where a text has a seed and the passage
around it has enough of the item's words to reach the score at all, passage and item are
aligned word by word, and the alignment's score tells a copy, edited or not, from a chance
meeting. Items too short for a seed are found where they fill a whole line.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.text import Words, gather, pieces

SEED_WORDS = 3
#: A run of words in more places of the benchmark than this is common.
COMMON_RUN = 8
#: Score of an alignment over that of the unchanged item.
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Items searched at once. More are searched block after block, so that what is sent to
#: each task stays bounded.
ITEMS_PER_BLOCK = 20_000
#: Seeds met in texts, and words of passages, that are looked at in one go.
SEEDS_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 1 << 22

_FILTER_BITS = 22


@dataclass
class Items:
    """Benchmark items as word hashes, and all their runs of words, sorted by hash."""

    ids: list
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    runs: np.ndarray
    run_item: np.ndarray
    run_offset: np.ndarray
    #: Items of fewer words than a seed, by their words.
    short: dict[tuple[str, ...], list[int]] = field(default_factory=dict)

    def short_lines(self, texts: Iterable[str | None]) -> list[tuple[int, int, str]]:
        """(text, item, line) of each short item that is a whole line of a text."""
        if not self.short:
            return []
        found = {}
        for number, text in enumerate(texts):
            for line in (text or "").split("\n"):
                for item in self.short.get(_line_words(line), ()):
                    found.setdefault((number, item), line.strip())
        return [(*key, line) for key, line in found.items()]

    def __post_init__(self) -> None:
        self.possible = np.zeros(1 << _FILTER_BITS, bool)
        self.possible[self.runs >> np.uint64(64 - _FILTER_BITS)] = True
        self.vocabulary, self.word_ids = np.unique(self.words, return_inverse=True)

    def find(self, runs: np.ndarray) -> np.ndarray:
        """Which of the given hashes occur among the items' runs."""
        near = np.flatnonzero(self.possible[runs >> np.uint64(64 - _FILTER_BITS)])
        if not len(near) or not len(self.runs):
            return near[:0]
        at = np.minimum(np.searchsorted(self.runs, runs[near]), len(self.runs) - 1)
        return near[self.runs[at] == runs[near]]


def _line_words(line: str) -> tuple[str, ...]:
    """The words of a line, if it has fewer than a seed."""
    words = []
    for match in re.finditer(r"[0-9a-z\x80-\U0010ffff]+", line.lower()):
        words.append(match[0])
        if len(words) == SEED_WORDS:
            return ()
    return tuple(words)


def _telling(runs: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Which runs serve as seeds: all but the common ones, and at least half of each item's."""
    _, place, times = np.unique(runs, return_inverse=True, return_counts=True)
    times = times[place]
    order = np.lexsort((times, item))
    sizes = np.bincount(item)
    starts = np.cumsum(sizes) - sizes
    rank = np.empty(len(runs), np.int64)
    rank[order] = np.arange(len(runs)) - starts[item[order]]
    return (times <= COMMON_RUN) | (2 * rank <= sizes[item])


def _items(ids: list, texts: pa.Array) -> Items:
    words = Words(texts)
    runs, first = words.ngrams(SEED_WORDS)
    sizes = np.bincount(words.text, minlength=len(ids))
    starts = np.cumsum(sizes) - sizes
    telling = _telling(runs, words.text[first])
    runs, first = runs[telling], first[telling]
    order = np.argsort(runs, kind="stable")
    item = words.text[first]
    short: dict[tuple[str, ...], list[int]] = {}
    for number in np.flatnonzero((sizes > 0) & (sizes < SEED_WORDS)).tolist():
        line = " ".join((texts[number].as_py() or "").split())
        short.setdefault(_line_words(line), []).append(number)
    return Items(
        ids, words.hashes, starts, sizes, runs[order], item[order], (first - starts[item])[order],
        short,
    )


def _alignment_scores(
    texts: np.ndarray, items: np.ndarray, text_sizes: np.ndarray, item_sizes: np.ndarray
) -> np.ndarray:
    """Best local alignment of each row of words with its item (Smith-Waterman).

    Both matrices hold word hashes, padded to one width.
    """
    step = -GAP * np.arange(texts.shape[1] + 1, dtype=np.int32)
    inside = np.arange(texts.shape[1]) < text_sizes[:, None]
    above = np.zeros((len(texts), texts.shape[1] + 1), np.int32)
    best = np.zeros(len(texts), np.int32)
    for k in range(items.shape[1]):
        same = (texts == items[:, k, None]) & inside & (k < item_sizes)[:, None]
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(same, MATCH, MISMATCH), above[:, 1:] + GAP)
        np.maximum(row, 0, out=row)
        row = np.maximum.accumulate(row + step, axis=1) - step
        np.maximum(best, row.max(axis=1), out=best)
        above = row
    return best


def _cases(words: Words, items: Items) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, item, likely first word and number of seeds of each passage that has a seed.

    Seeds that agree on the passage's place to within a quarter of the item are one case,
    placed where most of them put it. All cases of a text come together.
    """
    runs, first = words.ngrams(SEED_WORDS)
    hits = items.find(runs)
    if not len(hits):
        return
    low = np.searchsorted(items.runs, runs[hits], "left")
    count = np.searchsorted(items.runs, runs[hits], "right") - low
    text_of_hit = words.text[first[hits]]
    part = np.cumsum(count) // SEEDS_AT_ONCE
    part = part[np.searchsorted(text_of_hit, text_of_hit)]
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(hits)]
    for start, stop in zip(cuts, cuts[1:]):
        seed = gather(low[start:stop], count[start:stop])
        word = np.repeat(first[hits[start:stop]], count[start:stop])
        item, text = items.run_item[seed], words.text[word]
        begin = word - items.run_offset[seed]
        order = np.lexsort((begin, item, text))
        text, item, begin = text[order], item[order], begin[order]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(begin) != 0)
        at = np.flatnonzero(new)
        seeds = np.diff([*at, len(order)])
        text, item, begin = text[at], item[at], begin[at]
        place = begin // _slack(items.sizes[item])
        order = np.lexsort((begin, -seeds, place, item, text))
        text, item, place = text[order], item[order], place[order]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(place) != 0)
        yield text[new], item[new], begin[order][new], seeds[order][new]


def _slack(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(sizes // 4, 4)


def _can_reach_score(
    words: Words, items: Items, item: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Whether each passage has so many of its item's words that MIN_SCORE is possible.

    Only matching words add to a score, so a passage with fewer cannot reach it.
    """
    at = np.minimum(np.searchsorted(items.vocabulary, words.hashes), len(items.vocabulary) - 1)
    known = np.flatnonzero(items.vocabulary[at] == words.hashes)
    width = len(words.hashes) + 1
    places = np.sort(at[known] * width + known)
    enough = np.zeros(len(item), bool)
    part = np.cumsum(items.sizes[item]) // WORDS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(item)]
    for start, stop in zip(cuts, cuts[1:]):
        sizes = items.sizes[item[start:stop]]
        wanted = items.word_ids[gather(items.starts[item[start:stop]], sizes)] * width
        case = np.repeat(np.arange(stop - start), sizes)
        next_place = np.searchsorted(places, wanted + low[start:stop][case])
        present = next_place < len(places)
        present[present] = (
            places[next_place[present]] < (wanted + high[start:stop][case])[present]
        )
        shared = np.bincount(case[present], minlength=stop - start)
        enough[start:stop] = shared >= MIN_SCORE * sizes
    return enough


def _align(words: Words, items: Items) -> list[tuple[int, int, float, int, int]]:
    """(text, item, score, first word, end) of each item found in each text."""
    found = []
    for cases in _cases(words, items):
        found += _align_cases(words, items, *cases)
    return found


def _align_cases(
    words: Words,
    items: Items,
    text: np.ndarray,
    item: np.ndarray,
    begin: np.ndarray,
    seeds: np.ndarray,
) -> list[tuple[int, int, float, int, int]]:
    slack = _slack(items.sizes[item])
    per_text = np.bincount(words.text, minlength=words.n_texts)
    text_start = np.cumsum(per_text) - per_text
    low = np.maximum(begin - 2 * slack, text_start[text])
    high = np.minimum(begin + items.sizes[item] + 2 * slack, (text_start + per_text)[text])
    likely = _can_reach_score(words, items, item, low, high)
    text, item, begin, seeds = text[likely], item[likely], begin[likely], seeds[likely]
    low, high = low[likely], high[likely]
    order = np.argsort(items.sizes[item], kind="stable")
    found: dict[tuple[int, int], tuple[float, int, int, int]] = {}
    start = 0
    while start < len(order):
        longest = int(items.sizes[item[order[start : start + 1024]]].max())
        batch = order[start : start + max(1, min(1024, (1 << 20) // longest))]
        start += len(batch)
        text_sizes, item_sizes = (high - low)[batch], items.sizes[item[batch]]
        rows = np.zeros((len(batch), int(text_sizes.max())), np.uint64)
        columns = np.zeros((len(batch), int(item_sizes.max())), np.uint64)
        for into, source, begins, sizes in (
            (rows, words.hashes, low[batch], text_sizes),
            (columns, items.words, items.starts[item[batch]], item_sizes),
        ):
            mask = np.arange(into.shape[1]) < sizes[:, None]
            into[mask] = source[gather(begins, sizes)]
        scores = _alignment_scores(rows, columns, text_sizes, item_sizes)
        for k, score in zip(batch, scores / (MATCH * item_sizes)):
            key = int(text[k]), int(item[k])
            # Of equal scores, the place that most seeds agree on is the copy's.
            rank = float(score), int(seeds[k])
            if score >= MIN_SCORE and rank > found.get(key, (0.0, 0))[:2]:
                end = min(int(begin[k] + items.sizes[item[k]]), int(high[k]))
                found[key] = *rank, max(int(begin[k]), int(low[k])), end
    return [(*key, score, a, b) for key, (score, _, a, b) in sorted(found.items())]


def _blocks(benchmark: DataFrame, per_block: int) -> Iterator[Items]:
    """The benchmark's items, at most about per_block at a time."""
    blocks = -(-benchmark.count() // per_block)
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("text"), F.lit(blocks)) == block
        rows = benchmark.where(mine).select("item_id", "text").orderBy("item_id", "text").toArrow()
        items = _items(rows.column("item_id").to_pylist(), rows.column("text"))
        if len(items.runs) or items.short:
            yield items


def find_items(
    documents: DataFrame, benchmark: DataFrame, per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """One row per text and benchmark item found in it: doc_id, item_id, score, passage.

    documents needs doc_id and text, benchmark item_id and text; other columns are
    ignored. score runs from MIN_SCORE to 1 (word for word). A copy is found where most
    runs of three words are unchanged, and mostly with fewer; items of one or two words where
    they are a whole line. NULL and empty texts contain nothing; repeated rows are searched
    each; an empty table on either side gives an empty result.
    """
    found = None
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, score double, passage string"
    for items in _blocks(benchmark, per_block):

        def run(batches: Iterable[pa.RecordBatch], items: Items = items) -> Iterator:
            for piece in pieces(batches):
                words = Words(piece.column("text"))
                hits = _align(words, items)
                ids = piece.column("doc_id")
                passages = [
                    words.data[words.starts[a] : words.ends[b - 1]].tobytes().decode()
                    for *_, a, b in hits
                ]
                for text, item, line in items.short_lines(piece.column("text").to_pylist()):
                    hits.append((text, item, 1.0, 0, 0))
                    passages.append(line)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array([h[0] for h in hits], pa.int64())),
                        pa.array([items.ids[h[1]] for h in hits]).cast(
                            pa.array(items.ids).type
                        ),
                        pa.array([h[2] for h in hits], pa.float64()),
                        pa.array(passages, pa.string()),
                    ],
                    names=["doc_id", "item_id", "score", "passage"],
                )

        part = documents.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return documents.sparkSession.createDataFrame([], schema) if found is None else found


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns unchanged.

    Items are found as by find_items. Documents with a NULL or empty text stay; repeated rows
    are judged each; an empty benchmark leaves all documents.
    """
    kept = documents
    for items in _blocks(benchmark, per_block):

        def run(batches: Iterable[pa.RecordBatch], items: Items = items) -> Iterator:
            for piece in pieces(batches):
                clean = np.ones(piece.num_rows, bool)
                clean[[hit[0] for hit in _align(Words(piece.column("text")), items)]] = False
                lines = items.short_lines(piece.column("text").to_pylist())
                clean[[hit[0] for hit in lines]] = False
                yield piece.filter(pa.array(clean))

        kept = kept.mapInArrow(run, documents.schema)
    return kept
