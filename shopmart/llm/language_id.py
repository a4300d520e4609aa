"""Language identification word by word, for text that switches languages.

A linear-chain conditional random field labels every word with a language. A word's own
score comes from its affixes, its letter n-grams and the word itself (a learned lexicon);
learned transitions between neighbouring words keep a label until there is reason to
switch. The forward-backward algorithm gives each word's probability of each language,
and a text gets the language that holds most of its letters.

Training texts carry one language each, so switches are made for training: stretches of
texts in different languages are laid end to end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm.text import Words, gather, pieces

#: The classifier is fitted on at most this many texts per language, and on one stretch
#: of at most so many words from each. Which texts: those with the smallest hash of
#: doc_id; which stretch: by the same hash.
TEXTS_PER_LANGUAGE = 600
WORDS_PER_TEXT = 120

BUCKETS = 1 << 17
GRAM_SIZES = (2, 3, 4)
#: Words labelled as one chain. Longer texts are labelled stretch by stretch, each read
#: together with so many words on either side that its own labels are those of the whole.
CHAIN_WORDS = 512
CONTEXT_WORDS = 64
UNKNOWN = "und"


@dataclass
class Features:
    """Feature numbers of some different words, and where each word's begin."""

    numbers: np.ndarray
    starts: np.ndarray


def _features(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Features:
    """Letter n-grams of UTF-8 bytes; those that touch a word's edge are its affixes."""
    padded = sizes + 2
    first = np.cumsum(padded) - padded
    letters = np.full(int(padded.sum()) + max(GRAM_SIZES), 10, np.uint64)
    letters[gather(first + 1, sizes)] = data[gather(starts, sizes)]
    found, owners = [], []
    whole = np.zeros(len(sizes), np.uint64)
    rolling = letters * np.uint64(0x9E3779B97F4A7C15)
    for n in GRAM_SIZES:
        counts = np.maximum(padded - n + 1, 0)
        at = gather(first, counts)
        gram = np.full(len(at), n, np.uint64)
        for k in range(n):
            gram = (gram ^ letters[at + k]) * np.uint64(0x100000001B3)
        found.append(gram)
        owners.append(np.repeat(np.arange(len(sizes)), counts))
    if len(sizes):
        place = np.arange(int(padded.sum()), dtype=np.uint64) - np.repeat(first, padded).astype(
            np.uint64
        )
        weighted = rolling[: len(place)] * (place * np.uint64(2) + np.uint64(1))
        whole = np.add.reduceat(weighted ^ (weighted >> np.uint64(29)), first)
    found.append(whole)
    owners.append(np.arange(len(sizes)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    gram = np.concatenate(found)[order]
    gram ^= gram >> np.uint64(31)
    gram *= np.uint64(0xBF58476D1CE4E5B9)
    numbers = (gram >> np.uint64(47)).astype(np.int64) % BUCKETS
    counts = np.bincount(owner, minlength=len(sizes))
    return Features(numbers, np.cumsum(counts) - counts)


def _chains(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The forward-backward algorithm over chains of words given by their starts.

    Returns each word's probability of each label, and the two factors whose product with
    a move's weight is proportional to the probability of that move: one of the word it
    leaves, one of the word it enters.
    """
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(transitions)
    forward = np.empty_like(emit)
    backward = np.empty_like(emit)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(1, longest + 1), "right")
    state = None
    for t in range(longest):
        at = starts[: active[t]] + t
        state = emit[at] if state is None else (state[: active[t]] @ moves) * emit[at]
        state = state / state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.zeros((0, emit.shape[1]), emit.dtype)
    for t in range(longest - 1, -1, -1):
        at = starts[: active[t]] + t
        if len(state):
            state = (state * emit[at[: len(state)] + 1]) @ moves.T
            state = state / state.sum(axis=1, keepdims=True)
        ending = np.ones((active[t] - len(state), emit.shape[1]), emit.dtype)
        state = np.concatenate([state, ending])
        backward[at] = state
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), forward, emit * backward


@dataclass
class Labeller:
    """Learned weights: per feature and language, and per pair of neighbouring languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def probabilities(self, words: Words, chain_words: int = CHAIN_WORDS) -> np.ndarray:
        """Each word's probability of each language."""
        count = len(words.hashes)
        if not count:
            return np.zeros((0, len(self.languages)), np.float32)
        _, sample, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        features = _features(
            words.data, words.starts[sample], words.ends[sample] - words.starts[sample]
        )
        scores = np.add.reduceat(self.weights[features.numbers], features.starts)[which]
        per_text = np.bincount(words.text, minlength=words.n_texts)
        first = np.cumsum(per_text) - per_text
        chains = -(-per_text // chain_words)
        within = np.arange(int(chains.sum())) - np.repeat(np.cumsum(chains) - chains, chains)
        starts = np.repeat(first, chains) + within * chain_words
        text_ends = np.repeat(first + per_text, chains)
        ends = np.minimum(starts + chain_words, text_ends)
        before = np.minimum(CONTEXT_WORDS, starts - np.repeat(first, chains))
        sizes = np.minimum(ends + CONTEXT_WORDS, text_ends) - starts + before
        read = gather(starts - before, sizes)
        begins = np.cumsum(sizes) - sizes
        found = _chains(scores[read], self.transitions, begins, sizes)[0]
        return found[gather(begins + before, ends - starts)]


def fit(texts: list[str], labels: list[str], seed: int = 7, rounds: int = 6) -> Labeller:
    """Learn from texts in one language each, laid end to end in random order.

    Stochastic gradient steps on the chain's likelihood, with a step size per weight that
    shrinks as the weight is updated.
    """
    languages = sorted(set(labels))
    size = len(languages)
    random = np.random.default_rng(seed)
    weights = np.zeros((BUCKETS, size), np.float32)
    transitions = np.zeros((size, size), np.float32)
    seen, seen_moves = np.full_like(weights, 1e-4), np.full_like(transitions, 1e-4)
    words = Words(pa.array(texts, pa.string()))
    features = _features(words.data, words.starts, words.ends - words.starts)
    counts = np.diff(np.append(features.starts, len(features.numbers)))
    gold_of_text = np.array([languages.index(x) for x in labels], np.int64)
    per_text = np.bincount(words.text, minlength=len(texts))
    first = np.cumsum(per_text) - per_text
    for _ in range(rounds):
        order = random.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 48)):
            # Cut each text at a random place, so that languages meet mid-stretch too.
            cut = (per_text[batch] * random.random(len(batch))).astype(np.int64)
            runs = np.concatenate([first[batch], first[batch] + cut])
            lengths = np.concatenate([cut, per_text[batch] - cut])
            mixed = random.permutation(len(runs))
            runs, lengths = runs[mixed], lengths[mixed]
            at = gather(runs, lengths)
            if not len(at):
                continue
            gold = np.repeat(np.concatenate([gold_of_text[batch]] * 2)[mixed], lengths)
            chosen = gather(features.starts[at], counts[at])
            numbers = features.numbers[chosen]
            begins = np.cumsum(counts[at]) - counts[at]
            scores = np.add.reduceat(weights[numbers], begins)
            starts = np.arange(0, len(at), 64)
            ends = np.minimum(starts + 64, len(at))
            marginals, leaving, entering = _chains(scores, transitions, starts, ends - starts)
            slope = marginals.copy()
            slope[np.arange(len(at)), gold] -= 1
            per_feature = np.zeros_like(weights)
            np.add.at(per_feature, numbers, np.repeat(slope, counts[at], axis=0))
            per_feature /= len(at)
            seen += per_feature**2
            weights -= 0.3 * per_feature / np.sqrt(seen)
            # Expected against observed moves.
            inner = np.setdiff1d(np.arange(len(at) - 1), ends - 1)
            pair = leaving[inner][:, :, None] * np.exp(transitions) * entering[inner + 1][:, None]
            moves = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            np.add.at(moves, (gold[inner], gold[inner + 1]), -1)
            moves /= len(at)
            seen_moves += moves**2
            transitions -= 0.1 * moves / np.sqrt(seen_moves)
    return Labeller(languages, weights, transitions)


def training_texts(
    documents: DataFrame, training: Column, per_language: int, words: int
) -> DataFrame:
    """A bounded sample: (lang, stretch of text), the same for the same rows."""
    order = F.xxhash64("doc_id")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "doc_id"))
    labelled = documents.where(
        training & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
    ).select("doc_id", "lang", order.alias("order"))
    # Hashes are spread evenly, so this part of them holds enough rows of each language,
    # and hardly more than that are ranked however large the table is.
    share = F.least(F.lit(1.0), F.lit(4.0 * per_language) / F.col("texts"))
    texts = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    chosen = (
        labelled.join(F.broadcast(texts), "lang")
        .where(F.col("order") / 2.0**64 + 0.5 <= share)
        .withColumn("rank", rank)
        .where(F.col("rank") <= per_language)
        .select("doc_id", "lang")
        .distinct()
    )
    tokens = F.split("text", r"\s+")
    start = F.greatest(
        F.lit(1), F.pmod(order, F.greatest(F.size(tokens) - words, F.lit(1))) + 1
    ).cast("int")
    return (
        documents.where(F.col("text").isNotNull())
        .select("doc_id", "lang", "text")
        .join(F.broadcast(chosen), ["doc_id", "lang"])
        .select("lang", F.array_join(F.slice(tokens, start, words), " ").alias("text"))
    )


def train(
    documents: DataFrame,
    training: Column,
    per_language: int = TEXTS_PER_LANGUAGE,
    words: int = WORDS_PER_TEXT,
) -> Labeller | None:
    """A labeller learned from the rows that the condition selects; None without any.

    At most per_language texts of each language, and words words of each, reach the
    driver.
    """
    rows = training_texts(documents, training, per_language, words).toArrow()
    rows = sorted(zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()))
    if not rows:
        return None
    return fit([text for _, text in rows], [lang for lang, _ in rows])


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def predict(documents: DataFrame, labeller: Labeller | None) -> DataFrame:
    """One row per document: doc_id, lang_pred and score.

    Reads text alone. score is the share of letters labelled with the predicted language.
    A text without any letter, a NULL one, or any text without a labeller is `und` with
    score 0. Ties go to the first language by name. Repeated rows are labelled each; an
    empty table gives an empty result. Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            column = piece.column("text")
            names = np.full(piece.num_rows, UNKNOWN, object)
            score = np.zeros(piece.num_rows)
            if labeller is not None:
                words = Words(column)
                chance = labeller.probabilities(words)
                letters = (words.data >= 97).astype(np.int64)
                sums = np.concatenate([[0], np.cumsum(letters)])
                weight = (sums[words.ends] - sums[words.starts]).astype(float)
                share = np.stack(
                    [
                        np.bincount(words.text, chance[:, k] * weight, piece.num_rows)
                        for k in range(len(labeller.languages))
                    ],
                    axis=1,
                )
                total = share.sum(axis=1)
                known = (total > 0) & np.array([_has_letter(t) for t in column.to_pylist()])
                best = share.argmax(axis=1)
                names[known] = np.array(labeller.languages, object)[best[known]]
                score[known] = np.minimum(share.max(axis=1)[known] / total[known], 1)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id").cast(pa.int64()),
                    pa.array(names, pa.string()),
                    pa.array(score),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
