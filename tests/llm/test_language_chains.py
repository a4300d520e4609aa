"""Labels of words in a chain: against all paths, in long texts and where languages switch."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa

from shopmart.llm import language_id
from shopmart.llm.text import Words

# Syllables of two made-up languages; some belong to both.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "te"], "bb": ["sch", "ung", "mi", "ert", "te"]}


def _text(draw, language, words):
    return " ".join(
        "".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 3))) for _ in range(words)
    )


def _labeller(draw):
    labels = ["aa", "bb"] * 60
    return language_id.fit([_text(draw, x, 60) for x in labels], labels)


def test_probabilities_equal_those_of_all_paths():
    random_numbers = np.random.default_rng(5)
    scores, moves = random_numbers.normal(size=(6, 3)), random_numbers.normal(size=(3, 3))
    expected = np.zeros((6, 3))
    for path in product(range(3), repeat=6):
        weight = sum(scores[t, k] for t, k in enumerate(path))
        weight += sum(moves[a, b] for a, b in zip(path, path[1:]))
        expected[range(6), path] += np.exp(weight)
    expected /= expected.sum(axis=1, keepdims=True)
    found = language_id._chains(scores, moves, np.array([0]), np.array([6]))[0]
    assert np.allclose(found, expected)


def test_long_texts_are_labelled_as_one_chain():
    draw = random.Random(8)
    labeller = _labeller(draw)
    long = " ".join(_text(draw, draw.choice(["aa", "bb"]), draw.randint(1, 90)) for _ in range(90))
    words = Words(pa.array([_text(draw, "aa", 5), long, None, "", long[:9000]]))
    whole = labeller.probabilities(words, chain_words=1 << 40)
    for chain_words in (100, language_id.CHAIN_WORDS):
        found = labeller.probabilities(words, chain_words)
        assert found.shape == whole.shape and np.abs(found - whole).max() < 1e-4


def test_words_take_the_language_around_them_when_it_switches():
    draw = random.Random(9)
    labeller = _labeller(draw)
    words = Words(pa.array([f"{_text(draw, 'aa', 40)} {_text(draw, 'bb', 40)}"]))
    labels = labeller.probabilities(words).argmax(axis=1)
    assert (labels[:37] == 0).all() and (labels[43:] == 1).all()
