"""Benchmark search: edited copies among many items, short items, and growth with items."""

from __future__ import annotations

import random
import time

import pyarrow as pa

from shopmart.llm import decontaminate
from shopmart.llm.text import Words

# All words and items are made up.
PARTS = ("ka", "lo", "mi", "ru", "te", "so", "ban", "dli", "fer", "gus")
WORDS = [a + b + c for a in PARTS for b in PARTS for c in PARTS]


def _items(draw, count):
    weights = [1 / (k + 1) for k in range(len(WORDS))]  # few words are very common
    return [" ".join(draw.choices(WORDS, weights, k=draw.randint(25, 60))) for _ in range(count)]


def test_copies_with_a_changed_word_in_seven_are_found(spark):
    draw = random.Random(6)
    items = _items(draw, 3000)
    rows, planted = [], {}
    for number in range(0, 3000, 50):
        words = items[number].split()
        for k in range(draw.randint(0, 6), len(words), 7):
            words[k] = "changed"
        rows.append((number, " ".join(_items(draw, 1) + words + _items(draw, 1))))
        planted[number] = number
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(documents, benchmark).collect()}
    assert set(planted.items()) <= found


def test_short_items_are_found_as_whole_lines(spark):
    texts = ["the answer is blue whale", "Quiz:\n Blue  WHALE!\nnext", "yes", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(
        [("a", "blue whale"), ("b", "Yes."), ("c", ""), ("d", None)], "item_id string, text string"
    )
    found = decontaminate.find_items(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.passage) for r in found} == {(1, "a", "Blue  WHALE!"), (2, "b", "yes")}
    kept = decontaminate.drop_contaminated(documents, benchmark)
    assert {r.doc_id for r in kept.collect()} == {0, 3, 4}


def test_time_grows_more_slowly_than_the_number_of_items():
    draw = random.Random(7)
    texts = Words(pa.array(_items(draw, 1000)))
    took = []
    for count in (500, 8000):
        items = decontaminate._items(list(range(count)), pa.array(_items(draw, count)))
        start = time.process_time()
        decontaminate._align(texts, items)
        took.append(time.process_time() - start)
    assert took[1] < 12 * took[0], took  # sixteen times as many items
