"""Purchase sequences against a search through all sequences, on rows made up here."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product

from shopmart.operators.sequences import purchase_sequences

SCHEMA = "customer_id long, category string, order_date date"


def _follows(purchases, sequence) -> bool:
    done = dt.date.min
    for wanted in sequence:
        later = [day for category, day in purchases if category == wanted and day > done]
        if not later:
            return False
        done = min(later)
    return True


def test_sequences_equal_a_search_through_all(spark):
    draw = random.Random(4)
    rows = [
        (customer, draw.choice(["Toys", "toys", "Été"]), dt.date(2024, 1, draw.randint(1, 9)))
        for customer in range(20)
        for _ in range(draw.randint(1, 7))
    ]
    rows += rows[:10] + [(99, None, dt.date(2024, 1, 1)), (98, "Toys", None), (None, "Toys", rows[0][2])]
    bought: dict[int, list] = {}
    for customer, category, day in rows:
        if None not in (customer, category, day):
            bought.setdefault(customer, []).append((category, day))
    expected = {}
    for length in range(2, 7):
        for sequence in product(["Toys", "toys", "Été"], repeat=length):
            count = sum(_follows(p, sequence) for p in bought.values())
            if count * 100 >= 25 * len(bought):
                expected[sequence] = count
    got = purchase_sequences(spark.createDataFrame(rows, SCHEMA), min_percent=25).collect()
    assert len(got) == len(expected) > 3
    assert {tuple(r.sequence): r.n_customers for r in got} == expected


def test_purchases_of_one_day_have_no_order(spark):
    day = dt.date(2024, 5, 1)
    rows = [(1, "A", day), (1, "B", day), (2, "A", day), (2, "B", day)]
    assert purchase_sequences(spark.createDataFrame(rows, SCHEMA)).isEmpty()
    assert purchase_sequences(spark.createDataFrame([], SCHEMA)).isEmpty()
