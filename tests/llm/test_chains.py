"""Near duplicates in groups too large for one task: chains, and clusters of edited copies."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopmart.llm import ngram_join


def _word(number: int) -> str:
    return f"w{number}"  # made-up words


def _links(texts: list[list[str]]) -> list[int]:
    """How many other texts each is similar to, by comparing all."""
    sets = [{tuple(t[k : k + 5]) for k in range(max(1, len(t) - 4))} for t in texts]
    return [
        sum(len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j != k)
        for k, a in enumerate(sets)
    ]


def _frame(spark, texts):
    return spark.createDataFrame(
        [(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string"
    )


def _chain(length: int) -> list[list[str]]:
    """Texts that each share enough with the next one, and with no other."""
    return [[_word(j) for j in range(8 * k, 8 * k + 100)] for k in range(length)]


def test_links_are_the_same_whatever_fits_a_task(spark):
    draw = random.Random(3)
    base = [_word(draw.randrange(10**6)) for _ in range(150)]
    copies = []
    for _ in range(40):
        copy = list(base)
        for at in draw.sample(range(150), draw.randint(0, 4)):
            copy[at] = "changed"
        copies.append(copy)
    texts = _chain(30) + copies + copies[:3]
    expected = _links(texts)
    for block in (1 << 20, 1000):
        found = ngram_join.near_duplicates(_frame(spark, texts), block_ngrams=block)
        rows = found.orderBy("doc_id").collect()
        assert [r.n_links for r in rows] == expected, block
        assert {r.class_id for r in rows[:30]} == {0}


def test_work_on_a_chain_grows_with_its_length(spark):
    bands, rows = ngram_join.bands_for(0.8, 0.9999, 128)
    met = []
    for length in (40, 160):
        documents = _frame(spark, _chain(length))
        classes = ngram_join.distinct_sets(
            ngram_join.signatures(documents, 5, bands, rows)
        ).checkpoint()
        rooms = ngram_join.rooms(ngram_join.groups(classes), bands, block_ngrams=2000)
        sizes = rooms.groupBy("room").count()
        met.append(sizes.agg(F.sum(F.col("count") * F.col("count"))).first()[0])
    assert met[1] < 5 * met[0]
