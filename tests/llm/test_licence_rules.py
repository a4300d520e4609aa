"""Every licence rule on texts made from its own pattern, and overlapping detections."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, find, settings
from hypothesis import strategies as st
from hypothesis.errors import NoSuchExample

from shopmart.llm import license_scan
from shopmart.llm.license_rules import SIGNATURES

QUIET = settings(max_examples=25, deadline=None, database=None, derandomize=True,
                 suppress_health_check=list(HealthCheck))


def _matches(pattern: str) -> set[str]:
    """Some texts that a pattern matches: the shortest, and the shortest with each word."""
    plain = st.from_regex(re.compile(pattern.replace("[^ ]", "[a-z]"), re.ASCII), fullmatch=True)
    found = {find(plain, lambda text: True, settings=QUIET)}
    for spelling in ("licence", "unauthorised", "released"):
        if spelling[:6] in pattern:
            try:
                found.add(find(plain, lambda text: spelling in text, settings=QUIET))
            except NoSuchExample:
                continue
    return found


def test_every_rule_can_fire(spark):
    rules = license_scan.read_signatures(SIGNATURES)
    texts = [(rule, text) for rule in rules for text in _matches(rule.pattern)]
    for rule, text in texts:
        assert rule.keyword in text, (rule, text)
    table = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.detections for r in license_scan.scan(table).collect()}
    for k, (rule, text) in enumerate(texts):
        assert found[k], (rule, text)


def test_overlaps_in_a_chain(spark):
    rules = [
        license_scan.Signature(label, "w", pattern)
        for label, pattern in (
            ("top", "w3 w4 w5"), ("left", "w1 w2 w3"), ("right", "w5 w6"), ("last", "w6 w7"),
            ("inside", "w4"),
        )
    ]
    rows = [(1, "w1 w2 w3 w4 w5 w6 w7"), (2, "w5 w6 w7 w1 w2 w3"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: [d.label for d in r.detections] for r in license_scan.scan(table, rules).collect()}
    assert got == {1: ["top", "last"], 2: ["right", "left"], 3: []}
