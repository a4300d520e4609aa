"""Scan of whole texts for licences and notices, in Spark expressions alone.

Every signature is a regular expression with a keyword and a priority. A text is split
into words once; only texts that contain some keyword of a notice are examined, and each
signature only where its own keyword occurs. Where detections overlap, one that lies
inside another gives way to it. Of those that overlap in part the one of highest priority
stays, then each that overlaps none kept so far.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.license_rules import SIGNATURES

#: Phrases counted word by word, and the label each gives.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: The label of rules that match the mention of a licence without knowing it.
ANY_LICENCE = "licence-reference"

#: What stands between words: all ASCII except digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: str
    pattern: str


def read_signatures(lines: str) -> list[Signature]:
    """Signatures from lines of `label | keyword | pattern`, highest priority first."""
    found = []
    for line in filter(None, map(str.strip, lines.splitlines())):
        label, keyword, pattern = line.split(" | ", 2)
        found.append(Signature(label, keyword, pattern))
    return found


def _whole_words(pattern: str) -> str:
    return f"(?<![^ ])(?:{pattern})(?![^ ])"


def _literal(signatures: list[Signature]) -> Column:
    """The signatures as one constant array."""
    return F.array(
        *(
            F.struct(
                F.lit(k).alias("priority"),
                F.lit(s.label).alias("label"),
                F.lit(s.keyword).alias("keyword"),
                F.lit(_whole_words(s.pattern)).alias("pattern"),
            )
            for k, s in enumerate(signatures)
        )
    )


def _places(text: Column, pattern: Column) -> Column:
    """Start and end, in characters, of each match: from the lengths between and of them."""
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        return F.struct(
            end.alias("at"),
            F.concat(
                state["found"], F.array(F.struct(begin.alias("start"), end.alias("end")))
            ).alias("found"),
        )

    pairs = F.zip_with(
        F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit"))
    )
    return F.aggregate(pairs, start, step, lambda state: state["found"])


_DETECTIONS = "array<struct<start:int,reach:int,priority:int,end:int,label:string>>"


def _best(group: Column) -> Column:
    """Of detections that overlap one another, those that stand, in text order.

    The one of highest priority stays, and then each that overlaps none already kept.
    """
    by_priority = F.array_sort(
        F.transform(group, lambda d: F.struct(d["priority"].alias("priority"), d.alias("found")))
    )

    def step(kept: Column, new: Column) -> Column:
        found = new["found"]
        met = F.exists(kept, lambda k: (k["start"] < found["end"]) & (found["start"] < k["end"]))
        return F.when(met, kept).otherwise(F.concat(kept, F.array(found)))

    kept = F.aggregate(by_priority, F.array().cast(_DETECTIONS), step)
    return F.when(F.size(group) < 2, group).otherwise(F.array_sort(kept))


def _resolved(detections: Column) -> Column:
    """Detections in text order, without those that lose to one they overlap.

    The text is gone through once. A detection inside an earlier one is dropped; those that
    overlap in part are gathered until the next one lies clear of them all.
    """
    none = F.array().cast(_DETECTIONS)
    start = F.struct(none.alias("kept"), none.alias("open"), F.lit(0).alias("end"))

    def step(state: Column, new: Column) -> Column:
        clear = new["start"] >= state["end"]
        return F.when(new["end"] <= state["end"], state).otherwise(
            F.struct(
                F.when(clear, F.concat(state["kept"], _best(state["open"])))
                .otherwise(state["kept"]).alias("kept"),
                F.when(clear, F.array(new))
                .otherwise(F.concat(state["open"], F.array(new))).alias("open"),
                new["end"].alias("end"),
            )
        )

    return F.aggregate(
        F.array_sort(detections), start, step,
        lambda state: F.concat(state["kept"], _best(state["open"])),
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _named_first(detections: Column) -> Column:
    """Resolved detections; mentions of some licence stand only where no known one is named."""

    def among(named: Column, others: Column) -> Column:
        def alone(d: Column) -> Column:
            return ~F.exists(named, lambda k: (k["start"] < d["end"]) & (d["start"] < k["end"]))

        return F.array_sort(F.concat(named, F.filter(others, alone)))

    def resolve(found: Column) -> Column:
        named = _resolved(F.filter(found, lambda d: d["label"] != ANY_LICENCE))
        others = _resolved(F.filter(found, lambda d: d["label"] == ANY_LICENCE))
        return _let(named, lambda n: _let(others, lambda o: among(n, o)))

    return _let(detections, resolve)


def scan(documents: DataFrame, signatures: list[Signature] | None = None) -> DataFrame:
    """One row per document with all licences and notices found in its whole text.

    Returns doc_id, words (the text as lower-case words with one space between), n_words,
    phrases (start and end of each of PHRASES in words) and detections (start, end, label
    and priority of each signature that stands, in text order). A NULL text is empty and
    has no words and no detections; so has an empty one. Repeated rows are scanned each.
    Other columns are ignored, whatever their names.
    """
    rules = read_signatures(SIGNATURES) if signatures is None else signatures
    text = F.coalesce("text", F.lit(""))
    keywords = sorted({rule.keyword for rule in rules} | set(PHRASES))
    # A keyword that starts with another one needs no test of its own.
    stems = [k for k in keywords if not any(k != o and k.startswith(o) for o in keywords)]
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.trim(F.regexp_replace(lowered, GAP, " "))
    base = documents.select("doc_id", words.alias("words"))
    padded = F.concat(F.lit(" "), F.col("words"), F.lit(" "))
    suspect = reduce(
        Column.__or__, (F.contains(padded, F.lit(f" {stem}")) for stem in stems), F.lit(False)
    )
    tried = F.filter(_literal(rules), lambda r: F.contains(F.col("words"), r["keyword"]))
    found = F.flatten(
        F.transform(
            tried,
            lambda r: F.transform(
                _places(F.col("words"), r["pattern"]),
                lambda p: F.struct(
                    p["start"].alias("start"),
                    (-p["end"]).alias("reach"),
                    r["priority"].alias("priority"),
                    p["end"].alias("end"),
                    r["label"].alias("label"),
                ),
            ),
        )
    )
    none = F.array().cast(_DETECTIONS)
    phrase = F.lit(_whole_words("|".join(PHRASES)))
    any_phrase = reduce(Column.__or__, (F.contains(F.col("words"), F.lit(p)) for p in PHRASES))
    no_phrase = F.array().cast("array<struct<start:int,end:int>>")
    return base.select(
        "doc_id",
        "words",
        F.when(F.col("words") == "", 0)
        .otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
        .cast("long")
        .alias("n_words"),
        F.when(any_phrase, _places(F.col("words"), phrase)).otherwise(no_phrase).alias("phrases"),
        F.when(suspect, _named_first(found)).otherwise(none).alias("detections"),
    )


def summarise(scanned: DataFrame) -> DataFrame:
    """One row per scanned document: phrase counts and places, labels, and a score.

    first_word and last_word count words from 0 and are NULL without a phrase. labels
    holds those of phrases and detections, sorted. score is the share of a notice's usual
    twelve words that the detections cover, at most 1.
    """
    words = F.col("words")

    def word_number(place: Column) -> Column:
        before = F.substring(words, F.lit(1), place)
        return (F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))).cast("long")

    def word_count(place: Column) -> Column:
        return word_number(place["end"]) - word_number(place["start"]) + 1

    phrases = F.col("phrases")
    first = F.try_element_at(phrases, F.lit(1))["start"]
    last = F.try_element_at(phrases, F.lit(-1))["start"]
    named = F.transform(
        phrases, lambda p: F.substring(words, p["start"] + 1, p["end"] - p["start"])
    )
    label_of = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    base = F.array_distinct(F.transform(named, lambda n: label_of[n]))
    labels = F.array_union(base, F.transform("detections", lambda d: d["label"]))
    covered = F.aggregate(
        "detections", F.lit(0).cast("long"), lambda total, d: total + word_count(d)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        word_number(first).alias("first_word"),
        word_number(last).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.least(F.lit(1.0), covered / 12).alias("score"),
    )
