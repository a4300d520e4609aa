"""Corpus operators on small rows made up here, against brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from shopmart.llm import (
    bpe,
    decontaminate,
    language_id,
    license_scan,
    line_dedup,
    ngram_join,
    quality_rules,
    suffix_dedup,
)

#: Columns whose names the operators use inside themselves.
SCHEMA = "doc_id long, text string, lang string, source string, row string, set int, kept int"


def _documents(spark, rows):
    """Rows of (doc_id, text, lang, source) with further columns that clash by name."""
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)


def _prose(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdeiorstu", k=pick.randint(2, 8))) for _ in range(words)]


ODD = [
    (None, None, None, None),
    (None, "a text without a number", "en", "s1"),
    (1, "", "en", "s1"),
    (1, None, "en", "s2"),
    (2, " \n\t\n ", "fr", None),
    (3, "ÀÉ 漢字 🎉 <|endoftext|> 'll 12345 aaaaaaaa", None, "s3"),
    (3, "ÀÉ 漢字 🎉 <|endoftext|> 'll 12345 aaaaaaaa", None, "s3"),
]


def test_every_operator_takes_odd_rows_and_empty_tables(spark):
    vocabulary, ranks = bpe.read_vocabulary(), quality_rules.read_ranks()
    items = spark.createDataFrame([(1, "one two three four"), (2, None)], "item_id long, text string")
    operators = {
        "quality": lambda d: quality_rules.measure(d, ranks),
        "lines": line_dedup.remove_boilerplate,
        "near": ngram_join.near_duplicates,
        "tokens": lambda d: bpe.encode_documents(d, vocabulary),
        "licences": lambda d: license_scan.summarise(license_scan.scan(d)),
        "languages": lambda d: language_id.predict(d, language_id.train(d, F.lit(True))),
        "repeats": suffix_dedup.remove_repeats,
    }
    for rows in (ODD, []):
        documents = _documents(spark, rows)
        for name, operator in operators.items():
            assert operator(documents).count() == len(rows), name
        assert decontaminate.find_items(documents, items).count() == 0
        assert decontaminate.drop_contaminated(documents, items).count() == len(rows)
        assert quality_rules.keep_fitting(documents, ranks).columns == documents.columns


def test_tokens_equal_those_of_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = [r[1] or "" for r in ODD] + [" ".join(_prose(k, 300)) for k in range(5)]
    encoder = bpe.PairEncoder(bpe.read_vocabulary())
    for text, tokens in zip(texts, encoder.encode(texts)):
        assert tokens.tolist() == library.encode(text, add_special_tokens=False).ids
        assert encoder.decode(tokens).decode() == text


def test_repeats_are_removed_byte_for_byte(spark):
    shared = " ".join(_prose(1, 30))
    runs = "a" * 130
    texts = [
        (k, f"{' '.join(_prose(k + 50, 20))} {shared[k : 90 + k]} é{runs[: 40 + 10 * k]} z{k}", None, None)
        for k in range(8)
    ]
    texts += [(8, texts[2][1], None, None), (9, shared[:49], None, None)]
    first: dict[bytes, int] = {}
    for number, text, *_ in texts:
        data = text.encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], number)
    got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(_documents(spark, texts)).collect()}
    for number, text, *_ in texts:
        data = text.encode()
        gone = {
            k + j for k in range(len(data) - 49) if first[data[k : k + 50]] < number for j in range(50)
        }
        assert got[number] == bytes(b for k, b in enumerate(data) if k not in gone)


def test_near_duplicates_have_their_class_and_links(spark):
    base = _prose(3, 200)
    edited = [[*base[:k], "changed", *base[k + 1 :]] for k in (20, 90, 160)]
    half = [*base[:100], *_prose(4, 100)]
    texts = [base, *edited, edited[0], half, _prose(5, 40), ["two", "words"], ["two", "words"]]
    rows = [(k, " ".join(t), None, None) for k, t in enumerate(texts)]
    sets = [{tuple(t[k : k + 5]) for k in range(max(1, len(t) - 4))} for t in texts]
    links = [
        sum(len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j != k)
        for k, a in enumerate(sets)
    ]
    got = ngram_join.near_duplicates(_documents(spark, rows)).orderBy("doc_id").collect()
    assert [r.n_links for r in got] == links
    assert [r.class_id for r in got] == [0, 0, 0, 0, 0, 5, 6, 7, 7]
    kept = ngram_join.keep_first_of_each_class(_documents(spark, rows + rows))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 5, 6, 7]


def test_bands_reach_the_recall():
    bands, rows = ngram_join.bands_for(0.8, 0.9999, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.9999


def test_benchmark_copies_are_found_when_words_change(spark):
    item = _prose(6, 40)
    edited = [w if k % 9 else "other" for k, w in enumerate(item)]
    longer = item[:15] + ["put", "in"] + item[15:]
    around = _prose(7, 60)
    texts = [around + t + around for t in (item, edited, longer, item[:8], [])]
    rows = [(k, " ".join(t), None, None) for k, t in enumerate(texts)]
    items = spark.createDataFrame([(70, " ".join(item)), (71, "no seed")], "item_id long, text string")
    got = decontaminate.find_items(_documents(spark, rows), items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(0, 70), (1, 70), (2, 70)]
    assert got[0].score == 1.0 and got[0].passage == " ".join(item)
    kept = decontaminate.drop_contaminated(_documents(spark, rows), items)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4]


def test_an_edited_benchmark_copy_is_found_without_a_verbatim_one(spark):
    item = _prose(16, 60)
    around = _prose(17, 60)
    for every in (5, 8, 10):
        edited = [w if k % every else "other" for k, w in enumerate(item)]
        rows = [(1, " ".join(around + edited + around), None, None)]
        items = spark.createDataFrame([(70, " ".join(item))], "item_id long, text string")
        (found,) = decontaminate.find_items(_documents(spark, rows), items).collect()
        assert found.passage == " ".join(edited)
        assert decontaminate.drop_contaminated(_documents(spark, rows), items).count() == 0


def test_boilerplate_goes_but_copied_documents_stay(spark):
    def rows():
        copied = "\n".join(" ".join(_prose(k, 8)) for k in range(100, 106))
        for k in range(12):
            own = [" ".join(_prose(10 * k + j, 8)) for j in range(3)]
            yield k, "\n".join([own[0], "Read our terms ", own[1], "", own[2]]), None, f"site{k}"
            yield 100 + k, copied, None, f"site{k}"
            yield 200 + k, f"{own[2]}\nOnly on nine\n{own[0]} end", None, f"site{k % 9}"

    given = list(rows())
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(_documents(spark, given)).collect()}
    for number, text, *_ in given:
        expected = text if not 0 < number < 100 else text.replace("Read our terms \n", "")
        assert got[number] == expected


def test_every_line_of_a_notice_goes_however_often_a_document_with_it_is_copied(spark):
    notice = ["Read our terms", "They apply to all", "Last changed in May"]
    texts = ["\n".join([" ".join(_prose(300 + k, 8)), *notice, f"end {k}"]) for k in range(12)]
    rows = [(k, text, None, f"site{k}") for k, text in enumerate(texts)]
    rows += [(100 + k, texts[5], None, f"site{k % 12}") for k in range(40)]
    got = line_dedup.remove_boilerplate(_documents(spark, rows), removed_column="gone").collect()
    for row in got:
        assert row.gone == (3 if row.doc_id else 0)
        assert (notice[1] in row.text) == (row.doc_id == 0)


def test_licence_phrases_and_detections(spark):
    texts = [
        "Released under the MIT License. MIT-license, permit license",
        "Apache  LICENSE, Version 2.0; GNU General Public License v3",
        "cc by-nc 4.0 and nothing else",
    ]
    rows = [(k, t, None, None) for k, t in enumerate(texts)]
    got = license_scan.summarise(license_scan.scan(_documents(spark, rows))).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [
            k
            for k in range(len(words))
            for phrase in license_scan.PHRASES
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
    assert [r.labels for r in got] == ["mit", "apache,apache-2.0,gpl,gpl-3.0", "cc-by-nc-4.0"]


def test_languages_of_held_out_and_mixed_texts(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    training = F.col("doc_id") % 4 != 0
    predicted = language_id.predict(documents, language_id.train(documents, training))
    right = documents.where(~training).join(predicted, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    )
    assert right.first()[0] > 0.95


def test_quality_counts(spark):
    text = "one two three\none two three\n# one two three\n" + " ".join(_prose(9, 60))
    row = quality_rules.measure(_documents(spark, [(1, text, "en", None)]), quality_rules.read_ranks()).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines) == (70, 1, 1)
    assert row.n_repeat_words == 9 and not row.base_failed
    assert row.word_chars == sum(map(len, text.split()))


def test_short_ordinary_writing_is_kept_and_short_repetition_is_not(spark):
    letter = (
        "We packed your order this morning and handed it to the carrier before noon. It should"
        " reach you within three working days. If anything is missing or broken, please write to"
        " us and keep the box, because the carrier may want to see it. You can return what you do"
        " not like for a month."
    )
    pick = random.Random(4)
    noise = " ".join(pick.choices("red green blue black white grey pink brown".split(), k=60))
    rows = [(1, letter, "en", None), (2, noise, "en", None)]
    short, repeated = (
        quality_rules.measure(_documents(spark, rows), quality_rules.read_ranks())
        .orderBy("doc_id")
        .collect()
    )
    assert short.token_entropy < quality_rules.BANDS["en"].min_entropy and short.kept
    assert not repeated.base_failed and not repeated.kept


def test_digest_of_tokens(spark):
    (row,) = bpe.encoding_digests(_documents(spark, [(1, None, None, None)]), bpe.read_vocabulary()).collect()
    assert (row.n_tokens, row.ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
