"""Word-wise encoding against the tiktoken library, and the round trip."""

from __future__ import annotations

import hashlib
import random

import tiktoken

from shopmart.llm import word_merges


def _library(vocabulary):
    return tiktoken.Encoding(
        "test", pat_str=word_merges.SPLIT.pattern, mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_random_texts_are_encoded_as_the_library_does():
    vocabulary = word_merges.WordMerges(word_merges.read_ranks(), remembered=500)
    library = _library(vocabulary)
    draw = random.Random(11)
    alphabets = ["abcdefghij etnrs'", "the and ing ", "éèü中文字 ", "aA= \n\t-19", "😀  \x85\xa0x1"]
    for _ in range(3000):
        letters = draw.choice(alphabets)
        text = "".join(draw.choice(letters) for _ in range(draw.choice([1, 4, 12, 80])))
        tokens = vocabulary.encode(text)
        assert tokens.tolist() == library.encode_ordinary(text), text
        assert vocabulary.decode(tokens) == text.encode()


def test_a_text_of_one_giant_word():
    vocabulary = word_merges.WordMerges(word_merges.read_ranks())
    draw = random.Random(12)
    for text in ("=" * 200_000, "".join(draw.choice("abcdefghijklmnop") for _ in range(200_000))):
        assert vocabulary.decode(vocabulary.encode(text)) == text.encode()


def test_documents_with_odd_rows(spark):
    texts = ["two words", None, "", "two words", "<|endoftext|> \x00 ß", "word " * 50_000]
    rows = [(f"d{k}", text, 1, 2) for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id string, text string, tokens int, n_tokens int")
    ranks = word_merges.read_ranks()
    library = _library(word_merges.WordMerges(ranks))
    tokens = {r.doc_id: r.tokens for r in word_merges.encode_documents(documents, ranks).collect()}
    digests = {r.doc_id: r for r in word_merges.encoding_digests(documents, ranks).collect()}
    for key, text, *_ in rows:
        expected = library.encode_ordinary(text or "")
        assert tokens[key] == expected
        written = b"".join(t.to_bytes(4, "little") for t in expected)
        assert tuple(digests[key])[1:] == (
            len(expected), hashlib.sha256(written).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
    assert word_merges.encode_documents(documents.limit(0), ranks).count() == 0
