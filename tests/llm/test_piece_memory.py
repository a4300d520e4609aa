"""What operators take for a batch of texts follows the size of a piece, not of the batch."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pytest

from shopmart.llm import bpe, ngram_join
from shopmart.llm.text import pieces

MB = 1 << 20


def _batch() -> pa.RecordBatch:
    """Sixteen MB in texts of 64 KB."""
    random = np.random.default_rng(3)
    words = np.array([f"{n:x}" * 12 for n in range(4096, 6144)])
    texts = [" ".join(random.choice(words, 1337)) for _ in range(256)]
    return pa.RecordBatch.from_pydict({"doc_id": list(range(256)), "text": texts})


def _signatures(batch: pa.RecordBatch) -> Iterator[object]:
    for piece in pieces([batch]):
        yield ngram_join.Sets(piece.column("text"), 5).bands(4, 8).shape


def _tokens(batch: pa.RecordBatch) -> Iterator[object]:
    for piece, _, tokens in bpe._encoded([batch], bpe.read_vocabulary()):
        yield piece.num_rows, sum(map(len, tokens))


@pytest.mark.parametrize("operator", [_signatures, _tokens])
def test_memory_of_a_large_batch(operator: Callable):
    batch = _batch()
    assert batch.nbytes > 15 * MB
    bpe._encoder(bpe.read_vocabulary())
    tracemalloc.start()
    try:
        found = list(operator(batch))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found
    assert peak < 64 * MB, f"{peak / MB:.0f} MB"
