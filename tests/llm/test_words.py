"""Hashes of words in Arrow text columns."""

import tracemalloc

import numpy as np
import pyarrow as pa

from bourse.llm.words import SPACED_WORDS, word_hashes


def test_equal_words_have_equal_hashes_anywhere_in_a_long_text():
    chunk, = word_hashes(pa.array(["one two " * 50_000]), SPACED_WORDS)
    assert len(chunk.hashes) == 100_000 and len(np.unique(chunk.hashes)) == 2
    assert len(np.unique(chunk.hashes[::2])) == 1


def test_long_texts_leave_no_large_tables_behind():
    texts = pa.array(["word " * 2_000_000])
    tracemalloc.start()
    for _ in word_hashes(texts, SPACED_WORDS):
        pass
    del _
    left, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert left < 4 << 20
