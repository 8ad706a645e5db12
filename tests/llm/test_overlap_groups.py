"""Groups of overlapping documents against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from bourse.llm import set_links
from bourse.llm.jaccard_join import jaccard_groups
from bourse.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id bigint, text string, component_id string"


def shingles(text, size):
    words = (text or "").lower().split()
    size = max(1, min(size, len(words)))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


def groups_by_hand(texts, size, percent):
    sets, roots = [shingles(text, size) for text in texts], list(range(len(texts)))

    def root(k):
        while roots[k] != k:
            k = roots[k]
        return k

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])):
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((root(a), root(b)))
                    roots[high] = low
    return [(len(own), root(k)) for k, own in enumerate(sets)]


def edited(words, share):
    """The words with a made-up one in place of some."""
    return [f"new{random.random()}" if random.random() < share else word for word in words]


def families(copies, second, share):
    """Texts copied with edits, copies of copies, and others that have most of a passage in common."""
    random.seed(3)
    source = [f"w{k}" for k in range(150)]
    first = [edited(source, share * random.random()) for _ in range(copies)]
    rows = [*first, *[edited(random.choice(first), share) for _ in range(second)], source]
    rows += [[f"w{k}" for k in range(200, 280)] + [f"own{n}x{k}" for k in range(30)] for n in range(60)]
    rows += [[f"a{k}" for k in range(n)] for n in range(1, 60)]
    random.shuffle(rows)
    return [None, "", "\n", "One", "one", "ONE two", *[" ".join(row) for row in rows]]


@pytest.mark.parametrize(("search", "size", "percent", "share", "copies"), [
    (jaccard_groups, 3, 90, 0.03, 300), (near_duplicate_groups, 4, 80, 0.05, 1000)])
def test_groups_equal_comparison_of_all_pairs(spark, search, size, percent, share, copies):
    texts = families(copies, 3 * copies // 10, share)
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], SCHEMA)
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in search(docs, size, percent).collect()}
    assert [found[k] for k in range(len(texts))] == groups_by_hand(texts, size, percent)


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "b b b", ""), (1, "a c d", ""), (2, "a c d", ""), (None, "a c d", "")], SCHEMA)
    found = sorted(tuple(row) for row in jaccard_groups(docs).collect())
    assert found == [(1, 1, 1), (2, 1, 1)]
    assert jaccard_groups(docs.limit(0)).count() == 0


def test_sketches_tell_large_sets_apart():
    hashes = np.random.default_rng(5).integers(1, 1 << 63, 20_000, dtype=np.uint64)
    sets = {"source": hashes[:9000], "copy": hashes[400:9100], "short copy": hashes[:8150], "other": hashes[10_000:19_000]}
    sketches = {name: set_links._wide_sketch(own).view(np.int64).tolist() for name, own in sets.items()}
    pairs = pa.RecordBatch.from_pylist([
        {"a": 0, "b": k, "size_a": 9000, "size_b": len(own), "of_a": sketches["source"], "of_b": sketches[name]}
        for k, (name, own) in enumerate(sets.items())])
    assert [row["b"] for found in set_links._alike(90)(iter([pairs])) for row in found.to_pylist()] == [0, 1, 2]


def test_long_texts_with_few_edits_are_linked(spark):
    random.seed(4)
    source = [f"w{k}" for k in range(9000)]
    texts = [source, edited(source, 0.01), source[:8150], edited(source, 0.2), [f"v{k}" for k in range(9000)]]
    docs = spark.createDataFrame([(k, " ".join(words), "x") for k, words in enumerate(texts)], SCHEMA)
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in jaccard_groups(docs, 3, 90).collect()}
    assert [found[k] for k in range(len(texts))] == groups_by_hand([" ".join(words) for words in texts], 3, 90)
