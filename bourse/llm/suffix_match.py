"""Find verbatim passages of test items in training documents with suffix arrays.

Every task turns its documents into shards of word hashes and sorts each shard's suffixes into a suffix array. All
test suffixes are then binary-searched in it, which gives the range of places where each of them occurs, and the
matches are extended word by word to their full length. A document is one row, so no result needs a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from bourse.llm.tables import kept, read_table
from bourse.llm.words import PLAIN_WORDS, ngram_hashes, ragged_ranges, word_hashes

#: Test text held in memory at a time; more test items are matched in further passes.
ITEM_BLOCK_BYTES = 4 << 20
#: A suffix enters the array only if this many of its first words start some test suffix too.
PREFIX_WORDS = 4
SHARD_BYTES = 4 << 20

FOUND_SCHEMA = ("n_words bigint, hits array<bigint>, items array<string>, longest_match bigint")


class TestSuffixes(NamedTuple):
    """Distinct windows at which test suffixes start, and the items that hold each of them."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    prefixes: np.ndarray
    prefix_words: int
    owners: np.ndarray
    owner_bounds: np.ndarray
    names: np.ndarray


def test_suffixes(names: list[str], texts: pa.Array, window: int) -> TestSuffixes | None:
    """Index the items' windows; None if no item has a word."""
    words, starts, lengths, owners = [], [], [], []
    at = 0
    for chunk in word_hashes(texts, PLAIN_WORDS):
        for k in range(len(chunk.bounds) - 1):
            own = chunk.hashes[chunk.bounds[k]:chunk.bounds[k + 1]]
            if len(own):
                length = min(window, len(own))
                count = len(own) - length + 1
                starts.append(at + np.arange(count))
                lengths.append(np.full(count, length))
                owners.append(np.full(count, chunk.first + k))
                words += [own, np.zeros(window, np.uint64)]
                at += len(own) + window
    if not words:
        return None
    words, starts, lengths, owners = (np.concatenate(x) for x in (words, starts, lengths, owners))
    sizes = np.unique(lengths)
    keys = np.zeros(len(starts), np.uint64)
    for size in sizes:
        of = lengths == size
        keys[of] = ngram_hashes(words, int(size))[starts[of]] + np.uint64(size)
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    order = np.argsort(which, kind="stable")
    prefix_words = int(min(PREFIX_WORDS, sizes[0]))
    return TestSuffixes(words, starts[first], lengths[first],
                        np.unique(ngram_hashes(words, prefix_words)[starts[first]]), prefix_words,
                        owners[order], np.searchsorted(which[order], np.arange(len(first) + 1)), np.array(names))


def suffix_array(words: np.ndarray, tests: TestSuffixes, window: int) -> np.ndarray:
    """Places in the shard in the order of the ``window`` words that follow, where a test suffix may start."""
    prefixes = ngram_hashes(words[:len(words) - window + tests.prefix_words], tests.prefix_words)
    near = np.minimum(np.searchsorted(tests.prefixes, prefixes), len(tests.prefixes) - 1)
    places = np.flatnonzero(tests.prefixes[near] == prefixes)
    return places[np.lexsort([words[places + k] for k in reversed(range(window))])]


def search(array: np.ndarray, words: np.ndarray, tests: TestSuffixes, after: bool) -> np.ndarray:
    """Binary search of all test suffixes at once: the first suffix not before (or after) each of them."""
    low, high = np.zeros(len(tests.starts), np.int64), np.full(len(tests.starts), len(array))
    for _ in range(int(len(array)).bit_length()):
        open_ = low < high
        middle = np.minimum((low + high) // 2, len(array) - 1)
        less, same = np.zeros(len(low), bool), np.ones(len(low), bool)
        for k in range(int(tests.lengths.max())):
            ours, theirs = words[array[middle] + k], tests.words[tests.starts + k]
            compared = same & (k < tests.lengths)
            less |= compared & (ours < theirs)
            same &= ~compared | (ours == theirs)
        right = less | (same if after else False)
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def match_shard(hashes: np.ndarray, bounds: np.ndarray, tests: TestSuffixes,
                window: int) -> Iterator[tuple[int, np.ndarray, list[str], int]]:
    """For each text with a match: its number, its hit words, the items found in it, the longest match."""
    sizes = np.diff(bounds)
    # each text is followed by one zero word, so that no match reaches into the next text
    words = np.zeros(len(hashes) + len(sizes) + window + 1, np.uint64)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    words[np.arange(len(hashes)) + text_of] = hashes
    array = suffix_array(words, tests, window)
    if not len(array):
        return
    low, high = search(array, words, tests, False), search(array, words, tests, True)
    found = np.repeat(np.arange(len(low)), high - low)
    if not len(found):
        return
    places = array[ragged_ranges(low, high - low)]
    reach = tests.lengths[found].copy()
    growing = np.arange(len(found))
    while len(growing):
        ours = words[places[growing] + reach[growing]]
        theirs = tests.words[np.minimum(tests.starts[found[growing]] + reach[growing], len(tests.words) - 1)]
        growing = growing[(ours == theirs) & (ours != 0)]
        reach[growing] += 1
    shifted = bounds[:-1] + np.arange(len(sizes))
    text = np.searchsorted(shifted, places, side="right") - 1
    order = np.argsort(text, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(text[order])) + 1):
        k = int(text[part[0]])
        at = places[part] - shifted[k]
        hit = np.unique(ragged_ranges(at, tests.lengths[found[part]]))
        suffixes = np.unique(found[part])
        first = tests.owner_bounds[suffixes]
        items = tests.owners[ragged_ranges(first, tests.owner_bounds[suffixes + 1] - first)]
        yield k, hit, sorted(set(tests.names[np.unique(items)].tolist())), int(reach[part].max())


def match_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Every document row with n_words, hits, items and longest_match added.

    ``docs`` needs a text column, ``items`` has item_id and text. Words are runs of letters, digits and non-ASCII
    characters, compared in lower case. An item matches where ``window`` of its consecutive words occur, or all its
    words if it has fewer. ``hits`` are the numbers of the words inside matches, ``items`` the matched item ids as
    text (a null id counts as empty text), ``longest_match`` the words of the longest verbatim match, or 0. Null and
    empty texts have no words and match nothing; repeated rows each get the same result. Columns of ``docs`` with
    the names of added ones are replaced.
    """
    added = ["n_words", "hits", "items", "longest_match"]
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                         F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / ITEM_BLOCK_BYTES))
    current = docs.drop(*added).withColumns({
        "n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<bigint>"),
        "items": F.array().cast("array<string>"), "longest_match": F.lit(0).cast("long")})
    schema = current.schema
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        tests = test_suffixes(part["item_id"].to_pylist(), part["text"].combine_chunks(), window)
        shared = docs.sparkSession.sparkContext.broadcast(tests)

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                table = {name: batch.column(name) for name in batch.schema.names}
                counts = np.zeros(len(batch), np.int64)
                hits, items = table["hits"].to_pylist(), table["items"].to_pylist()
                longest = table["longest_match"].to_pylist()
                for first, hashes, bounds in word_hashes(table["text"], PLAIN_WORDS, chunk_bytes=SHARD_BYTES):
                    counts[first:first + len(bounds) - 1] = np.diff(bounds)
                    if shared.value is None:
                        continue
                    for k, hit, names, reach in match_shard(hashes, bounds, shared.value, window):
                        k += first
                        hits[k] = np.union1d(hits[k], hit).astype(np.int64) if hits[k] else hit
                        items[k] = sorted({*items[k], *names})
                        longest[k] = max(longest[k], reach)
                table |= {"n_words": pa.array(counts), "hits": pa.array(hits, batch.schema.field("hits").type),
                          "items": pa.array(items, batch.schema.field("items").type),
                          "longest_match": pa.array(longest, pa.int64())}
                yield pa.RecordBatch.from_arrays(list(table.values()), schema=batch.schema)

        current = current.mapInArrow(match, schema)
        if block + 1 < blocks:
            current = kept(current, "matched")
    return current


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items: one row per document, with counts and item ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = match_items(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        "longest_match")


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no passage of a test item, with their own columns."""
    # the row travels as one column, so that none of its names can clash with the ones added
    found = match_items(docs.select("text", F.struct("*").alias("row")), items, window)
    return found.filter(F.size("hits") == 0).select("row.*")
