"""Group near-duplicate documents by MinHash with one permutation.

Each document's distinct word shingles are hashed once; the smallest hash in each of 64 bins is its signature, and
empty bins borrow from a filled bin that a fixed random sequence picks ("optimal densification"). Four slots form a
band, and documents that share a band fall in one bucket. Buckets yield star-shaped candidate edges, members of a bucket
that its stars leave in different groups are compared as well, and each candidate is confirmed on the full shingle sets.
Documents with equal sets are joined up front and enter the search as one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from bourse.llm.set_links import overlap_groups
from bourse.llm.tables import kept, read_table
from bourse.llm.words import ngram_hashes

BINS, BAND_SLOTS = 64, 4
_PROBES = np.random.default_rng(15).integers(0, BINS, (4096, BINS))
_BAND_SALT = np.arange(BINS // BAND_SLOTS, dtype=np.uint64)[:, None] + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS hashes for each non-empty set."""
    edges = (np.arange(BINS + 1, dtype=np.float64) * 2.0 ** 64 / BINS)
    edges = np.array([int(x) for x in edges[:-1]], dtype=np.uint64)
    slots, filled = np.zeros((len(sets), BINS), np.uint64), np.zeros((len(sets), BINS), bool)
    for k, own in enumerate(sets):
        first = np.searchsorted(own, edges)
        filled[k] = np.append(first[1:], len(own)) > first
        slots[k] = own[np.minimum(first, len(own) - 1)]
    dense, missing = slots.copy(), ~filled
    for probe in _PROBES:
        if not missing.any():
            break
        found = missing & filled[:, probe]
        dense[found] = slots[:, probe][found]
        missing &= ~found
    return dense


def _bands(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The buckets of each set, one for every band of its signature."""
    if not sets:
        return []
    slots = signatures(sets).reshape(len(sets), BINS // BAND_SLOTS, BAND_SLOTS)
    salted = np.concatenate([np.broadcast_to(_BAND_SALT, (len(sets), *_BAND_SALT.shape)), slots], axis=2)
    return list(ngram_hashes(salted.reshape(-1), BAND_SLOTS + 1)[::BAND_SLOTS + 1].reshape(len(sets), BINS // BAND_SLOTS))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per distinct doc_id: n_shingles, component_id (smallest id of its group) and kept.

    ``docs`` has doc_id (whole number) and text. Words end at ASCII white space and compare with A-Z in lower case.
    Two documents are linked if their distinct shingles overlap by at least ``percent`` of their union; groups are
    what links connect. Documents without words, null texts included, are alone. Rows with a null doc_id get no
    group and are left out; rows that repeat a doc_id count once, with the text that sorts first.
    """
    return (overlap_groups(docs, _bands, shingle_words, percent)
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table on shingles of four words."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4)


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without the near copies of an earlier one; rows with a null doc_id stay, repeated rows too."""
    groups = near_duplicate_groups(docs, shingle_words, percent)
    copies = kept(groups.filter(~F.col("kept")).select("doc_id"), "copies")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(docs.columns)
