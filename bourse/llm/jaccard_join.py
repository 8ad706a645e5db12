"""Join documents whose sets of word shingles overlap strongly, and lose no link.

Each set's hashes are XORed into a bit sketch. A shingle that only one of two sets has flips one bit, so sketches never
differ in more bits than the sets differ in shingles. Sets of similar size form a band, and the largest set of a band
bounds how many shingles two linked sets can differ in. A sketch has one part more than that, so linked sets agree in at
least one part. Sets meet in the parts where their sketches agree; a set also joins the next band if a larger partner
could lie there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from bourse.llm.set_links import most_differing, overlap_groups, parity_sketch
from bourse.llm.tables import read_table
from bourse.llm.words import mix


def size_bands(growth: float = 1.3, largest: int = 1 << 40) -> np.ndarray:
    """The smallest set size of each band."""
    edges = [1]
    while edges[-1] < largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * growth)))
    return np.array(edges)


def sketch_parts(percent: int):
    """A function that lists the buckets of sets: one for each band and part of the sketch."""
    edges = size_bands()

    def parts(own: np.ndarray) -> np.ndarray:
        band = int(np.searchsorted(edges, len(own), side="right")) - 1
        found = [np.zeros(0, np.uint64)]
        for k in (band, band + 1):
            count = int(most_differing(2 * (edges[k + 1] - 1), percent)) + 1
            # linked sets in a band of one part are equal; a partner is larger by the allowed share at most
            if count > 1 and 100 * len(own) >= percent * edges[k]:
                places = mix(np.arange(count, dtype=np.uint64) + np.uint64(k << 40))
                found.append(mix(parity_sketch(own, count) + places))
        return np.concatenate(found)

    return lambda sets: [parts(own) for own in sets]


def jaccard_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per distinct doc_id: n_shingles and component_id, the smallest id that links lead to.

    ``docs`` has doc_id (whole number) and text; other columns are ignored. Two documents are linked if their distinct
    shingles overlap by at least ``percent`` of their union, and all such links count. Words end at ASCII white space and
    compare with A-Z in lower case; a text with fewer words than a shingle is one shingle. Null and empty texts are alone.
    Rows with a null doc_id are left out; rows that repeat a doc_id count once, with the text that sorts first.
    """
    return overlap_groups(docs, sketch_parts(percent), shingle_words, percent)


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard_groups(read_table(spark, folder, "documents"), shingle_words=3, percent=90)
