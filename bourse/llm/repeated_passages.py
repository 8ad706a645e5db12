"""Remove lines and sentences that an earlier document already has.

Texts are cut into lines and the lines into sentences. A line or sentence of few words is joined with the next ones, and
also with the ones before it, until the run has enough words. Each such unit is normalised to its lower-cased words and
hashed; equal hashes meet in one shuffle, the earliest occurrence stays, and the others are reported with their places
in the original text. Because lines and sentences both make units, a passage is found whether it fills whole lines or
was pasted inside one, and however short its lines and sentences are.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from bourse.llm.tables import kept, read_table
from bourse.llm.words import PLAIN_WORDS, lower_bytes, mix, span_hashes, text_chunks, word_spans

#: Words of a unit; runs of fewer common words recur by chance in texts that have nothing to do with each other.
SHORTEST_UNIT = 10
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?"))


def _units(chunk) -> tuple[np.ndarray, ...]:
    """Text number, first and last word, start and end byte and two hashes of each unit in a chunk of texts."""
    raw = lower_bytes(chunk.raw)
    starts, ends = word_spans(chunk, PLAIN_WORDS, raw)
    words = span_hashes(raw, starts, ends)
    line_ends = np.flatnonzero(raw == 0x0A)
    stops = _SENTENCE_ENDS[raw]
    stops[:-1] &= raw[1:] <= 0x20
    sentence_ends = np.flatnonzero(stops)
    texts = np.searchsorted(starts, chunk.offsets)
    found = []
    for borders in (line_ends, np.union1d(line_ends, sentence_ends)):
        edges = np.unique(np.searchsorted(starts, np.concatenate([chunk.offsets, borders + 1])))
        # the nearest border that leaves enough words: a long unit's own one, or that of a later or an earlier unit
        after = np.searchsorted(edges, edges + SHORTEST_UNIT)
        before = np.searchsorted(edges, edges - SHORTEST_UNIT, side="right") - 1
        first = np.concatenate([edges[after < len(edges)], edges[before[before >= 0]]])
        last = np.concatenate([edges[after[after < len(edges)]], edges[before >= 0]])
        inside = np.searchsorted(texts, first, side="right") == np.searchsorted(texts, last - 1, side="right")
        found.append(np.stack([first[inside], last[inside]]))
    first, last = np.unique(np.concatenate(found, axis=1), axis=1)
    if not len(first):
        return (first,) * 5
    # sums of hashes that depend on a word's place in the unit, from running sums over all words
    hashes = []
    for salt in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        power = np.multiply.accumulate(np.full(len(words) + 1, salt, np.uint64))
        inverse = np.multiply.accumulate(np.full(len(words) + 1, pow(salt, -1, 1 << 64), np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[:-1])])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)))
    return np.searchsorted(chunk.offsets, starts[first], side="right") - 1, starts[first], ends[last - 1], *hashes


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            if not len(chunk.raw):
                continue
            text, start, end, digest, check = _units(chunk)
            # places count characters, so bytes that continue one are left out
            places = np.concatenate([[0], np.cumsum((chunk.raw & 0xC0) != 0x80)])
            begin = places[chunk.offsets[text]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text + chunk.first)), pa.array((places[start] - begin).astype(np.int32)),
                 pa.array((places[end] - begin).astype(np.int32)), pa.array(digest.view(np.int64)),
                 pa.array(check.view(np.int64))], names=["doc_id", "start", "end", "digest", "check"])


def repeated_units(docs: DataFrame) -> DataFrame:
    """One row per repeated unit: doc_id, start, end, and the place that keeps it: first_doc_id, first_start.

    ``docs`` has doc_id and text. Places are character offsets in the text, ends exclusive. Documents rank by doc_id,
    and a repetition within one document counts too if it begins after the first one's end. Texts of fewer than SHORTEST_UNIT words, and so null and empty
    ones, never repeat. A null doc_id ranks last. Repeated rows are one document and keep their text.
    """
    kind = dict(docs.dtypes)["doc_id"]
    units = kept(docs.select("doc_id", "text").mapInArrow(
        _hashed, f"doc_id {kind}, start int, end int, digest bigint, check bigint"), "units")
    place = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "start", "end")
    # written first, so that Spark can split a unit that very many documents have
    repeated = kept(units.groupBy("digest", "check").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "repeated")
    # the occurrence that stays isn't cut by others that begin inside it
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("start") < F.col("first.end"))
    return (units.join(repeated, ["digest", "check"]).filter(~stays)
            .select("doc_id", "start", "end", F.col("first.doc_id").alias("first_doc_id"),
                    F.col("first.start").alias("first_start")))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``docs`` without their repeated units; all other characters stay in order."""
    spans = (repeated_units(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cut"))
             .withColumnRenamed("doc_id", "of_doc"))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def skip(state, span):
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["kept"], F.substring(
            "text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))).alias("kept"))

    rest = F.aggregate("cut", begin, skip, lambda s: F.concat(s["kept"], F.substring("text", s["at"] + 1, F.length("text"))))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    joined = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left")
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(rest)
    return joined.select(*[text.alias("text") if name == "text" else F.col("row")[name].alias(name)
                           for name in docs.columns])


def repeated_document_units(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and sentences of the documents that repeat an earlier one."""
    return repeated_units(read_table(spark, folder, "documents"))
