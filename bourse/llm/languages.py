"""Language identification for texts that may mix languages.

Byte trigram frequencies are counted for each language over all learning documents. A text is then a mixture: every
word was written in one of the languages, and expectation-maximisation finds the proportions that explain all words
best. Sets of one, two, ... up to all languages compete, and each further language must raise the likelihood by more than its
penalty.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from bourse.llm.tables import fold, read_table
from bourse.llm.words import PLAIN_WORDS, lower_bytes, text_chunks, word_spans

GRAM_BITS = 16
STEPS = 8


class LanguageModel(NamedTuple):
    """``logs[gram, k]`` is the log probability of a gram in language ``names[k]``."""

    names: list[str]
    logs: np.ndarray


def word_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk: hashed trigrams of its words with their borders, first gram of each word, first word of each text."""
    for chunk in text_chunks(texts):
        if not len(chunk.raw):
            yield np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(chunk.offsets), np.int64)
            continue
        lowered = lower_bytes(chunk.raw)
        starts, ends = word_spans(chunk, PLAIN_WORDS, lowered)
        # what stands between words counts as one border byte on each side
        padded = np.zeros(len(lowered) + 2, np.uint32)
        padded[1:-1] = np.where(PLAIN_WORDS[lowered], lowered, 0)
        grams = padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)
        grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
        lengths = ends - starts
        yield grams[padded[1:-1] > 0], np.cumsum(lengths) - lengths, np.searchsorted(starts, chunk.offsets)


def learn(docs: DataFrame) -> LanguageModel:
    """Count the grams of each language over all rows of (text, lang); rows without a language teach nothing."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name in batch["lang"].unique().to_pylist():
                own = batch.filter(pc.equal(batch["lang"], name))
                total = totals.setdefault(name, np.zeros(1 << GRAM_BITS, np.int64))
                for grams, _, _ in word_grams(own["text"]):
                    total += np.bincount(grams, minlength=len(total))
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                names=["lang", "gram", "n"])

    counts = (docs.filter("lang is not null").select(F.col("lang").cast("string"), "text")
              .mapInArrow(counted, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    found = counts.toPandas()
    names = sorted(found["lang"].unique())
    table = np.full((1 << GRAM_BITS, len(names)), 0.1)
    table[found["gram"], found["lang"].map({name: k for k, name in enumerate(names)}).astype(int)] += found["n"]
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def proportions(likely: np.ndarray, first: np.ndarray, sizes: np.ndarray, allowed: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions of each text among its allowed languages, and the log likelihood of its words."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for step in range(STEPS + 1):
        weighted = likely * np.repeat(shares, sizes, axis=0)
        total = weighted.sum(axis=1)
        if step == STEPS:
            return shares, np.add.reduceat(np.log(total), first)
        shares = np.add.reduceat(weighted / total[:, None], first, axis=0) / sizes[:, None]
        shares = np.where(allowed > 0, np.maximum(shares, 1e-6), 0)


def identify(texts: pa.Array, model: LanguageModel) -> list[np.ndarray | None]:
    """For each text its language proportions, 0 for languages outside the chosen set; None without a word."""
    result: list[np.ndarray | None] = []
    for grams, words, bounds in word_grams(texts):
        sizes = np.diff(bounds)
        some = np.flatnonzero(sizes)
        chosen: list[np.ndarray | None] = [None] * len(sizes)
        result.append(chosen)
        if not len(some) or not model.names:
            continue
        likely = np.add.reduceat(model.logs[grams], words, axis=0)
        # relative to the best language of the word, and never so small that one odd word decides
        likely = np.exp(np.maximum(likely - likely.max(axis=1, keepdims=True), -12)).astype(np.float64)
        first, sizes = bounds[:-1][some], sizes[some]
        shares, _ = proportions(likely, first, sizes, np.ones((len(some), len(model.names))))
        ranks = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
        best, value = shares, np.full(len(some), -np.inf)
        for count in range(1, len(model.names) + 1):
            own, fits = proportions(likely, first, sizes, (ranks < count).astype(float))
            fits = fits - count * (1 + np.log(sizes))
            best, value = np.where((fits > value)[:, None], own, best), np.maximum(fits, value)
        for k, row in zip(some, best):
            chosen[k] = row / row.sum()
    return [row for chosen in result for row in chosen]


def add_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language``: its main language, that one's share, and all languages found with their shares.

    A null text, and one without a letter, is ``und`` with share 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, share double, mix map<string,double>")
    def language(texts: pd.Series) -> pd.DataFrame:
        names = shared.value.names
        rows = [("und", 0.0, {}) if row is None else
                (names[int(row.argmax())], float(row.max()), {names[k]: float(row[k]) for k in np.flatnonzero(row > 0.01)})
                for row in identify(pa.array(texts, pa.string()), shared.value)]
        return pd.DataFrame(rows, columns=["name", "share", "mix"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.withColumn("language", language(lettered))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and mixture of every document, learned without the fold held out for tests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn(docs.filter(fold("doc_id", 4) != 2))
    return add_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("language.name").alias("lang_pred"),
        F.col("language.share").alias("score"), F.col("language.mix").alias("mixture"))
