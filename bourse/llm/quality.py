"""Text quality classifier: a linear model on n-gram indicators scaled by Naive Bayes log-count ratios.

The indicators are hashed byte trigrams plus runs of one repeated word. Each is scaled by how much more often it
occurs in good than in bad texts, and a hinge-loss model over them is fitted by dual coordinate descent. A logistic
curve, fitted on margins of folds that the model did not see, turns a margin into a probability.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from bourse.llm.tables import fold, read_table
from bourse.llm.words import SPACED_WORDS, span_hashes, text_chunks, word_spans

GRAM_BITS = 16
#: After the hashed trigrams: one indicator for each length of a run of one repeated word.
RUNS = (2, 3, 4, 6, 8, 12)
FEATURES = (1 << GRAM_BITS) + len(RUNS)
#: Labelled rows that the model is fitted on at most.
FIT_ROWS = 12_000
KEEP_FROM = 0.3


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """The indicators present in each text, in order; none for a null or empty text."""
    for chunk in text_chunks(texts):
        raw = chunk.raw.astype(np.uint32)
        grams = (raw[:-2] | raw[1:-1] << np.uint32(8) | raw[2:] << np.uint32(16)) if len(raw) > 2 else raw[:0]
        grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
        starts, ends = word_spans(chunk, SPACED_WORDS, chunk.raw) if len(raw) else (raw[:0], raw[:0])
        words = span_hashes(chunk.raw, starts, ends) if len(raw) else raw
        bounds = np.searchsorted(starts, chunk.offsets)
        present = np.zeros(FEATURES, dtype=bool)
        for k in range(len(bounds) - 1):
            present[:] = False
            present[grams[chunk.offsets[k]:max(chunk.offsets[k], chunk.offsets[k + 1] - 2)]] = True
            own = words[bounds[k]:bounds[k + 1]]
            changes = np.flatnonzero(own[1:] != own[:-1]) + 1
            longest = np.diff(np.concatenate([[0], changes, [len(own)]])).max()
            present[1 << GRAM_BITS:] = longest >= np.array(RUNS)
            yield np.flatnonzero(present).astype(np.int32)


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 0.1, rounds: int = 12) -> QualityModel:
    """Fit on indicator rows and 0/1 labels; with a single class every text gets that class's share."""
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    parts = np.arange(len(rows)) % 4
    margins = np.zeros(len(rows))
    for part in range(4):
        weights, bias = _fit_margin([r for r, p in zip(rows, parts) if p != part], labels[parts != part], cost, rounds)
        for k in np.flatnonzero(parts == part):
            margins[k] = weights[rows[k]].sum() / _norm(rows[k]) + bias
    weights, bias = _fit_margin(rows, labels, cost, rounds)
    return QualityModel(weights, bias, *_logistic(margins, labels))


def _norm(row: np.ndarray) -> float:
    return float(np.sqrt(len(row))) or 1.0


def _fit_margin(rows: list[np.ndarray], labels: np.ndarray, cost: float, rounds: int) -> tuple[np.ndarray, float]:
    counts = np.ones((2, FEATURES))
    for row, label in zip(rows, labels):
        counts[label, row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(labels == 1, 1.0, -1.0)
    # the rarer class weighs as much as the other one
    limits = cost * len(labels) / (2 * np.bincount(labels, minlength=2)[labels])
    values = [ratios[row] / _norm(row) for row in rows]
    sizes = np.array([v @ v + 1 for v in values])
    weights, bias, duals, order = np.zeros(FEATURES), 0.0, np.zeros(len(rows)), np.random.default_rng(1)
    for _ in range(rounds):
        for k in order.permutation(len(rows)):
            row, value = rows[k], values[k]
            slack = signs[k] * (weights[row] @ value + bias) - 1
            dual = min(max(duals[k] - slack / sizes[k], 0.0), limits[k])
            if dual != duals[k]:
                step = (dual - duals[k]) * signs[k]
                weights[row] += step * value
                bias += step
                duals[k] = dual
    return weights * ratios, bias


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the probability curve, by Newton steps with a little shrinkage."""
    x, at = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (labels - chance) - 1e-3 * at
        at += np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def fit_on(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on the texts of ``docs(doc_id, text)`` that ``labels(doc_id, quality)`` marks with 0 or 1.

    Of more than ``fit_rows`` labels, an even share picked by hashed id is used, so the picked ones can be broadcast.
    """
    labels = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("int"))
    total = labels.count()
    if total > fit_rows:
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(fit_rows / total * (1 << 20)))
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["quality"], pa.array(list(indicators(batch["text"])), pa.list_(pa.int32()))],
                names=["doc_id", "quality", "row"])

    kind = dict(labelled.dtypes)["doc_id"]
    found = labelled.mapInArrow(featured, f"doc_id {kind}, quality int, row array<int>").toArrow()
    found = found.combine_chunks().sort_by("doc_id")
    rows = found["row"].combine_chunks()
    offsets, flat = rows.offsets.to_numpy(), rows.values.to_numpy()
    return fit([flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])], found["quality"].to_numpy().astype(np.int64))


def add_score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the chance, from 0 to 1, that its text is good; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights, bias, slope, shift = shared.value
        margins = np.array([weights[row].sum() / _norm(row) + bias for row in indicators(pa.array(texts, pa.string()))])
        return pd.Series(1 / (1 + np.exp(-np.clip(margins * slope + shift, -500, 500))))

    return docs.withColumn(column, score("text"))


def learned_model(spark: SparkSession, folder: str) -> QualityModel:
    """The model that the labels table teaches, without the fold held out for tests."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").filter(fold("doc_id", 5) != 0)
    return fit_on(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it passes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return add_score(docs, learned_model(spark, folder)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the model doesn't reject, with their own columns."""
    scored = add_score(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") >= KEEP_FROM).select("row.*")
