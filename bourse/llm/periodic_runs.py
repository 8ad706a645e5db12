"""Find stretches of a text that repeat the same words over and over, and collapse them to one copy.

A run is a longest stretch whose words recur at a fixed distance, its period. Every run holds a Lyndon word of one
period's length, for the usual order of words or for the reverse one, and that word is the longest Lyndon word at its
place. So each place gives two candidates: up to the next smaller suffix, and up to the next greater one. Suffix trees of
the text and of its reversal tell in constant time how far each candidate's period goes on in both directions.

Within a run that is long enough, some words must come again in the same order. Only such parts of a text enter the trees;
the others can't be in any run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from bourse.llm.extensions import Extensions
from bourse.llm.words import SPACED_WORDS, mix, ngram_hashes, word_hashes

_RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _next_beyond(ranks: list[int]) -> list[int]:
    """For each place the next one with a smaller rank, or -1."""
    found, open_places = [-1] * len(ranks), []
    for place, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            found[open_places.pop()] = place
        open_places.append(place)
    return found


def runs_of(codes: np.ndarray, shortest: int, repeats: int) -> np.ndarray:
    """(start, length, period) of all runs in ``codes``, by start and then period; codes are above 0."""
    forward, backward, size = Extensions(codes), Extensions(codes[::-1]), len(codes)
    ranks = forward.rank
    ends = np.array([_next_beyond(ranks.tolist()), _next_beyond((-ranks).tolist())])[:, :size].ravel()
    starts = np.tile(np.arange(size), 2)
    some = (ends > 0) & (repeats * (ends - starts) <= size)
    starts, ends = starts[some], ends[some]
    periods = ends - starts
    starts, ends = starts - backward.common(size - starts, size - ends), ends + forward.common(starts, ends)
    some = ends - starts >= np.maximum(shortest, repeats * periods)
    found = np.unique(np.stack([starts, ends, periods], axis=1)[some], axis=0)
    # a multiple of the period fits the same stretch; the smallest comes first
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[fresh]
    found[:, 1] -= found[:, 0]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _recurring(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Marks the words that lie in a run of ``size`` words which occurs again in the same text."""
    marks = np.zeros(len(hashes) + 1, np.int64)
    grams = ngram_hashes(hashes, size)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = np.flatnonzero(text[:len(grams)] == text[size - 1:])
    keys = mix(grams[whole] + text[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(again):
        places = whole[again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys]
        marks[places] += 1
        marks[places + size] -= 1
    return np.cumsum(marks[:-1]) > 0


def _runs_in_text(words: list[bytes], recurring: np.ndarray, shortest: int, repeats: int) -> np.ndarray:
    """All runs of one text; stretches of recurring words are kept apart by codes of their own."""
    places = np.flatnonzero(recurring)
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(words[k], len(numbers) + 1) for k in places.tolist()], np.int64)
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    codes = np.insert(codes, gaps, len(numbers) + 1 + np.arange(len(gaps)))
    found = runs_of(codes, shortest, repeats)
    found[:, 0] = np.insert(places, gaps, -1)[found[:, 0]]
    return found


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()])


def _search(shortest: int, repeats: int):
    # a run minus its last period recurs one period further on
    size = -(-shortest * (repeats - 1) // repeats)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_hashes(batch["text"], SPACED_WORDS, lower=False):
                recurring = _recurring(chunk.hashes, chunk.bounds, size)
                texts = batch["text"].slice(chunk.first, len(chunk.bounds) - 1).fill_null("").cast(pa.binary())
                found, collapsed = [np.zeros((0, 3), np.int64)], []
                counts = np.zeros(len(texts) + 1, np.int32)
                for k, text in enumerate(texts):
                    words, own = text.as_py().split(), recurring[chunk.bounds[k]:chunk.bounds[k + 1]]
                    runs = _runs_in_text(words, own, shortest, repeats) if own.any() else found[0]
                    counts[k + 1] = len(runs)
                    found.append(runs)
                    collapsed.append(_collapsed(words, runs) if len(runs) else b" ".join(words))
                runs = pa.StructArray.from_arrays(list(np.concatenate(found).T.copy()), ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first, len(texts)), pa.array(np.diff(chunk.bounds).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), runs),
                     pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_words, runs and collapsed.

    ``docs`` has doc_id and text; other columns are ignored, and repeated rows and null ids each get their row. Words end
    at ASCII white space and compare exactly. ``runs`` lists (start, length, period), by start and then period, of all
    stretches of at least ``shortest`` words and ``repeats`` (2 or more) periods that can't be extended; words are numbered
    from 0. ``collapsed`` has the words left, joined by one space, if each run keeps its first period only. Null and empty
    texts have no words and no runs.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _search(shortest, repeats), f"doc_id {kind}, n_words bigint, runs array<{_RUN}>, collapsed string")


def _best_run() -> Column:
    """The run with the most periods; of equals the first, then the one with the shortest period."""
    return F.expr("""array_sort(runs, (a, b) -> case
        when a.length * b.period != b.length * a.period
        then if(a.length * b.period > b.length * a.period, -1, 1)
        when a.start != b.start then if(a.start < b.start, -1, 1)
        when a.period != b.period then if(a.period < b.period, -1, 1) else 0 end)""")[0]


def run_report(docs: DataFrame) -> DataFrame:
    """Per row: the number of runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs).withColumn("best", F.when(F.size("runs") > 0, _best_run()))
    listed = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period)), "\n")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
