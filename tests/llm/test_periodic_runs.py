"""Runs of repeated words against a search of every period at every place."""

import random
from fractions import Fraction
from hashlib import sha256

from bourse.llm.periodic_runs import periodic_runs, run_report

SCHEMA = "doc_id bigint, text string, runs string"


def runs_by_hand(words, shortest, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            length = place + period - start
            if place > start and length >= max(shortest, repeats * period):
                found.setdefault((start, length), period)
            place += place == start
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def kept_words(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in dropped)


def made_up_texts():
    """Invented words in loops, loops within loops, loops side by side and plain text."""
    random.seed(7)
    texts = [None, "", " \t\n", "one", "ha " * 24, "ha " * 23, "ha  Ha\n" * 30, "a b\x0bc " * 8 + "a b"]
    for _ in range(150):
        words = []
        for _ in range(random.randint(1, 5)):
            unit = random.choices(["x", "y", "é", "日本"], k=random.randint(1, 9))
            words += unit * random.randint(1, 12) + random.choices(["x", "y", "z"], k=random.randint(0, 3))
        texts.append(" ".join(words * random.choice([1, 1, 3])))
    return texts + ["word " + " ".join(str(k) for k in range(200)) * 4]


def test_runs_equal_search_of_all_periods(spark):
    texts = made_up_texts()
    rows = [(k, text, "extra") for k, text in enumerate(texts)] + [(None, "ha " * 30, None), (4, texts[4], None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for shortest, repeats in [(24, 3), (6, 2)]:
        found = periodic_runs(docs, shortest, repeats).collect()
        assert len(found) == len(rows)
        for row in found:
            words = ("ha " * 30 if row["doc_id"] is None else texts[row["doc_id"]] or "").split()
            runs = runs_by_hand(words, shortest, repeats)
            assert (row["n_words"], [tuple(run) for run in row["runs"]]) == (len(words), runs)
            assert row["collapsed"] == kept_words(words, runs)


def test_report_names_the_run_with_most_periods(spark):
    texts = made_up_texts()
    found = run_report(spark.createDataFrame([(k, text, "") for k, text in enumerate(texts)], SCHEMA)).collect()
    for row in found:
        words = (texts[row["doc_id"]] or "").split()
        runs = runs_by_hand(words, 24, 3)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["n_runs"] == len(runs)
        assert row["runs_sha256"] == sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row["collapsed_sha256"] == sha256(kept_words(words, runs).encode()).hexdigest()


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], SCHEMA)).count() == 0
