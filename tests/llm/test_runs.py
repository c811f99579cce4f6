"""Periodic runs of words: the same as trying every stretch, and as expected on odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from areastats.llm import runs


def slow_runs(words):
    """Every maximal stretch with its smallest period, found by trying all periods at all places."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            part = words[start:end]
            smaller = any(all(part[i] == part[i + p] for i in range(len(part) - p)) for p in range(1, period))
            if len(part) >= max(6, 4 * period) and not smaller:
                found.append((start, len(part), period))
            start = max(start + 1, end - period + 1)
    return sorted(found)


def made_up_words(pick):
    words = []
    while len(words) < pick.randint(1, 120):
        piece = pick.choices("abcdefgh"[: pick.randint(1, 8)], k=pick.randint(1, 7))
        words += (piece * pick.randint(1, 9))[: pick.randint(1, 50)]
    return words


def test_runs_equal_trying_everything():
    pick = random.Random(5)
    for _ in range(1500):
        words = made_up_words(pick)
        found = runs.find_runs(words)
        assert found == slow_runs(words), words
        dropped = {i for s, n, p in found for i in range(s + p, s + n)}
        assert runs.collapse(words, found) == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_texts_of_few_words_are_scanned():
    pick = random.Random(6)
    words = pick.choices(["x", "y", "z"], k=40_000) + ["a", "b"] * 30_000 + ["q"] * 50_000
    assert {(40_000, 60_000, 2), (100_000, 50_000, 1)} <= set(runs.find_runs(words))


def test_odd_rows(spark, documents, nothing):
    frame = documents.withColumn("found", runs.periodic_runs(F.col("text")))
    rows = {r.doc_id: r for r in frame.select("doc_id", "found.*", runs.strongest_run(F.col("found.runs")).alias("best")).collect()}
    assert all(rows[i].n_words == 0 and rows[i].runs == [] and rows[i].collapsed == "" and rows[i].best is None for i in (31, 32, 33))
    assert tuple(rows[39].best) == (0, 160, 4) and rows[39].collapsed == "same words here now"
    assert rows[40].collapsed == "ñandú 😀 é <b>&amp;</b> x" and rows[38].n_words == 30_000 and rows[38].runs == []
    assert nothing.select(runs.periodic_runs(F.col("text"))).count() == 0


def test_the_strongest_run_is_chosen_by_exact_ratio(spark):
    text = "a b a b a b a b - c c c c c c - d d d d d d"
    frame = spark.createDataFrame([(text,)], "text string").select(runs.periodic_runs(F.col("text")).alias("f"))
    assert tuple(frame.select(runs.strongest_run(F.col("f.runs"))).first()[0]) == (9, 6, 1)
