"""Periodic runs against a search through all stretches of small texts."""

import random

import numpy as np
import pytest

from roundlens.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, doc string"


def direct(words):
    """All runs, and the words that are left."""
    found, n = [], len(words)
    numbers = np.unique(words, return_inverse=True)[1] if words else np.empty(0)
    for period in range(1, n // 4 + 1):
        equal = np.concatenate(([0], numbers[period:] == numbers[:-period], [0])).astype(np.int8)
        edges = np.flatnonzero(np.diff(equal))
        for at, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            length = end + period - at
            if length >= max(6, 4 * period):
                stretch = words[at:at + length]
                if not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                    found.append((at, length, period))
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return sorted(found), [w for i, w in enumerate(words) if i not in dropped]


def texts():
    rng = random.Random(5)
    yield from [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "a b " * 4, "a b " * 3 + "a",
                "x " + "a b c " * 5 + "a b", "a a b " * 8, "ä ö " * 6 + "\x0b ä", "a b c d " * 30]
    for size in [10, 30, 60, 200]:
        for letters in ["ab", "abc"]:
            for _ in range(12):
                yield " ".join(rng.choice(letters) for _ in range(size))
            part = [rng.choice("abcd") for _ in range(rng.randint(2, size // 4))]
            yield "  ".join(["z", *(part * 6)[:size], "a", "b"])


def test_runs_equal_direct_search(spark):
    docs = list(enumerate(texts()))
    table = spark.createDataFrame([(i, t, "r", "d") for i, t in docs] * 2, SCHEMA).repartition(3)
    rows = periodic_runs.find_runs(table).select("doc.*", F_runs(), "collapsed").collect()
    assert len(rows) == 2 * len(docs)
    with_runs = 0
    for row in rows:
        runs, left = direct((row.text or "").split())
        assert [tuple(r) for r in row.found] == runs, row.text
        assert row.collapsed == " ".join(left)
        with_runs += bool(runs)
    assert with_runs > 40


def F_runs():
    from pyspark.sql import functions as F

    return F.col("runs").alias("found")


def test_agreement_of_any_two_places():
    rng = np.random.default_rng(3)
    for size in [1, 2, 7, 8, 40, 300]:
        for letters in [1, 2, 5]:
            words = rng.integers(0, letters, size)
            words[rng.random(size) < 0.02] = -1
            words[-1] = -1
            i, j = (x.ravel() for x in np.meshgrid(np.arange(size), np.arange(size)))
            i, j = i[i != j], j[i != j]
            if not len(i):
                continue
            got = periodic_runs.Agreement(words).of(i, j)
            for a, b, n in zip(i, j, got):
                k = 0
                while max(a, b) + k < size and words[a + k] == words[b + k] >= 0:
                    k += 1
                assert n == k


def test_strongest_run_and_long_text(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "GRID_PLACES", 50)
    long = " ".join(f"w{i}" for i in range(30_000))
    table = spark.createDataFrame([(1, "a b a b a b a b x " + "c d e " * 5), (2, "a a a a a a x b b b b b b b"),
                                   (3, f"{long} {long} {long} {long}"), (4, "none"), (5, None)], "doc_id long, text string")
    best = periodic_runs.find_runs(table).select("doc.doc_id", periodic_runs.strongest().alias("best"))
    assert {r.doc_id: r.best and tuple(r.best) for r in best.collect()} == {
        1: (9, 15, 3), 2: (7, 7, 1), 3: (0, 120_000, 30_000), 4: None, 5: None}
    left = {r.doc_id: r.text for r in periodic_runs.drop_repeats(table).collect()}
    assert left == {1: "a b x c d e", 2: "a x b", 3: long, 4: "none", 5: None}


def test_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], SCHEMA)).collect() == []
