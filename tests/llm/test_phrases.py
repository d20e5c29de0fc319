"""Collocations against direct counts over small tables."""

import re
from collections import Counter

import pytest

from roundlens.llm import phrases

SCHEMA = "doc_id long, lang string, text string, n string"


def direct(docs, order, min_count, percent, top):
    counts = {}
    for lang, text in docs:
        count = counts.setdefault("und" if lang is None else lang, Counter())
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, order + 1):
                count.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        total, rows = sum(n for p, n in f.items() if len(p) == 1), []
        many = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        for p, a in many.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * n >= percent * a and inside(q) for q, n in many.items()):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(found)


def found(docs, **options):
    return sorted(tuple(r) for r in phrases.collocations(docs, **options).collect())


@pytest.mark.parametrize("order", [2, 3, 4])
def test_small_texts(spark, order):
    texts = [("en", "New York City, new  york\tcity; New York"), ("en", "the the the the the THE"),
             (None, "un deux\rtrois un deux"), ("en", None), ("en", ""), ("en", " .,\n"),
             ("en", "new york city new york city new\x0byork"), ("fr", "un deux trois un deux trois"),
             ("en", "Ünder the Ünder the ünder the")] * 2
    docs = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(texts)], SCHEMA)
    got = found(docs, order=order, min_count=3, top=5)
    assert got == direct(texts, order, 3, 50, 5)
    assert {row[0] for row in got} == {"en", "fr", "und"}


def test_empty_table(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_whole_table(spark, request, tables):
    docs = spark.read.parquet(request.getfixturevalue(tables) + "/documents.parquet")
    texts = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    got = found(docs)
    assert got and got == direct(texts, 3, 10, 50, 2000)


def test_rare_phrases_that_share_filter_bits_change_nothing(spark, monkeypatch, small_dir):
    docs = spark.read.parquet(small_dir + "/documents.parquet")
    expected = found(docs)
    monkeypatch.setattr(phrases, "FILTER_BITS", 64)
    assert found(docs) == expected
