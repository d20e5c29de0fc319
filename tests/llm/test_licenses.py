"""License notices against a comparison of all sentences with all notices."""

import random
import re

import pytest

from roundlens.llm import licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, found string, doc string"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(text, notices, names, percent):
    words, found, at = words_of(text), [], 0
    named = sorted((label, i) for label, name in names for i in range(len(words))
                   if words[i:i + len(words_of(name))] == words_of(name))
    for block in re.split(r"(?<=[.!?])(?=[ \t\n\v\f\r])|(?<=\n)(?=\n)", text or ""):
        held = words_of(block)
        for label, notice in notices:
            wanted = set(words_of(notice))
            if 100 * len(wanted & set(held)) >= percent * len(wanted):
                found.append((label, at, at + len(held), len(wanted & set(held)) / len(wanted)))
        at += len(held)
    return len(words), named, sorted(found)


def compare(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "f", "d") for i, t in enumerate(texts)], SCHEMA)
    rows = licenses.find_licenses(docs, **options).collect()
    given = {"notices": licenses.NOTICES, "names": licenses.NAMES, "percent": 90} | options
    total = 0
    for row in rows:
        found = (row.found.n_words, sorted(tuple(r) for r in row.found.names),
                 sorted(tuple(r) for r in row.found.notices))
        assert found == direct(row.doc.text, **given)
        total += len(found[2])
    assert len(rows) == len(texts)
    return total


def test_known_notices(spark):
    header = ("// Permission is hereby granted, free of charge, to any\n// person obtaining a copy of this\n"
              "// software and more. Mit License! MIT. License")
    assert compare(spark, [None, "", " .\n", "Released under the\nMIT License.", "Released under the License. Mit", header,
                           "Größe. Licensed under CC BY-NC 4.0.", "All rights\n\nreserved", "mit license", "mit license",
                           "a b " * 50_000 + ". Copyright, all rights reserved"]) == 5


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_random_sentences(spark, percent):
    rng = random.Random(percent)
    letters = "abcdefghijklmnop"
    notices = [(f"n{i}", " ".join(rng.choices(letters, k=rng.randint(1, 12)))) for i in range(20)]
    texts = [" ".join(rng.choices([*letters, ".", "\n\n"], range(1, 19), k=60)) for _ in range(80)]
    assert compare(spark, texts, notices=notices, names=[("x", "a b"), ("y", "p")], percent=percent) > 50


def test_no_rows_and_no_notices(spark):
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
    assert compare(spark, ["all rights reserved"], notices=[]) == 0


def test_whole_table(spark, small_dir):
    docs = spark.read.parquet(small_dir + "/documents.parquet")
    assert compare(spark, [r.text for r in docs.select("text").collect()]) > 0
