"""Benchmark passages against a direct search.  All texts are made up."""

import pickle
import random
import re

import pyarrow as pa
import pytest

from roundlens.llm import decontamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size=13):
    have, hit, found = words(text), set(), set()
    for item_id, item in items:
        want = words(item)
        n = min(size, len(want))
        windows = {tuple(want[i:i + n]) for i in range(len(want) - n + 1)} if n else set()
        at = [i for i in range(len(have) - n + 1) if tuple(have[i:i + n]) in windows]
        if at:
            found.add(str(item_id))
            hit.update(j for i in at for j in range(i, i + n))
    return len(have), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choices("red Blue grün Été x7 a b".split(), k=n))
    items = [(i, text(20)) for i in range(12)] + [(50, "blue, RED. x7"), (51, None), (52, "..."), (3, text(15))]
    docs = [(i, text(30) + ",  " + (items[i % 12][1][9:].upper() if i % 2 else "") + "\n" + text(i), "t")
            for i in range(60)]
    docs += [(100, None, None), (101, "", None), (102, "?!", None), (103, "blue-red", None),
             (104, "word" * 5000 + " " + items[0][1] * 3 + " z" * 30_000, None), (104, items[1][1], None)]
    return docs, items


@pytest.mark.parametrize("max_bytes", [decontamination.MAX_SET_BYTES, 300])
def test_hits(spark, tables, max_bytes):
    docs, items = tables
    frame = spark.createDataFrame(docs, "doc_id long, text string, found string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_passages(frame, bench, max_set_bytes=max_bytes).collect()
    assert len(rows) == len(docs)
    for r in rows:
        hit = sum(h.end - h.start for h in r.found.hits)
        assert (r.found.n_words, hit, r.found["items"]) == expected(r.doc.text, items)
    assert any(r.found["items"] for r in rows) and not all(r.found["items"] for r in rows)


def test_removal(spark, tables):
    docs, items = tables
    frame = spark.createDataFrame(docs, "doc_id long, text string, found string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    kept = decontamination.drop_contaminated(frame, bench)
    bad = [d for d in docs if (e := expected(d[1], items))[1] and e[1] * 20 >= e[0]]
    assert kept.columns == frame.columns and kept.count() == len(docs) - len(bad)
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    frame = spark.createDataFrame([(1, f"Before. {passage.upper()}, after é"), (2, None)], "id int, text string")
    assert [r.text for r in decontamination.cut_passages(frame, bench).collect()] == ["Before. , after é", None]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert decontamination.find_passages(docs.limit(0), bench).count() == 0
    assert decontamination.find_passages(docs, bench.limit(0)).first().found.hits == []


def test_size_of_the_set():
    text = " ".join(random.Random(1).choices("abcdefgh", k=1_500_000))
    items = pa.table({"item_id": [str(i) for i in range(4)], "text": [text, text[:999], None, "a b"]})
    windows = decontamination.WindowSet(items, 13)
    assert len(pickle.dumps(windows)) < 14 * len(text) + len(windows.filter)
    words, hit, found = windows.scan(pa.array([text[:500], "b a", "A b"]))
    assert found == [{0, 1, 3}, set(), {3}] and hit.sum() == len(words.start) - 2
