"""Removed passages against a search through all 50-byte strings.  Texts are made up."""

import random

import numpy as np
import pytest

from roundlens.llm import packs, repeated_text


def expected(docs):
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            if i is not None:
                first[data[at:at + 50]] = min(i, first.get(data[at:at + 50], i))
    found = []
    for i, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if i is not None and first[data[at:at + 50]] < i:
                gone[at:at + 50] = True
        spans = np.count_nonzero(gone[:-1] & ~np.concatenate(([False], gone[:-2]))[:len(data)]) if data else 0
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found.append((i, kept, len(data), int(gone.sum()), int(spans)))
    return found


@pytest.mark.parametrize("pack_bytes, slice_bytes, fan", [(12 << 20, 2 << 20, 9), (3000, 700, 4096), (3000, 700, 4)])
def test_removed_bytes(spark, pack_bytes, slice_bytes, fan, monkeypatch):
    monkeypatch.setattr(packs, "MAX_FAN", fan)
    monkeypatch.setattr(packs, "PACK_BYTES", pack_bytes)
    monkeypatch.setattr(packs, "RANGE_BYTES", pack_bytes)
    monkeypatch.setattr(packs, "PART_BYTES", slice_bytes)
    draw = random.Random(9)
    fresh = lambda n: "".join(draw.choices("abcdefgh éü\n", k=n))
    shared = [fresh(n) for n in (49, 50, 51, 80, 200, 400)]
    texts = []
    for _ in range(120):
        parts = [fresh(draw.randint(0, 120)) for _ in range(3)]
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(shared)
            a = draw.randint(0, 30)
            parts.insert(draw.randint(0, 3), passage[a:] if draw.random() < 0.5 else passage[:len(passage) - a])
        texts.append("".join(parts))
    texts += [texts[3]] * 4 + [texts[5][10:], "", None, "a" * 300, "a" * 49, "a" * 50, "ab" * 100, "b" + "ab" * 60, "é" * 90, "é" * 40]
    ids = draw.sample(range(-50, 5000), len(texts))
    docs = list(zip(ids, texts)) + [(None, texts[3]), (ids[7], texts[3]), (ids[7], texts[7])]
    frame = spark.createDataFrame([(i, t, b"x") for i, t in docs], "doc_id long, text string, body binary").repartition(3)
    got = [(r.doc_id, bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in repeated_text.remove_repeats(frame).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected(docs)))
    assert sum(r[3] for r in got) > 5000


def test_common_line_amid_other_text(spark, monkeypatch):
    """However many documents have a line, few pieces of an anchor are compared as text."""
    compare = repeated_text.mark_repeats

    def few(anchor, ids, text, lengths):
        most = np.unique(anchor, return_counts=True)[1].max(initial=0)
        if most > 6000:
            raise ValueError(f"{most} pieces with one anchor")
        return compare(anchor, ids, text, lengths)

    monkeypatch.setattr(repeated_text, "mark_repeats", few)
    draw = random.Random(4)
    fresh = lambda n: "".join(draw.choices("abcdefghijklmnop", k=n))
    line = fresh(70)
    docs = [(i, fresh(40) + line[draw.randint(0, 3):] + fresh(40)) for i in draw.sample(range(20_000), 12_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = [(r.doc_id, bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in repeated_text.remove_repeats(frame).collect()]
    assert sorted(got) == sorted(expected(docs))


def test_text_is_sorted_once(monkeypatch):
    """However many documents share an anchor, their text is sorted once."""
    sort, sizes = repeated_text.sorted_contexts, []
    monkeypatch.setattr(repeated_text, "sorted_contexts", lambda text, *rest: sizes.append(len(text)) or sort(text, *rest))
    draw = np.random.default_rng(6)
    line = draw.integers(97, 123, 55, np.uint8)
    pieces = [np.concatenate((line, draw.integers(97, 123, 5, np.uint8))) for _ in range(40)]
    marks = repeated_text.mark_repeats(np.full(40, 7, np.uint64), np.arange(40)[::-1], np.concatenate(pieces), np.full(40, 60))
    assert [int(m) & 63 for m in marks] == [63] * 39 + [0]
    assert len(sizes) == 1 and sizes[0] <= 40 * 60


def test_matching_statistics():
    draw = np.random.default_rng(3)
    text = np.append(draw.integers(1, 4, 400), 0)
    index = repeated_text.RunIndex(text, np.zeros(len(text), np.int64))
    assert len(index.head) < len(text)
    other = np.concatenate((draw.integers(1, 4, 30), text[100:170], draw.integers(1, 5, 30), np.full(50, 511)))
    known, row, matched = text.tolist(), np.zeros(1, np.int64), np.zeros(1, np.int64)
    for at in range(129, -1, -1):
        row, matched = index.extend(row, matched, other[at:at + 1], other, np.array([at + 1]))
        longest = max(n for n in range(51) if n == 0 or any(
            known[k:k + n] == other[at:at + n].tolist() for k in range(len(known) - n + 1)))
        assert matched[0] == longest


def test_empty_and_short_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, "short")], "doc_id long, text string")
    assert sorted((r.doc_id, bytes(r.text)) for r in repeated_text.remove_repeats(docs).collect()) == [(1, b""), (2, b"short")]
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0
