"""Source mixing against a direct sequential computation."""

import re
from collections import defaultdict

import pytest

from roundlens.llm import mixing

SCHEMA = "doc_id long, text string, source string, target string"


def expected_targets(sizes, max_epochs=3):
    """Share words by weight, round after round, until no source is over full."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    left, open_, target = float(sum(sizes.values())), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > max_epochs * sizes[s]}
        for s in full or open_:
            target[s] = max_epochs * sizes[s] if full else unit * weight[s]
            left -= target[s]
        open_ -= full or set(open_)
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(["w"] * (i * 7 % 50)), f"s{i % 4}" if i % 3 else "s0", "x") for i in range(600)]
    rows += [(1000, "one\ttwo\u00a0three", "tiny", None), (1001, None, None, None),
             (1002, "a b c", None, None), (1002, "a b c", None, None), (None, "a b", "s1", None),
             (1003, "", "empty", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_and_taken_words(docs):
    rows = mixing.mixed_sizes(docs).collect()
    assert len(rows) == 606
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, target, largest = (defaultdict(int) for _ in range(4))
    for r in docs.collect():
        sizes[r.source] += len(re.findall(r"[^\x20\t-\r]+", r.text or ""))
    for r in rows:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.taken <= 3 * r.size
        taken[s] += r.taken
        target[s] = r.target
        largest[s] = max(largest[s], r.size)
    for s, value in expected_targets(dict(sizes)).items():
        assert target[s] == pytest.approx(value)
        assert abs(taken[s] - value) <= (2 if sizes[s] > 1000 else max(1, largest[s]))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed_sizes(docs).collect()))


def test_mix_repeats_whole_rows_and_keeps_columns(docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = sum(r.taken for r in mixing.mixed_sizes(docs).collect())
    assert mixed.select(mixing.word_count(mixed.text).alias("n")).groupBy().sum("n").first()[0] == taken


def test_empty_table(docs):
    assert mixing.mixed_sizes(docs.limit(0)).count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0
