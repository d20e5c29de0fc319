"""Near-duplicate groups against a comparison of all pairs.  Texts are made up."""

import random
import re

import numpy as np
import pytest

from roundlens.llm import graph, near_documents


def shingles(text, size):
    words = re.findall(r"[^\x20\t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    fresh = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    found = []
    for _ in range(25):
        base = fresh(draw.randint(30, 200))
        found += [edited(draw, base, draw.randint(0, 8)) for _ in range(draw.randint(1, 6))]
    large = fresh(120)  # one large group, with members that only reach each other through others
    found += [edited(draw, large, draw.randint(1, 9)) for _ in range(250)] + [" ".join(large)] * 40
    found += ["Same WORDS here", "same words here", "few", "few", "", None, "  \n", "few more", "x " * 5000]
    order = list(range(len(found)))
    draw.shuffle(order)
    return list(zip(order, found))


@pytest.mark.parametrize("size, paired, block", [(4, 32, 512), (5, 32, 512), (5, 2, 20)])
def test_groups(spark, texts, size, paired, block, monkeypatch):
    monkeypatch.setattr(near_documents, "PAIRED", paired)
    monkeypatch.setattr(near_documents, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, bands int")
    sets = {i: shingles(t, size) for i, t in texts}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = smallest_reachable(ids, links)
    rows = near_documents.near_duplicates(docs, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in ids}
    kept = near_documents.drop_near_duplicates(docs, size)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k"), (2, "g h i j k"),
            (None, "a b c d e f"), (None, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_documents.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (2, 1, False), (3, 1, False), (9, 9, True)]
    kept = near_documents.drop_near_duplicates(docs)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 9]
    assert near_documents.near_duplicates(docs.limit(0)).count() == 0


def test_estimate_is_corrected_for_chance():
    draw = np.random.default_rng(0)
    for similarity in (0.0, 0.5, 0.8, 1.0):
        got = []
        for _ in range(40):
            pool = draw.integers(0, 2 ** 63, 600, np.uint64)
            shared = int(similarity * 600)
            rest = (600 - shared) // 2
            a, b = pool[:shared + rest], np.concatenate((pool[:shared], pool[shared + rest:]))
            x, y = (near_documents.low_bits(near_documents.minima(s)).view(np.uint64) for s in (a, b))
            unequal = np.bitwise_count((x[:4] ^ y[:4]) | (x[4:] ^ y[4:])).sum()
            got.append((1 - unequal / 256 - 0.25) / 0.75)
        assert abs(np.mean(got) - similarity) < 0.02 and np.std(got) < 0.05


def test_components_of_a_long_chain(spark):
    draw = random.Random(1)
    ids = list(range(300))
    draw.shuffle(ids)
    chain = list(zip(ids, ids[1:])) + [(1000 + i, 2000) for i in range(50)] + [(5000, 5000)]
    got = {r.id: r.component for r in graph.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 300)}, **{1000 + i: 1000 for i in range(1, 50)}, 2000: 1000}
