"""What the corpus queries return for whole small tables, against direct Python."""

import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from roundlens.llm import queries

ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_SPACES = r"[^\x20\x09-\x0D]+"


def words_of(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def corpus(spark, request):
    folder = request.getfixturevalue(request.param)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return folder, sorted((d.doc_id, d.text) for d in docs)


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_benchmark_hits(spark, corpus):
    folder, docs = corpus
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = words_of(item.text, ALPHANUMERIC)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(item.item_id)
    expected = []
    for doc_id, text in docs:
        words, hit, items = words_of(text, ALPHANUMERIC), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                found = windows.get(tuple(words[i:i + size]))
                if found:
                    items |= {str(x) for x in found if x is not None}
                    hit.update(range(i, i + size))
        expected.append((doc_id, len(words), len(hit), len(items), sha256(",".join(sorted(items)).encode()).hexdigest(),
                         len(hit) > 0 and 20 * len(hit) >= len(words)))
    assert rows(queries.benchmark_hits(spark, folder)) == expected


def test_remaining_bytes(spark, corpus):
    folder, docs = corpus
    seen, expected = set(), []
    for doc_id, text in docs:
        data = (text or "").encode()
        passages = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, np.int64)
        for i, passage in enumerate(passages):
            if passage in seen:
                gone[i] += 1
                gone[i + 50] -= 1
        seen.update(passages)
        gone = np.cumsum(gone)[:-1] > 0
        spans = np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected.append((doc_id, len(data), int(gone.sum()), spans, sha256(left).hexdigest()))
    assert rows(queries.remaining_bytes(spark, folder)) == expected


def test_token_digests(spark, corpus):
    from tokenizers import Tokenizer

    folder, docs = corpus
    tokenizer, start, expected = Tokenizer.from_str(queries.tokenizer_definition()), 0, []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows(queries.token_digests(spark, folder)) == expected


def test_document_groups(spark, corpus):
    folder, docs = corpus
    sets, holders = {}, defaultdict(list)
    for doc_id, text in docs:
        words = words_of(text, BETWEEN_SPACES)
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))}
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    near = {(a, b) for group in holders.values() for a in group for b in group if a < b}
    links = [(a, b) for a, b in near if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = smallest_reachable(sets, links)
    got = queries.document_groups(spark, folder).select("doc_id", "n_shingles", "component_id", "kept")
    assert rows(got) == [(i, len(s), component[i], component[i] == i) for i, s in sorted(sets.items())]


def test_license_labels(spark, corpus):
    folder, docs = corpus
    names, expected = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}, []
    for doc_id, text in docs:
        words = words_of(text, ALPHANUMERIC)
        places = [(i, label) for name, label in names.items() for i in range(len(words))
                  if words[i:i + len(name.split())] == name.split()]
        starts = [i for i, _ in places]
        expected.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    got = rows(queries.license_labels(spark, folder))
    assert [r[:6] for r in got] == expected
    for *_, base, labels, score in got:
        assert set(base.split(",")) - {""} <= set(labels.split(","))
        assert bool(labels) == (score > 0) and 0 <= score <= 1
