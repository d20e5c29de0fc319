"""Keys dealt out by packs of documents.  Texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from roundlens.llm import packs


def letters(batch, row):
    """Each letter as the leading bits of a key, with its number in the pack and some text."""
    keys, counts = np.unique(packs.unpack(batch, row).data, return_counts=True)
    pieces = np.repeat(keys, keys % 3)
    return keys.astype(np.uint64) << np.uint64(57), [counts], (pieces, (keys % 3).astype(np.int64))


def total(keys, numbers, pieces):
    """A letter's count in all packs, if its text has come along."""
    text, lengths = pieces
    own = np.repeat(keys >> np.uint64(57), lengths)
    sums = Counter()
    for key, count in zip(keys.tolist(), numbers[0].tolist()):
        sums[key] += count
    return np.array([sums[k] for k in keys.tolist()]) if (own == text).all() else np.zeros(len(keys))


@pytest.mark.parametrize("fan", [4096, 3])
def test_answers_stand_at_their_keys(spark, fan, monkeypatch):
    monkeypatch.setattr(packs, "MAX_FAN", fan)
    draw = random.Random(fan)
    alphabet = [chr(i) for i in range(1, 127)]
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, 90))) for _ in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(12)
    counts = Counter("".join(t or "" for t in texts))
    rows = packs.ask(packs.pack_documents(docs), 40, letters, total).toArrow().combine_chunks().to_batches()
    seen = Counter()
    for batch in rows:
        for row in range(batch.num_rows):
            keys = np.unique(packs.unpack(batch, row).data)
            assert packs.answers_of(batch, row).tolist() == [counts[chr(k)] for k in keys]
            seen.update(keys.tolist())
    assert len(seen) == len(counts)


def test_dealt_rows_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(packs, "RANGE_BYTES", 1000)
    monkeypatch.setattr(packs, "MAX_FAN", 6)
    deal, dealt = packs.deal, []

    def counted(*args):
        dealt.append(deal(*args).count())
        return deal(*args)

    def spread(batch, row):
        keys = np.random.default_rng(batch["pack"][row].as_py()).integers(0, 1 << 63, 400, np.uint64)
        return np.sort(keys * np.uint64(2)), [np.ones(400)], None

    monkeypatch.setattr(packs, "deal", counted)
    for documents in (60, 240):
        docs = spark.range(documents).selectExpr("id AS doc_id", "repeat('x', 250) AS text").repartition(documents // 2)
        packed = packs.pack_documents(docs)
        dealt.clear()
        packs.ask(packed, packs.ranges_for(packed), spread, lambda keys, numbers, pieces: keys).count()
        # A row for each pack and range would be half the square of the packs.
        assert 0 < sum(dealt) <= 6 * len(dealt) * packed.count()
        assert len(dealt) == (2 if documents == 60 else 3)
