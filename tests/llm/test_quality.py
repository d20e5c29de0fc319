"""Quality scores: statistics by hand, trees against a row-by-row walk, and
held-out accuracy.  All texts are made up.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from roundlens.llm import quality


def test_statistics_by_hand():
    text = "Ab ab ab, 12 $ é\nAb ab ab, 12 $ é\nz"
    row, empty, null = quality.statistics(pa.array([text, "", None]))
    got = dict(zip(quality.STATISTICS, row))
    assert got["log_words"] == pytest.approx(np.log1p(13))
    assert got["capitals"] == 2 / 13 and got["digits"] == 4 / len(text.encode())
    assert got["distinct_words"] == 7 / 13 and got["repeated_lines"] == 1 / 3
    assert got["symbol_words"] == got["words_ending_in_symbols"] == 2 / 13
    assert not empty.any() and not null.any()


def test_flat_trees_match_a_walk():
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(800, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 2] > 0.5)).astype(float)
    model = quality.grow(rows, labels, trees=20, depth=3, seen=1)

    def walk(row):
        total = model.base
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(model.score(rows), [walk(row) for row in rows])
    assert ((model.score(rows) > 0.5) == labels).mean() > 0.95


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(2)
    prose = lambda: " ".join(draw.choices("the a house tree was is walked quickly into of".split(), k=40)) + "."
    junk = lambda: " ".join(draw.choices(["BUY!!", "$$$", "now###", "WIN", "click>>>"], k=40))
    rows = [(i, prose() if i % 2 else junk(), "x") for i in range(600)]
    docs = spark.createDataFrame([*rows, (700, None, None), (701, "", None), (None, "no id", None)],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(600)), (3, 1), (4, None), (None, 1), (9999, 0)],
                                   "doc_id long, quality int")
    scored = quality.add_scores(docs, quality.train(docs, labels)).collect()
    assert len(scored) == 603 and all(0 <= r.score <= 1 for r in scored)
    apart = [r for r in scored if r.doc.doc_id is not None and r.doc.doc_id < 600
             and zlib.crc32(str(r.doc.doc_id).encode()) % 5 == 0]
    assert len(apart) > 50 and all((r.score >= 0.3) == r.doc.doc_id % 2 for r in apart)
    kept = quality.drop_rejected(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id < 600").count() == 300
    assert quality.add_scores(docs, quality.train(docs, labels.limit(0))).count() == 603
    assert quality.drop_rejected(docs.limit(0), labels).count() == 0
