"""Score the quality of documents with gradient-boosted trees.

A document is described by statistics of its characters, words and lines.
Trees are grown on histograms of these statistics over a bounded sample of
labelled documents, then flattened into arrays: all documents of a batch walk
down a tree together, one numpy step per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roundlens.llm import arrow_text

#: Labelled documents that a model learns from, at most (within 1 in 20).
SAMPLE_ROWS = 20_000

#: Documents with at least this score are accepted.
ACCEPTED = 0.3

STATISTICS = [
    "log_bytes", "log_words", "word_length", "capitals", "digits", "symbols", "spaces",
    "beyond_ascii", "distinct_words", "repeated_next_word", "repeated_pairs", "symbol_words",
    "words_ending_in_symbols", "line_length", "repeated_lines", "sentence_ends",
]

_BYTE = np.arange(256)
_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122) & (_BYTE < 128)
_CAPITAL = _LETTER & (_BYTE < 97)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_SPACE = ~arrow_text.BETWEEN_SPACES
_STOP = np.isin(_BYTE, np.frombuffer(b".,;:?'\"()-", np.uint8))
_SYMBOL = (_BYTE > 32) & (_BYTE < 127) & ~_LETTER & ~_DIGIT & ~_STOP
_END = np.isin(_BYTE, np.frombuffer(b".?!", np.uint8))
_NOT_NEWLINE = arrow_text.byte_class("\n")


def _distinct(hashes: np.ndarray, document: np.ndarray, count: int) -> np.ndarray:
    """Distinct hashes of each document."""
    keys = np.sort((document.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]
    return np.bincount((keys[new] >> np.uint64(44)).astype(np.int64), minlength=count)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text, one column per name in ``STATISTICS``."""
    data, bounds = arrow_text.utf8(texts)
    n = len(texts)
    size = np.diff(bounds)

    def counted(table: np.ndarray) -> np.ndarray:
        upto = np.concatenate(([0], np.cumsum(table[data], dtype=np.int64)))
        return np.diff(upto[bounds])

    def share(part: np.ndarray, of: np.ndarray) -> np.ndarray:
        return part / np.maximum(of, 1)

    words = arrow_text.split_words(data, bounds, arrow_text.BETWEEN_SPACES)
    document, n_words = words.document(), np.diff(words.first)
    same_text = document[1:] == document[:-1]
    per_text = lambda chosen, owner: np.bincount(owner[chosen], minlength=n)
    pairs, pair_owner = arrow_text.shingles(words, 2)
    last = data[words.end - 1] if len(words.end) else np.empty(0, np.uint8)
    lines = arrow_text.split_words(data, bounds, _NOT_NEWLINE)
    n_lines = np.diff(lines.first)
    n_pairs = np.bincount(pair_owner, minlength=n)
    letters = counted(_LETTER)
    return np.column_stack([
        np.log1p(size), np.log1p(n_words), share(counted(~_SPACE), n_words),
        share(counted(_CAPITAL), letters), share(counted(_DIGIT), size), share(counted(_SYMBOL), size),
        share(counted(_SPACE), size), share(counted(_BYTE >= 128), size),
        share(_distinct(words.hash, document, n), n_words),
        share(per_text(same_text & (words.hash[1:] == words.hash[:-1]), document[1:]), n_words),
        share(n_pairs - _distinct(pairs, pair_owner, n), n_pairs),
        share(per_text((words.end - words.start == 1) & _SYMBOL[last], document), n_words),
        share(per_text(_SYMBOL[last], document), n_words), share(size, n_lines),
        share(n_lines - _distinct(lines.hash, lines.document(), n), n_lines), share(counted(_END), n_words),
    ])


@dataclass
class Trees:
    """Boosted trees in level order: the children of node ``i`` are ``2i + 1``
    and ``2i + 2``.  Every tree has the same depth; a node that needs no split
    sends all rows left.
    """

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(leaf)))):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Borders of ``bins`` about equally full bins, halfway between values."""
    values = np.unique(column)
    cuts = np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower"))
    at = np.searchsorted(values, cuts[cuts < values[-1]])
    return (values[at] + values[at + 1]) / 2


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
         bins: int = 64, least_weight: float = 1.0, seen: float = 1 / 3) -> Trees:
    """Fit boosted trees for the logistic loss on histograms of the features.

    Each tree sees a random share ``seen`` of the features, so that the score rests on
    all that tell the labels apart and not on the first that does.  Without
    rows, or with one label only, every score is that label's smoothed share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    inner, width = 2 ** depth - 1, rows.shape[1]
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)), base)
    if len(np.unique(labels)) < 2:
        return model
    edges = [_edges(column, bins) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)])
    total = np.full(len(rows), base)
    draw = np.random.default_rng(trees)
    for tree in range(trees):
        unseen = draw.permutation(width)[max(1, int(width * seen)):]
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            place = (node - first) * bins
            sums = np.stack([[np.bincount(place + column, weight, count * bins).reshape(count, bins)
                              for weight in (slope, curve)] for column in binned.T])
            left = np.cumsum(sums, axis=3)  # feature, slope or curve, node, bin
            every = left[..., -1:]
            right = every - left
            gain = (left[:, 0] ** 2 / (left[:, 1] + 1) + right[:, 0] ** 2 / (right[:, 1] + 1)
                    - every[:, 0] ** 2 / (every[:, 1] + 1))
            gain[(left[:, 1] < least_weight) | (right[:, 1] < least_weight)] = 0
            gain[unseen] = 0
            best = gain.transpose(1, 0, 2).reshape(count, -1).argmax(axis=1)
            for k, (feature, at) in enumerate(zip(best // bins, best % bins)):
                if gain[feature, k, at] > 1e-6 and at < len(edges[feature]):
                    model.feature[tree, first + k] = feature
                    model.threshold[tree, first + k] = edges[feature][at]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.feature[tree, node]]
                                   > model.threshold[tree, node])
        leaf = node - inner
        up, down = (np.bincount(leaf, weight, inner + 1) for weight in (slope, curve))
        model.leaf[tree] = rate * up / (down + 1)
        total += model.leaf[tree][leaf]
    return model


def held_out(doc_id: Column) -> Column:
    """Documents that no model learns from: one in five, by their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Learn ``quality`` (0 or 1) of ``labels`` from the texts of ``docs``.

    A random sample of about ``sample_rows`` labelled documents that are not
    held out is described by the tasks and fitted on the driver.  Null ids and
    labels are left out; of several labels for one id the highest counts.
    """
    usable = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    share = min(1.0, sample_rows / max(1, usable.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    chosen = docs.select("doc_id", "text").join(F.broadcast(usable.where(draw)), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in arrow_text.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["quality"].cast(pa.int32()), pa.array(list(statistics(texts)))],
                ["doc_id", "quality", "row"])

    kind = usable.schema["doc_id"].dataType.simpleString()
    found = chosen.mapInArrow(describe, f"doc_id {kind}, quality int, row array<double>").collect()
    found.sort(key=lambda r: (r.doc_id, r.row))
    rows = np.array([r.row for r in found]).reshape(-1, len(STATISTICS))
    return grow(rows, np.array([float(r.quality > 0) for r in found]))


def add_scores(docs: DataFrame, model: Trees) -> DataFrame:
    """``doc``, each row of ``docs`` as it was, and ``score``, the probability
    that its text has quality 1.  Null and empty texts are scored as texts
    without words.
    """
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in arrow_text.slices(batches, "doc.text"):
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(model.score(statistics(texts)))],
                                             ["doc", "score"])

    return packed.mapInArrow(score, StructType([packed.schema["doc"]]).add("score", "double"))


def drop_rejected(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """The documents whose score is at least ``accepted``, as they were."""
    return add_scores(docs, train(docs, labels)).where(F.col("score") >= accepted).select("doc.*")
