"""Score documents with a stupid-backoff n-gram model of the whole corpus.

The probability of a word is the count of the n-gram that ends in it over the
count of the words before; where the n-gram is rare, a shorter one is used, at
a fixed discount.  N-gram counts are partitioned by hash and joined to the
n-grams of the documents, and the logarithms are summed per document.  Both
sides travel packed, a range of hashes to a row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.llm import arrow_text
from roundlens.llm.packs import RANGE_BYTES, Pack, answers_of, ask, pack_documents, ranges_for, unpack
from roundlens.session import materialize

DISCOUNT = 0.4
#: An n-gram of two or more words counts as seen if it occurs this often, so a
#: document is not scored by phrases that only it has.
SEEN = 2


#: An n-gram shares its hash with another one with a probability of less than
#: one in two to this power; longer hashes would only take more room.
SPARE_BITS = 16


def _hash_mask(ranges: int) -> np.uint64:
    """The leading bits of hashes that tell the n-grams of a corpus apart."""
    bits = min(64, math.ceil(math.log2(ranges * RANGE_BYTES)) + SPARE_BITS)
    return np.uint64((1 << 64) - (1 << (64 - bits)))


def _ngrams(pack: Pack, order: int, mask: np.uint64) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Per document its first word number (and the number of all words), how
    many words of its document stand before each word, and for every length
    the hash of the n-gram that ends in each word (0 where it would reach out
    of the document).
    """
    hashes, firsts, total = [], [], 0
    for _, data, bounds in pack.parts():
        words = arrow_text.split_words(arrow_text.LOWER[data], bounds, arrow_text.BETWEEN_SPACES)
        hashes.append(words.hash)
        firsts.append(words.first[:-1] + total)
        total += len(words.hash)
    word = np.concatenate(hashes)
    first = np.concatenate([*firsts, [total]])
    before = np.arange(total) - np.repeat(first[:-1], np.diff(first))
    found = [arrow_text.mix_bits(word)]
    for n in range(1, order):
        longer = np.zeros(total, np.uint64)
        # The n-gram one shorter that ended a word earlier, and this word.
        longer[1:] = arrow_text.mix_bits(found[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + word[1:])
        found.append(np.where(before >= n, longer, np.uint64(0)))
    return first, before, [grams & mask for grams in found]


def _counted(batch: pa.RecordBatch, row: int, order: int, mask: np.uint64) -> tuple:
    """The distinct n-grams of a pack and their counts."""
    grams = np.concatenate([g[g != 0] for g in _ngrams(unpack(batch, row), order, mask)[2]])
    keys, counts = np.unique(grams, return_counts=True)
    return keys, [counts], None


def _totals(keys: np.ndarray, numbers: list[np.ndarray], _) -> np.ndarray:
    """For each key its count in all packs."""
    order = np.argsort(keys)
    keys, counts = keys[order], numbers[0][order]
    new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    total = np.empty(len(keys), np.int64)
    total[order] = np.repeat(np.add.reduceat(counts, new), np.diff(new, append=len(keys)))
    return total


def score_documents(docs: DataFrame, order: int = 3, discount: float = DISCOUNT, seen: int = SEEN) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (the sum of the words' natural
    log scores) and ``mean_log_score`` of every document.

    ``docs`` needs ``doc_id`` and ``text``.  Words stand between white space,
    A-Z as a-z; n-grams have up to ``order`` words and are counted over all
    documents.  Texts without words have a sum of 0 and no mean.
    Documents that share an id are scored one by one.  Counts are kept by hash,
    which fewer than one n-gram in 65,000 shares with another.
    """
    packs = pack_documents(docs)
    ranges = ranges_for(packs)
    mask = _hash_mask(ranges)
    counted = ask(packs, ranges, lambda batch, row: _counted(batch, row, order, mask), _totals)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pack = unpack(batch, row)
                first, before, grams = _ngrams(pack, order, mask)
                every = np.concatenate(grams)
                ascending = np.argsort(every)
                distinct = np.cumsum(np.diff(every[ascending], prepend=np.uint64(0)) != 0)
                counts = np.empty(len(every), np.int64)  # 0 where there is no n-gram
                counts[ascending] = np.concatenate(([0], answers_of(batch, row)))[distinct]
                held = np.split(counts, len(grams))
                logs, level = np.log(np.maximum(held[0], 1)), np.zeros(len(before), np.int64)
                for n in range(1, order):
                    history = np.concatenate(([1], held[n - 1][:-1]))
                    known = held[n] >= seen
                    logs = np.where(known, np.log(np.maximum(held[n], 1) / np.maximum(history, 1)), logs)
                    level[known] = n
                logs += (np.minimum(before, order - 1) - level) * np.log(discount)
                total = np.concatenate(([0.0], np.cumsum(logs)))
                alone = np.concatenate(([0], np.cumsum(level == 0)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pack.ids, batch["ids"].type.value_type), pa.array(np.diff(first)),
                     pa.array(total[first[1:]] - total[first[:-1]]), pa.array(alone[first[1:]] - alone[first[:-1]])],
                    ["doc_id", "n_words", "log_sum", "n_alone"])
    scored = materialize(counted.mapInArrow(
        score, f"doc_id {kind}, n_words long, log_sum double, n_alone long"))
    # Words scored by their own count are shares of all words.
    n_words = scored.agg(F.sum("n_words")).first()[0] or 1
    total = F.col("log_sum") - F.col("n_alone") * F.log(F.lit(float(max(1, n_words))))
    return scored.select("doc_id", "n_words", total.alias("log_score"),
                         F.try_divide(total, F.col("n_words")).alias("mean_log_score"))
