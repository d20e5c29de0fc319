"""Find stretches of text that repeat themselves with a fixed period.

A run of period p and at least 4 p words covers four places in a row of the
grid 0, p, 2 p, ...  So for each period only the places of its grid are looked
at, n log n of them in a text of n words, and only where all four words are
equal is the run measured in both directions.

How far two places agree is answered with a difference cover: of every seven
neighbouring places three are sampled, so that from any two places at most six
words on both are sampled at once.  Only the suffixes at sampled places are
sorted; the least common prefix of those between two, looked up in a table of
minima, is how far these agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roundlens.llm import arrow_text

#: Every difference modulo 7 is one of two members.
COVER, CYCLE = (0, 1, 3), 7
_SLOT = np.array([COVER.index(i) if i in COVER else -1 for i in range(CYCLE)])
#: Steps from places i and j (modulo 7) until both are sampled.
_STEPS = np.array([[next(d for d in range(CYCLE) if (i + d) % CYCLE in COVER and (j + d) % CYCLE in COVER)
                    for j in range(CYCLE)] for i in range(CYCLE)])
#: Grid places that are looked at together.
GRID_PLACES = 1 << 21
MIN_WORDS, MIN_REPEATS = 6, 4

FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Agreement:
    """Answers how many words agree from two places on.  ``words`` are numbers
    from 0; a negative one ends a text and agrees with nothing.
    """

    def __init__(self, words: np.ndarray):
        ends = np.flatnonzero(words < 0)
        self.words = np.concatenate((words, np.full(2 * CYCLE, -1)))
        top = int(words.max(initial=0)) + 1
        # Each end gets a number of its own.
        self.words[ends] = top + np.arange(len(ends))
        self.words[len(words):] = top + len(ends) + np.arange(2 * CYCLE)
        place = np.arange(0, len(words) + 1, CYCLE)[:, None] + np.array(COVER)
        self._sort(place.ravel())

    def _sort(self, place: np.ndarray) -> None:
        """Rank the sampled suffixes by their first 7 words, 14, 28 and so on."""
        bits = int(self.words.max()).bit_length()
        per_key = max(1, 63 // bits)
        keys = []
        for first in range(0, CYCLE, per_key):
            key = np.zeros(len(place), np.int64)
            for k in range(first, min(first + per_key, CYCLE)):
                key = (key << bits) | self.words[place + k]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        differs = np.zeros(len(place), bool)
        for key in keys:
            differs[1:] |= np.diff(key[order]) != 0
        levels = []
        while True:
            rank = np.empty(len(place), np.int64)
            rank[order] = np.cumsum(differs)
            levels.append(rank)
            if rank[order[-1]] == len(place) - 1:
                break
            later = len(COVER) << (len(levels) - 1)
            key = rank * (len(place) + 1)
            key[:-later] += rank[later:] + 1
            order = np.argsort(key)
            differs = np.diff(key[order], prepend=key[order[:1]]) != 0
        self.rank = rank
        # Neighbours in the order: skip what is equal, from long to short steps.
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 2, -1, -1):
            equal = levels[level][a] == levels[level][b]
            common[equal] += CYCLE << level
            a[equal] += len(COVER) << level
            b[equal] += len(COVER) << level
        common += self._first_words(place[a], place[b], np.full(len(a), CYCLE))
        self.least = [common.astype(np.int32)]
        while 2 << (len(self.least) - 1) <= len(common):
            half, width = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(half[:-width], half[width:]))

    def _first_words(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many words agree, ``limit`` at most (7 or fewer)."""
        count, going = np.zeros(len(i), np.int64), np.ones(len(i), bool)
        for k in range(int(limit.max(initial=0))):
            going &= (limit > k) & (self.words[i + k] == self.words[j + k])
            count += going
        return count

    def of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words agree from places ``i`` and ``j`` (not equal) on."""
        steps = _STEPS[i % CYCLE, j % CYCLE]
        count = self._first_words(i, j, steps)
        far = np.flatnonzero(count == steps)
        if len(far):
            a, b = (self.rank[p // CYCLE * len(COVER) + _SLOT[p % CYCLE]]
                    for p in (i[far] + steps[far], j[far] + steps[far]))
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                count[far[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return count


def _grid(words: np.ndarray, first: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which four words, a period apart, are equal.
    Texts begin at ``first`` and have ``count`` words.
    """
    most = count // MIN_REPEATS
    text = np.repeat(np.arange(len(count)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    places = (count[text] - 1) // period - (MIN_REPEATS - 2)
    ends = np.cumsum(places)
    start = 0
    while start < len(text):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + GRID_PLACES, "right")))
        n, p = places[start:end], period[start:end]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        p = np.repeat(p, n)
        at = np.repeat(first[text[start:end]], n) + step * p
        for k in range(1, MIN_REPEATS):
            equal = words[at + (k - 1) * p] == words[at + k * p]
            at, p = at[equal], p[equal]
        yield at, p
        start = end


def find_in(words: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs, by start, then period.
    A negative number stands before and after each text.
    """
    # Most texts have no four equal words in such places; leave these out.
    likely = np.zeros(len(first), bool)
    for at, _ in _grid(words, first, count):
        likely[np.searchsorted(first, at, "right") - 1] = True
    found = [np.empty((0, 3), np.int64)]
    if likely.any():
        kept = np.zeros(len(words) + 1, np.int64)
        np.add.at(kept, first[likely] - 1, 1)
        np.add.at(kept, first[likely] + count[likely], -1)
        kept = np.flatnonzero(np.append(np.cumsum(kept)[:-2] > 0, True))
        words, first, count = words[kept], np.searchsorted(kept, first[likely]), count[likely]
        last = len(words) - 1
        ahead, back = Agreement(words), Agreement(words[::-1])
        for at, period in _grid(words, first, count):
            before = back.of(last - at + 1, last - at - period + 1)
            length = before + period + ahead.of(at, at + period)
            long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
            found.append(np.stack([kept[at - before], length, period], 1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also repeats with multiples of its period; the smallest comes first.
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 3
    for batch, texts in arrow_text.slices(batches, "doc.text"):
        data, bounds = arrow_text.utf8(texts)
        words = arrow_text.split_words(data, bounds, arrow_text.BETWEEN_SPACES)
        count = np.diff(words.first)
        document = words.document()
        place = np.arange(len(document)) + document + 1
        numbers = np.full(len(document) + len(count) + 1, -1, np.int64)
        numbers[place] = np.unique(words.hash, return_inverse=True)[1]
        first = words.first[:-1] + np.arange(len(count)) + 1
        runs = find_in(numbers, first, count)
        owner = np.searchsorted(first, runs[:, 0], "right") - 1
        dropped = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(dropped)[place] == 0
        text, begins = arrow_text.join_words(data, words, arrow_text.BETWEEN_SPACES)
        text = text[np.repeat(kept, np.diff(begins))]
        ends = np.cumsum(np.bincount(document[kept], np.diff(begins)[kept], len(count))).astype(np.int64)
        # The space after a text's last word goes.
        texts = [text[a:max(a, b - 1)].tobytes() for a, b in zip(np.append(0, ends[:-1]), ends)]
        fields = [pa.array(v, k) for v, k in zip((runs[:, 0] - first[owner], runs[:, 1], runs[:, 2]), kinds)]
        offsets = np.searchsorted(owner, np.arange(len(count) + 1)).astype(np.int32)
        listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        yield pa.RecordBatch.from_arrays([batch["doc"], listed, pa.array(texts, pa.binary()).cast(pa.string())],
                                         ["doc", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every document.

    ``docs`` needs ``text``; words stand between white space.  A run is a
    stretch of 6 words or more in which words a period apart are equal, with
    the smallest such period, at least four periods long, and which cannot be
    extended.  Returns ``doc``, the row as it was (so no column names can
    clash), ``runs`` (``start``, ``length`` and ``period`` in words, by start,
    then period) and ``collapsed``, the words joined by single spaces without
    those that a run repeats after its first period.  Null and empty texts
    have no runs and collapse to an empty text.
    """
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    schema = StructType([docs.schema["doc"], *StructType.fromDDL(FOUND).fields])
    return docs.mapInArrow(_found, schema)


def strongest(runs: Column | str = "runs") -> Column:
    """The run that repeats its period most often, compared as exact
    fractions; of equal ones the first.  Null if there is none.
    """
    runs = F.col(runs) if isinstance(runs, str) else runs
    better = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.try_element_at(runs, F.lit(1)),
                       lambda best, run: F.when(better(best, run), run).otherwise(best))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents with ``text`` collapsed where it holds a run; texts
    without one stay as they were.
    """
    found = find_runs(docs)
    return found.select(*(F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col("doc.text")).alias(c)
                          if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))
