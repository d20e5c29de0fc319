"""Mine word collocations with a weighted de Bruijn graph.

Edges of the graph are runs of ``order`` words, nodes the runs one word
shorter that neighbouring edges share.  Only edges are counted in the texts.
The count of a node is what flows out of it along its edges, plus the places
where a piece of text ends in it, and the same holds again for ever shorter
phrases down to single words and to the number of all words.  A node most of
whose flow runs through one edge is compacted into that longer phrase.

Every step is a grouped sum that each task begins on its own rows, so neither
a frequent word nor a passage with many copies gathers in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundlens.llm import arrow_text
from roundlens.session import materialize

#: Where a piece of text ends; phrases do not cross these.
PIECE_ENDS = ".,;:!?\n\v\f\r"
IN_WORD = arrow_text.byte_class(" \t" + PIECE_ENDS)
ENDS_PIECE = ~arrow_text.byte_class(PIECE_ENDS)
NO_LANGUAGE = "und"
#: Size of the filter that is sent to all tasks.  If a corpus has too many
#: frequent phrases for it, more rare ones are counted; results stay the same.
FILTER_BITS = 1 << 27


def _strings(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The parts of ``text`` between the given places."""
    ends = np.cumsum(end - start)
    place = np.arange(ends[-1]) + np.repeat(end - ends, end - start)
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(text[place])])


@dataclass
class Runs:
    """The words of some texts, and how far runs of words reach from each."""

    langs: pa.DictionaryArray
    lang: np.ndarray  # of each word, as a number in ``langs``
    data: np.ndarray
    words: arrow_text.Words
    left: np.ndarray  # words from here to the end of the piece

    def hashes(self, size: int) -> np.ndarray:
        """A hash of the run of ``size`` words that begins at each word, or of
        fewer where the piece ends.
        """
        langs = [zlib.crc32(lang.encode()) for lang in self.langs.dictionary.to_pylist()]
        total = np.array(langs, np.uint64)[self.lang]
        for k in range(size):
            word = np.zeros(len(total), np.uint64)
            word[:len(total) - k] = np.where(self.left[:len(total) - k] > k, self.words.hash[k:], np.uint64(0))
            total = arrow_text.mix_bits(total * np.uint64(0x9E3779B97F4A7C15) + word)
        return total


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Runs]:
    for batch, column in arrow_text.slices(batches, "text"):
        data, bounds = arrow_text.utf8(column)
        data = arrow_text.LOWER[data]
        words = arrow_text.split_words(data, bounds, IN_WORD)
        if not len(words.start):
            continue
        document = words.document()
        piece = np.cumsum(ENDS_PIECE[data])[words.start] + document
        last = np.flatnonzero(np.diff(piece, append=-1)) + 1
        left = np.repeat(last, np.diff(last, prepend=0)) - np.arange(len(piece))
        langs = pc.fill_null(batch["lang"], NO_LANGUAGE).dictionary_encode()
        yield Runs(langs, langs.indices.to_numpy()[document], data, words, left)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key first occurs, and how often."""
    ascending = np.argsort(keys)
    new = np.flatnonzero(np.diff(keys[ascending], prepend=~keys[ascending[:1]]))
    return ascending[new], np.diff(new, append=len(keys))


def _frequent_nodes(docs: DataFrame, size: int, min_count: int) -> np.ndarray:
    """A bit for the hash of every run of ``size`` words that occurs
    ``min_count`` times or more.  Rare runs may share a bit with frequent ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches):
            keys = runs.hashes(size)[runs.left >= size] >> np.uint64(1)
            if len(keys):
                first, n = _counted(keys)
                yield pa.RecordBatch.from_arrays([pa.array(keys[first].astype(np.int64)), pa.array(n)], ["key", "n"])

    nodes = docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    place = F.col("key") % FILTER_BITS
    held = (nodes.where(F.col("n") >= min_count).groupBy((place / 8).cast("int").alias("byte"))
            .agg(F.bit_or(F.pow(F.lit(2), place % 8).cast("int")).alias("bits")).toArrow())
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    found[held["byte"].to_numpy()] = held["bits"].to_numpy()
    return found


def _edges(docs: DataFrame, order: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: for every word of a piece the phrase of
    ``order`` words that begins there, or of fewer where the piece ends.  An
    edge at a rare node is too rare to report; it is cut back to its first
    node, and that one, if rare, by another word.
    """
    size = order - 1
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_nodes(docs, size, min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches):
            place = (runs.hashes(size) >> np.uint64(1)) % np.uint64(FILTER_BITS)
            known = (frequent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            reach = np.where(known, size + np.append(known[1:], False), max(1, size - 1))
            runs.left = np.minimum(runs.left, reach)
            first, n = _counted(runs.hashes(order))
            text, begins = arrow_text.join_words(runs.data, runs.words, IN_WORD)
            yield pa.RecordBatch.from_arrays(
                [runs.langs.dictionary.take(pa.array(runs.lang[first])),
                 _strings(text, begins[first], begins[first + runs.left[first]] - 1), pa.array(n)],
                ["lang", "phrase", "n"])

    return docs.mapInArrow(count, "lang string, phrase string, n long")


def phrase_counts(docs: DataFrame, order: int = 3, min_count: int = 10) -> DataFrame:
    """``lang``, ``phrase`` and ``n``, the number of all its occurrences, for
    phrases of up to ``order`` words that occur ``min_count`` times or more.
    The empty phrase has the number of all words.
    """
    counts = _edges(docs.select("lang", "text"), order, min_count).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    for length in range(order - 1, -1, -1):
        # Phrases of up to length + 1 words flow into the node they begin with.
        node = F.substring_index("phrase", " ", length) if length else F.lit("")
        kept = F.when((F.col("phrase") != node) & (F.col("n") >= min_count), F.array(node, F.col("phrase")))
        kept = kept.otherwise(F.array(node))
        if length < order - 1:
            longer = F.col("phrase") != F.substring_index("phrase", " ", length + 1)
            kept = F.when(longer, F.array("phrase")).otherwise(kept)
        counts = (counts.select("lang", "n", F.explode(kept).alias("phrase"))
                  .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    return counts


def _n_words(phrase: Column | str) -> Column:
    return F.size(F.split(phrase, " "))


def _part(start: Column, length: Column) -> Column:
    """``length`` words of ``phrase`` from word number ``start`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _weakest_cuts(counts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` with ``score``, ``l`` and ``r`` at the cut where the two
    parts, counts ``l`` and ``r``, hold together least.
    """
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), _n_words("phrase") - 1)).alias("cut"))
    parts = cuts.select("*", _part(F.lit(1), F.col("cut")).alias("head"),
                        _part(F.col("cut") + 1, _n_words("phrase") - F.col("cut")).alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    wide = {name: F.col(name).cast("decimal(19,0)") for name in "alr"}
    scores = parts.withColumns({f"wide_{name}": column for name, column in wide.items()}).withColumn(
        "score", F.expr("(1000000 * wide_a * wide_a) div (wide_l * wide_r)"))
    return (scores.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
            .select("lang", "phrase", "a", "weakest.score", "weakest.l", "weakest.r"))


def collocations(docs: DataFrame, order: int = 3, min_count: int = 10, contained_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``order`` words of each language whose
    words occur together far more often than their counts suggest.

    ``docs`` needs ``lang`` (null: ``und``) and ``text``; a text that is null
    or empty has no words, and repeated documents count each time.  A-Z are
    read as a-z, words stand between blanks and tabs, and phrases do not cross
    punctuation or line ends.  A phrase is scored a * a / (l * r) in
    millionths, where ``a`` is its count and ``l`` and ``r`` are those of its
    two parts, cut where that is least.  A phrase is compacted into a longer
    one that makes up ``contained_percent`` of its occurrences.  Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``; ties are broken by count, then phrase.
    """
    counts = materialize(phrase_counts(docs, order, min_count))
    phrases = counts.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"))
    # Every shorter phrase inside a longer one, by its first word and length.
    size = _n_words("phrase")
    inner = phrases.where(size > 2).select(
        "lang", "a", "phrase", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.select("lang", "a", "phrase", "length",
                         F.explode(F.sequence(F.lit(1), _n_words("phrase") - F.col("length") + 1)).alias("first"))
    longest = (inner.select("lang", "a", _part(F.col("first"), F.col("length")).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    alone = (phrases.join(longest, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a")))
             .drop("longer"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (_weakest_cuts(counts, alone).withColumn("rank", F.row_number().over(best_first).cast("long"))
              .where(F.col("rank") <= top))
    totals = counts.where(F.col("phrase") == "").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
