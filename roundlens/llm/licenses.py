"""Find license notices in documents with an exact set-similarity join.

A text block (a sentence) holds a notice if it has enough of the notice's
distinct words, in any order and among any others.  All words of the notices
are ordered by how often they occur in the whole corpus, the rarest first.  A
block with enough of a notice's words shares one of the first few with it, so
only blocks with such a rare word are looked at (prefix filter), and of these
only blocks with enough words in all (length filter) and after the first one
in common (positional filter).  What remains is counted in full.

The notices are a short list that the caller holds; documents are read twice,
once to count words and once to join, and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roundlens.llm import arrow_text

#: Labels and wording of notices that name or open common licenses.
NOTICES = [
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("reserved", "All rights reserved"),
]
#: Labels and names that count wherever their words follow each other.
NAMES = [("apache", "apache license"), ("gpl", "general public license"), ("mit", "mit license")]

#: Share of a notice's words that a block must have.
PERCENT = 90

FOUND = ("n_words bigint, names array<struct<label: string, start: bigint>>, "
         "notices array<struct<label: string, start: bigint, end: bigint, share: double>>")

_STOP = ~arrow_text.byte_class(".!?")
_SPACE = ~arrow_text.BETWEEN_SPACES


def _hashes(text: str) -> np.ndarray:
    data, bounds = arrow_text.utf8(pa.array([text], pa.string()))
    return arrow_text.split_words(arrow_text.LOWER[data], bounds, arrow_text.ALPHANUMERIC).hash


def _blocks(data: np.ndarray, words: arrow_text.Words) -> np.ndarray:
    """The number of each word's block.  Blocks end with a text, at an empty
    line, and at a full stop, question or exclamation mark before white space.
    """
    after = np.append(data[1:], ord("\n"))
    ends = (_STOP[data] & _SPACE[after]) | ((data == ord("\n")) & (after == ord("\n")))
    return np.cumsum(ends)[words.start] + words.document()


class Notices:
    """The notices as sets of words, each in the order of the whole corpus."""

    def __init__(self, notices: Sequence[tuple[str, str]], percent: int):
        sets = [(label, np.unique(_hashes(text))) for label, text in notices]
        self.labels, self.sets = zip(*((label, s) for label, s in sets if len(s))) if sets else ((), ())
        self.words = np.unique(np.concatenate([np.empty(0, np.uint64), *self.sets]))
        self.size = np.array([len(s) for s in self.sets], np.int64)
        self.needed = -(-self.size * percent // 100)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``words`` occur in notices, and as which of their words."""
        if not len(self.words):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        number = np.searchsorted(self.words, words) % len(self.words)
        at = np.flatnonzero(self.words[number] == words)
        return at, number[at]

    def order(self, counts: np.ndarray) -> None:
        """Rank the words by their counts and list each notice's first ones."""
        self.rank = np.empty(len(counts), np.int64)
        self.rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        self.ranked = [np.sort(self.rank[np.searchsorted(self.words, s)]) for s in self.sets]
        first = [(rank, notice, place) for notice, ranks in enumerate(self.ranked)
                 for place, rank in enumerate(ranks[:self.size[notice] - self.needed[notice] + 1])]
        self.prefix = np.array(sorted(first), np.int64).reshape(-1, 3)

    def join(self, block: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blocks and notices that belong together, with the number of words
        they share, given the blocks' words that occur in notices.
        """
        total = len(self.words)
        key = np.unique(block * total + self.rank[number])
        block, rank = key // total, key % total
        first = np.flatnonzero(np.diff(block, prepend=-1))
        size = np.diff(first, append=len(block))
        place, size = np.arange(len(block)) - np.repeat(first, size), np.repeat(size, size)
        low, high = (np.searchsorted(self.prefix[:, 0], rank, side) for side in ("left", "right"))
        at = np.repeat(np.arange(len(rank)), high - low)
        entry = np.arange(len(at)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)
        _, notice, position = self.prefix[entry].T
        # The first word in common limits how many can follow.
        pair, once = np.unique(block[at] * len(self.sets) + notice, return_index=True)
        at, notice, position = at[once], notice[once], position[once]
        possible = np.minimum(self.size[notice] - position, size[at] - place[at])
        likely = (size[at] >= self.needed[notice]) & (possible >= self.needed[notice])
        block, notice = pair[likely] // len(self.sets), notice[likely]
        wanted = [b * total + self.ranked[n] for b, n in zip(block, notice)]
        shared = np.array([np.count_nonzero(key[np.searchsorted(key, w) % len(key)] == w) for w in wanted], np.int64)
        enough = shared >= self.needed[notice]
        return block[enough], notice[enough], shared[enough]


def _counts(docs: DataFrame, notices: Notices) -> np.ndarray:
    """How often each word of the notices occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(notices.words), np.int64)
        for _, texts in arrow_text.slices(batches, "text"):
            data, bounds = arrow_text.utf8(texts)
            words = arrow_text.split_words(arrow_text.LOWER[data], bounds, arrow_text.ALPHANUMERIC)
            total += np.bincount(notices.find(words.hash)[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    found = np.zeros(len(notices.words), np.int64)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        found[row[0]] = row[1]
    return found


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES,
                  names: Sequence[tuple[str, str]] = NAMES, percent: int = PERCENT) -> DataFrame:
    """Find license notices and names in every document.

    ``docs`` needs ``text``.  Words consist of letters and digits, A-Z as a-z.
    A sentence holds a notice if it has ``percent`` of its distinct words; a
    name occurs wherever its words follow each other.  Returns two structs, so
    no column names can clash: ``doc``, the row as it was, and ``found`` with
    ``n_words``, ``names`` (label and word number) and ``notices`` (label, word
    numbers of the sentence, the end excluded, and the share of the notice's
    words).  Null and empty texts have none.
    """
    wanted = Notices(notices, percent)
    wanted.order(_counts(docs, wanted))
    phrases = [(label, _hashes(text)) for label, text in names]
    kind = pa.struct([("n_words", pa.int64()),
                      ("names", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
                      ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()),
                                                      ("end", pa.int64()), ("share", pa.float64())])))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in arrow_text.slices(batches, "doc.text"):
            data, bounds = arrow_text.utf8(texts)
            words = arrow_text.split_words(arrow_text.LOWER[data], bounds, arrow_text.ALPHANUMERIC)
            document = words.document()
            rows = [{"n_words": n, "names": [], "notices": []} for n in np.diff(words.first).tolist()]
            for label, phrase in phrases:
                starts = len(words.hash) - len(phrase) + 1
                if starts < 1 or not len(phrase):
                    continue
                same = document[:starts] == document[len(phrase) - 1:]
                for k, word in enumerate(phrase):
                    same &= words.hash[k:k + starts] == word
                for at in np.flatnonzero(same):
                    doc = document[at]
                    rows[doc]["names"].append({"label": label, "start": at - words.first[doc]})
            at, number = wanted.find(words.hash)
            if len(at):
                block = _blocks(data, words)
                for b, n, shared in zip(*wanted.join(block[at], number)):
                    start, end = np.searchsorted(block, (b, b + 1))
                    doc = document[start]
                    rows[doc]["notices"].append({
                        "label": wanted.labels[n], "start": start - words.first[doc],
                        "end": end - words.first[doc], "share": shared / wanted.size[n]})
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(rows, kind)], ["doc", "found"])

    seen = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return seen.mapInArrow(find, StructType([seen.schema["doc"], StructField("found", StructType.fromDDL(FOUND))]))


def labels(found: str = "found") -> Column:
    """The distinct labels of all notices and names, sorted."""
    return F.array_sort(F.array_union(f"{found}.names.label", f"{found}.notices.label"))


def score(found: str = "found") -> Column:
    """1 if a license is named, else the best share of a notice, else 0."""
    best = F.coalesce(F.array_max(f"{found}.notices.share"), F.lit(0.0))
    return F.when(F.size(f"{found}.names") > 0, 1.0).otherwise(best)
