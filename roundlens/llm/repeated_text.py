"""Remove passages that an earlier document already has.

A passage of 50 bytes is a repeat if it also starts in a document with a
smaller id.  Matches are found in three steps:

1. Every passage is filed under its anchor, the smallest hash of the short
   strings in it, so equal passages are filed together wherever they stand.
   Neighbouring passages mostly share their anchor and form a piece.
2. Equal pieces are runs of one text: all but the earliest are repeats, and
   only the earliest is kept for the index.
3. Pieces that share an anchor but differ are gathered by anchor.  Their text
   is sorted once, as a suffix array.  In it equal passages are neighbours,
   and all but those with the smallest id are marked.

A line that many documents have amid text of their own gives its anchors a
different piece in each of them.  Such crowded anchors are found beforehand.
Their pieces are cut into single passages, each filed under its own hash, so
equal ones meet in step 2 and no task has to hold all pieces of an anchor.

Only differing pieces travel as text, and a piece that many documents share
travels once per pack of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.llm.arrow_text import mix_bits
from roundlens.llm.packs import RANGE_BYTES, Pack, answers_of, ask, pack_documents, ranges_for, unpack

LENGTH = 50
ANCHOR = 20
#: Passages in a piece, at most: their marks fit into one number.
PIECE = 62
#: One in so many different pieces is counted to find crowded anchors, which
#: have at least ``CROWD`` counted ones.
COUNTED = 64
CROWD = 64
#: Crowded anchors that are told to all tasks, the fullest first.
MOST_CROWDED = 100_000

_DRAW = np.random.default_rng(50)
_BYTE = _DRAW.integers(0, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``total`` and ``down``: ``(total[b] - total[a]) * down[a]`` is a hash of
    the bytes from ``a`` to ``b``.
    """
    reach = 1 << len(data).bit_length()
    up, down = _powers(_BASE, reach), _powers(pow(_BASE, -1, 2 ** 64), reach)
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[:len(data)], dtype=np.uint64))), down


@dataclass
class Pieces:
    start: np.ndarray  # byte in the pack where the first passage begins
    passages: np.ndarray
    document: np.ndarray
    anchor: np.ndarray
    content: np.ndarray  # hash of all bytes


def find_pieces(pack: Pack, usable: np.ndarray, crowded: np.ndarray) -> Pieces:
    """Cut all passages of the usable documents into pieces, those of the
    ``crowded`` anchors (in ascending order) into single passages.
    """
    found = [[], [], [], [], []]
    for first, data, bounds in pack.parts():
        size = len(data)
        if size < LENGTH:
            continue
        total, down = _running_hash(data)
        least = mix_bits((total[ANCHOR:] - total[:-ANCHOR]) * down[:size - ANCHOR + 1])
        # The minimum over all short strings of a passage, by doubling windows.
        window, width = 1, LENGTH - ANCHOR + 1
        while window < width:
            step = min(window, width - window)
            least = np.minimum(least[:-step], least[step:])
            window += step
        owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
        inside = (owner[:size - LENGTH + 1] == owner[LENGTH - 1:]) & usable[first + owner[:size - LENGTH + 1]]
        changes = np.concatenate(([True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
                                  | (owner[1:len(inside)] != owner[:len(inside) - 1])))
        start = np.flatnonzero(changes)
        count = np.diff(start, append=len(inside))
        start, count = start[inside[start]], count[inside[start]]
        parts = -(-count // PIECE)
        if len(parts) and parts.max() > 1:  # the same string over and over
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start = np.repeat(start, parts) + nth * PIECE
            count = np.minimum(np.repeat(count, parts) - nth * PIECE, PIECE)
        content = mix_bits((total[start + count + LENGTH - 1] - total[start]) * down[start] + count.astype(np.uint64))
        # Minima are small numbers; mixed again, they spread over all ranges of keys.
        anchor = mix_bits(least[start])
        if len(crowded):
            single = crowded[np.minimum(np.searchsorted(crowded, anchor), len(crowded) - 1)] == anchor
            n = count[single]
            at = np.repeat(start[single] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            alone = mix_bits((total[at + LENGTH] - total[at]) * down[at] + np.uint64(1))
            own = mix_bits(alone ^ np.repeat(anchor[single], n))
            start, count = np.append(start[~single], at), np.append(count[~single], np.ones(len(at), np.int64))
            content, anchor = np.append(content[~single], alone), np.append(anchor[~single], own)
        for column, values in zip(found, (start + pack.bounds[first], count, owner[start] + first, anchor, content)):
            column.append(values)
    kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint64)
    return Pieces(*(np.concatenate([np.empty(0, k), *c]).astype(k) for k, c in zip(kinds, found)))


def crowded_anchors(packs: DataFrame) -> np.ndarray:
    """Anchors with very many different pieces, in ascending order.

    Which ones are found decides only how their pieces are compared.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pack = unpack(batch, row)
                pieces = find_pieces(pack, _ids(pack)[1], np.empty(0, np.uint64))
                counted = pieces.content % np.uint64(COUNTED) == 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[counted].view(np.int64)) for x in (pieces.anchor, pieces.content)],
                    ["anchor", "content"])

    found = (packs.mapInArrow(count, "anchor long, content long").distinct().groupBy("anchor").count()
             .where(F.col("count") >= CROWD).orderBy(F.desc("count")).limit(MOST_CROWDED).collect())
    return np.sort(np.array([r.anchor for r in found], np.int64).view(np.uint64))


def _earliest(pieces: Pieces, ids: np.ndarray, coarse: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pieces by anchor, content and document id, and which of
    them come first among equals.
    """
    filed = pieces.anchor & ~coarse
    order = np.lexsort((pieces.start, ids[pieces.document], pieces.content, filed))
    same = (np.diff(filed[order]) == 0) & (np.diff(pieces.content[order]) == 0)
    return order, np.concatenate(([True], ~same))[:len(order)]


def _compare(anchor: np.ndarray, numbers: list[np.ndarray], _) -> np.ndarray:
    """For the earliest of a pack's equal pieces: 1 if another pack has it in
    an earlier document, 2 if its anchor also has other pieces, else 0.
    """
    content, ids = numbers
    order = np.lexsort((ids, content, anchor))
    a, c, i = anchor[order], content[order], ids[order]
    new_anchor = np.concatenate(([True], a[1:] != a[:-1]))
    new = new_anchor | np.concatenate(([True], c[1:] != c[:-1]))
    first = np.repeat(i[new], np.diff(np.flatnonzero(new), append=len(i)))
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_anchor))
    several = np.repeat(kinds, np.diff(np.flatnonzero(new_anchor), append=len(i))) > 1
    found = np.empty(len(order), np.int64)
    found[order] = np.where(i > first, 1, np.where(several, 2, 0))
    return found


def sorted_contexts(text: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All places of ``text``, sorted by the next ``length`` symbols, and which
    of them, in that order, differ in these from the place before.

    ``text`` holds numbers below 512; symbols of different groups differ.
    As many symbols as fit beside the group are compared at first, then twice
    as many each time.
    """
    size, done = len(text), (64 - int(group.max(initial=0)).bit_length()) // 9
    padded = np.concatenate((text, np.zeros(done, text.dtype))).astype(np.uint64)
    key = group.astype(np.uint64)
    for k in range(done):
        key = (key << np.uint64(9)) | padded[k:k + size]
    while True:
        order = np.argsort(key)
        new = np.diff(key[order], prepend=~key[order[:1]]) != 0
        if done >= length:
            return order, new
        rank = np.zeros(size + length, np.uint64)
        rank[order] = np.cumsum(new)
        step = min(done, length - done)
        key = (rank[:size] << np.uint64(32)) | rank[step:step + size]
        done += step


class RunIndex:
    """A run-length compressed Burrows-Wheeler transform.

    Places of the text are sorted by what follows; the transform lists what
    stands before each.  It is kept as runs of equal symbols, with the places
    in the text of each run's first and last row, and a table that tells a
    row's run at once.  It finds how much of other texts stands in this one.
    """

    def __init__(self, text: np.ndarray, group: np.ndarray):
        self.text, self.size = np.concatenate((text, np.zeros(LENGTH, text.dtype))), len(text)
        order, _ = sorted_contexts(text, group, LENGTH)
        before = (group * 512 + text)[order - 1]
        self.head = np.flatnonzero(np.diff(before, prepend=-1))
        self.length = np.diff(self.head, append=self.size)
        self.run_of = np.repeat(np.arange(len(self.head), dtype=np.int32), self.length)
        self.symbol = before[self.head]
        self.first, self.last = order[self.head], order[self.head + self.length - 1]
        self.by_symbol = np.argsort(self.symbol * self.size + self.head)
        self.keys = (self.symbol * self.size + self.head)[self.by_symbol]
        # Rows that begin with a symbol stand in the order of the rows it precedes.
        held = self.length[self.by_symbol]
        self.target = np.empty(len(held), np.int64)
        self.target[self.by_symbol] = np.cumsum(held) - held

    def common(self, other: np.ndarray, at: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Symbols that ``other`` from ``at`` shares with the text from ``place``."""
        span = np.arange(LENGTH)
        differs = other[at[:, None] + span] != self.text[place[:, None] + span]
        return np.where(differs.any(axis=1), differs.argmax(axis=1), LENGTH)

    def extend(self, row: np.ndarray, matched: np.ndarray, symbol: np.ndarray, other: np.ndarray,
               at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics one symbol further left.

        Each text in ``other`` shares ``matched`` symbols, from ``at`` on, with
        ``row``.  Where another symbol stands before that row, the match goes
        on from the nearest run of the right symbol, above or below.
        """
        run = self.run_of[row]
        new_row, new_matched = self.target[run] + row - self.head[run], matched + 1
        lost = np.flatnonzero(self.symbol[run] != symbol)
        if len(lost):
            below = np.searchsorted(self.keys, symbol[lost] * self.size + row[lost])
            best = np.full(len(lost), -1)
            for place, end in ((below, False), (below - 1, True)):
                near = self.by_symbol[np.clip(place, 0, len(self.keys) - 1)]
                fits = (place >= 0) & (place < len(self.keys)) & (self.symbol[near] == symbol[lost])
                shared = np.where(fits, self.common(other, at[lost], (self.last if end else self.first)[near]), -1)
                better = shared > best
                best[better] = shared[better]
                row_there = self.target[near] + (self.length[near] - 1 if end else 0)
                new_row[lost[better]] = row_there[better]
            new_row[lost[best < 0]] = 0
            new_matched[lost] = best + 1
        return new_row, np.minimum(new_matched, LENGTH)


def mark_repeats(anchor: np.ndarray, ids: np.ndarray, text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each piece a number whose bits tell which of its passages also
    stand in a piece with a smaller id and the same anchor.

    Passages whose hash occurs once are left out.  The text of the others gets
    one suffix array, in which equal passages are neighbours.
    """
    marks, count = np.zeros(len(lengths), np.int64), lengths - LENGTH + 1
    piece = np.repeat(np.arange(len(count)), count)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    at = (np.cumsum(lengths) - lengths)[piece] + offset
    total, down = _running_hash(text)
    content = mix_bits((total[at + LENGTH] - total[at]) * down[at]) ^ anchor[piece]
    order = np.argsort(content)
    same = np.diff(content[order]) == 0
    again = np.sort(order[np.append(same, False) | np.insert(same, 0, False)]) if len(order) else order
    if not len(again):
        return marks
    piece, offset, at = piece[again], offset[again], at[again]
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, at, 1)
    np.add.at(change, at + LENGTH, -1)
    needed = np.cumsum(change[:-1]) > 0
    order, new = sorted_contexts(text[needed], np.zeros(np.count_nonzero(needed), np.uint8), LENGTH)
    block = np.empty(len(order), np.int64)
    block[order] = np.cumsum(new) - 1
    block = block[(np.cumsum(needed) - 1)[at]]
    least = np.full(len(order), np.iinfo(np.int64).max)
    np.minimum.at(least, block, ids[piece])
    hit = ids[piece] > least[block]
    np.bitwise_or.at(marks, piece[hit], np.int64(1) << offset[hit])
    return marks


def _ids(pack: Pack) -> tuple[np.ndarray, np.ndarray]:
    """Document ids, and which are not null."""
    return (np.array([i if i is not None else 0 for i in pack.ids], np.int64),
            np.array([i is not None for i in pack.ids], bool))


def repeats(packs: DataFrame, coarse: int, crowded: np.ndarray) -> DataFrame:
    """``packs`` with what is known of each of its earliest pieces (``known``)
    and the marks of those that were compared as text (``marks``).
    """
    coarse = np.uint64(coarse)

    def file_pieces(batch: pa.RecordBatch, row: int) -> tuple:
        pack = unpack(batch, row)
        ids, usable = _ids(pack)
        pieces = find_pieces(pack, usable, crowded)
        order, new = _earliest(pieces, ids, coarse)
        first = order[new]
        return (pieces.anchor[first] & ~coarse,
                [pieces.content[first].view(np.int64), ids[pieces.document[first]]], None)

    def send_text(batch: pa.RecordBatch, row: int) -> tuple:
        pack = unpack(batch, row)
        ids, usable = _ids(pack)
        pieces = find_pieces(pack, usable, crowded)
        order, new = _earliest(pieces, ids, coarse)
        sent = order[new][answers_of(batch, row, "known") == 2]
        length = pieces.passages[sent] + LENGTH - 1
        at = np.repeat(pieces.start[sent] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        return pieces.anchor[sent] & ~coarse, [ids[pieces.document[sent]]], (pack.data[at], length)

    ranges = ranges_for(packs)
    known = ask(packs, ranges, file_pieces, _compare, "known")
    return ask(known, ranges, send_text,
               lambda anchor, numbers, pieces: mark_repeats(anchor, numbers[0], *pieces), "marks")


def _removed(batch: pa.RecordBatch, row: int, coarse: np.uint64, crowded: np.ndarray) -> tuple[Pack, np.ndarray]:
    """A pack and which of its bytes are repeats."""
    pack = unpack(batch, row)
    ids, usable = _ids(pack)
    pieces = find_pieces(pack, usable, crowded)
    order, new = _earliest(pieces, ids, coarse)
    known = answers_of(batch, row, "known")
    marks = np.zeros(len(known), np.int64)
    marks[known == 2] = answers_of(batch, row, "marks")
    nth = np.cumsum(new) - 1
    first = order[new]
    # Equal pieces of later documents are repeats as a whole.
    later = ids[pieces.document[order]] > ids[pieces.document[first]][nth]
    whole = later | (known[nth] == 1)
    change = np.zeros(len(pack.data) + 1, np.int32)
    gone = order[whole]
    np.add.at(change, pieces.start[gone], 1)
    np.add.at(change, pieces.start[gone] + pieces.passages[gone] + LENGTH - 1, -1)
    rest = ~whole & (marks[nth] != 0)
    for bit in range(PIECE):
        at = pieces.start[order[rest][(marks[nth[rest]] >> bit) & 1 == 1]] + bit
        np.add.at(change, at, 1)
        np.add.at(change, at + LENGTH, -1)
    return pack, np.cumsum(change, dtype=np.int32)[:-1] > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text`` (as bytes), ``n_bytes`` of the whole text, ``n_removed``
    and ``n_spans``, the number of stretches that were removed.

    ``docs`` needs ``doc_id``, a whole number, and ``text``.  Every byte goes
    that lies in a 50-byte passage which also starts in a document with a
    smaller id, as the documents were before.  Passages do not cross
    documents.  Null texts are empty.  Documents without an id, and several
    with the same id, do not count as earlier ones; those without an id stay
    as they are.
    """
    packs = pack_documents(docs)
    # Anchors are filed by so many leading bits that few fall together by chance.
    bits = min(64, math.ceil(math.log2(ranges_for(packs) * RANGE_BYTES)) + 12)
    coarse = (1 << (64 - bits)) - 1
    crowded = crowded_anchors(packs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pack, gone = _removed(batch, row, np.uint64(coarse), crowded)
                before = np.concatenate(([False], gone[:-1]))
                before[pack.bounds[:-1][np.diff(pack.bounds) > 0]] = False
                removed, spans = (np.diff(np.searchsorted(np.flatnonzero(x), pack.bounds))
                                  for x in (gone, gone & ~before))
                kept = [pack.data[a:b][~gone[a:b]].tobytes() for a, b in zip(pack.bounds, pack.bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pack.ids, batch["ids"].type.value_type), pa.array(kept, pa.binary()),
                     pa.array(np.diff(pack.bounds)), pa.array(removed), pa.array(spans)],
                    ["doc_id", "text", "n_bytes", "n_removed", "n_spans"])

    return repeats(packs, coarse, crowded).mapInArrow(
        cut, f"doc_id {kind}, text binary, n_bytes long, n_removed long, n_spans long")
