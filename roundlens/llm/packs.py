"""Ask a question about billions of short strings without a row for each.

Documents are packed, some megabytes of text to a row.  A pack's distinct keys
(hashes of n-grams or text pieces) are dealt out by ranges of their values, one
row per range.  Whoever holds a range sees that range's keys of all packs, so
it can count or compare them, and sends one answer per key back.  Answers
arrive in the order of the sorted keys.  Keys are made distinct before they
are dealt out, so a frequent one is sent once per pack.

Where there are more ranges than a pack may send rows to, keys are dealt in
steps: first by coarse ranges, whose rows are gathered to bundles of a pack's
size, and from there by finer ones.  So the rows grow in proportion to the text.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.llm import arrow_text
from roundlens.session import fresh_dir

PACK_BYTES = 4 << 20
#: Text of a pack that is worked on at a time.
PART_BYTES = 1 << 19
#: Text whose keys one range is meant to hold.
RANGE_BYTES = 8 << 20
#: Ranges that a pack deals its keys to at once, at most.
MAX_FAN = 4096


def squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, with their size in front.  First bytes go
    together, then second bytes and so on, since high ones are mostly alike.
    """
    raw = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unsqueeze(held: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(held[:8], "little")
    raw = np.frombuffer(pa.decompress(held[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


@dataclass
class Pack:
    ids: list
    data: np.ndarray  # all texts as UTF-8
    bounds: np.ndarray

    def parts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Some documents at a time: the first one's number, texts and bounds."""
        start = 0
        while start < len(self.ids):
            end = int(np.searchsorted(self.bounds, self.bounds[start] + PART_BYTES, "right")) - 1
            end = min(max(end, start + 1), len(self.ids))
            a, b = self.bounds[start], self.bounds[end]
            yield start, self.data[a:b], self.bounds[start:end + 1] - a
            start = end


def pack_documents(docs: DataFrame) -> DataFrame:
    """``pack``, the ``ids`` and byte ``sizes`` of its documents, and their
    compressed ``body``.  Written to the shared folder, so that all later steps
    see the same packs.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, texts, held = [], [], [], 0

        def row():
            body = squeeze(np.concatenate(texts))
            return pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65]), pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
                 pa.array([body], pa.binary()), pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type))],
                ["pack", "sizes", "body", "ids"])

        for batch, column in arrow_text.slices(batches, "text"):
            data, bounds = arrow_text.utf8(column)
            ids.append(batch["doc_id"])
            sizes.append(np.diff(bounds))
            texts.append(data)
            held += len(data)
            if held >= PACK_BYTES:
                yield row()
                ids, sizes, texts, held = [], [], [], 0
        if ids:
            yield row()

    path = fresh_dir(docs.sparkSession, "packs")
    (docs.select("doc_id", "text").mapInArrow(packed, f"pack long, sizes array<long>, body binary, ids array<{kind}>")
     .write.option("compression", "none").parquet(path))
    return docs.sparkSession.read.parquet(path)


def unpack(batch: pa.RecordBatch, row: int) -> Pack:
    sizes = batch["sizes"][row].values.to_numpy()
    return Pack(batch["ids"][row].as_py(), unsqueeze(batch["body"][row].as_py(), np.uint8),
                np.concatenate(([0], np.cumsum(sizes))))


def ranges_for(packs: DataFrame) -> int:
    """A number of key ranges that grows with the text."""
    size = packs.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    return max(1, math.ceil(size / RANGE_BYTES))


def deal(packs: DataFrame, ranges: int, width: int, question: Callable) -> DataFrame:
    """The keys that ``question`` finds in each pack, a row for each stretch of
    ``width`` neighbouring ranges that has any.
    """
    columns = ["pack", "range", "keys", "numbers", "text", "lengths"]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                key, numbers, pieces = question(batch, row)
                data, lengths = pieces or (np.empty(0, np.uint8), np.zeros(len(key), np.int64))
                place = ((key >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)) // np.uint64(width)
                full, starts = np.unique(place, return_index=True)
                part = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(key)])]
                ends = np.concatenate(([0], np.cumsum(lengths)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["pack"][row].as_py()] * len(full), pa.int64()), pa.array(full.astype(np.int32)),
                     pa.array([squeeze(np.diff(key[p], prepend=np.uint64(0))) for p in part], pa.binary()),
                     pa.array([[squeeze(n[p].astype(np.int64)) for n in numbers] for p in part], pa.list_(pa.binary())),
                     pa.array([squeeze(data[ends[p.start]:ends[p.stop]]) for p in part], pa.binary()),
                     pa.array([squeeze(lengths[p].astype(np.int64)) for p in part], pa.binary())], columns)

    return packs.mapInArrow(dealt, "pack long, range int, keys binary, numbers array<binary>, text binary, "
                                   "lengths binary")


def _together(rows: dict[str, list]) -> tuple[list[np.ndarray], list[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Dealt rows as arrays again: the keys of each, and all numbers and text."""
    keys = [np.cumsum(unsqueeze(x, np.uint64), dtype=np.uint64) for x in rows["keys"]]
    numbers = [np.concatenate([unsqueeze(x, np.int64) for x in column]) for column in zip(*rows["numbers"])]
    text, lengths = (np.concatenate([unsqueeze(x, kind) for x in rows[column]])
                     for column, kind in (("text", np.uint8), ("lengths", np.int64)))
    return keys, numbers, (text, lengths)


def _bundled(batch: pa.RecordBatch, row: int) -> tuple:
    """The question of a bundle: those of its rows, in the order of their keys."""
    keys, numbers, (text, lengths) = _together(_columns(batch, row))
    order = np.argsort(np.concatenate(keys), kind="stable")
    length = lengths[order]
    start = (np.cumsum(lengths) - lengths)[order]
    at = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())
    return np.concatenate(keys)[order], [n[order] for n in numbers], (text[at], length)


def _columns(batch: pa.RecordBatch, row: int) -> dict[str, list]:
    rows = batch["rows"][row].values
    return {rows.type.field(i).name: column.to_pylist() for i, column in enumerate(rows.flatten())}


def _hand_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The answers to a bundle, as answers to the rows that it was made of."""
    for batch in batches:
        for row in range(batch.num_rows):
            rows = _columns(batch, row)
            keys = [np.cumsum(unsqueeze(x, np.uint64), dtype=np.uint64) for x in rows["keys"]]
            cuts = np.cumsum([0, *map(len, keys)])
            found = np.empty(cuts[-1], np.int64)
            found[np.argsort(np.concatenate(keys), kind="stable")] = answers_of(batch, row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["pack"], pa.int64()), pa.array([batch["range"][row].as_py()] * len(keys), pa.int32()),
                 pa.array([squeeze(found[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["pack", "range", "answers"])


def ask(packs: DataFrame, ranges: int, question: Callable, answer: Callable[..., np.ndarray],
        name: str = "answers") -> DataFrame:
    """``packs`` with a column ``name`` that holds a number for each key.

    ``question`` gets a batch and a row number and returns the pack's keys in
    ascending order, arrays of numbers for them, and a piece of text for each
    (all bytes, and the pieces' lengths) or None.  ``answer`` gets the same
    from all packs for one range of keys, in no order, and returns a number
    for each key.
    """
    steps = 1
    while MAX_FAN ** steps < ranges:
        steps += 1
    fan = math.ceil(ranges ** (1 / steps))
    sources = packs.count() if steps > 1 else 0
    return _ask(packs, ranges, fan, steps, sources, question, answer, name)


def _ask(packs: DataFrame, ranges: int, fan: int, steps: int, sources: int, question: Callable,
         answer: Callable[..., np.ndarray], name: str) -> DataFrame:
    """``ask`` in so many steps, where about ``sources`` packs have keys in a range."""

    def meet(table: pa.Table) -> pa.Table:
        keys, numbers, pieces = _together({c: table[c].to_pylist() for c in table.column_names})
        found = answer(np.concatenate(keys), numbers, pieces).astype(np.int64)
        cuts = np.cumsum([0, *map(len, keys)])
        return table.select(["pack", "range"]).append_column(
            "answers", pa.array([squeeze(found[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()))

    answered = "pack long, range int, answers binary"
    dealt = deal(packs, ranges, fan ** (steps - 1), question)
    if steps == 1:
        answers = dealt.groupBy("range").applyInArrow(meet, answered)
    else:
        slots = math.ceil(sources / fan)
        slot = F.pmod(F.xxhash64("pack"), F.lit(slots))
        # Written once, since the order of the rows in a bundle must not change.
        path = fresh_dir(packs.sparkSession, "bundles")
        (dealt.groupBy("range", slot.alias("slot"))
         .agg(F.collect_list(F.struct("pack", "keys", "numbers", "text", "lengths")).alias("rows"))
         .select((F.col("range") * F.lit(slots).cast("long") + F.col("slot")).alias("pack"), "range", "rows")
         .write.option("compression", "none").parquet(path))
        bundles = packs.sparkSession.read.parquet(path)
        answers = (_ask(bundles, ranges, fan, steps - 1, slots, _bundled, answer, "answers")
                   .mapInArrow(_hand_back, answered))
    found = answers.groupBy("pack").agg(F.sort_array(F.collect_list(F.struct("range", "answers"))).alias("found"))
    return packs.join(found.select("pack", F.col("found.answers").alias(name)), "pack", "left")


def answers_of(batch: pa.RecordBatch, row: int, name: str = "answers") -> np.ndarray:
    """The answers to a pack's keys, in the order of the keys."""
    held = batch[name][row].as_py()
    return np.concatenate([unsqueeze(x, np.int64) for x in held]) if held else np.empty(0, np.int64)
