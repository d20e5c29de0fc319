"""Find and remove benchmark passages in training documents.

The benchmark's word windows are hashed into a set that travels with every
task; documents are scanned window by window, and every hash hit is compared
word for word.  The benchmark is a query set of bounded size: the set holds at
most ``MAX_SET_BYTES`` of benchmark text, and a larger benchmark is scanned for
in several passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roundlens.llm import arrow_text
from roundlens.session import materialize

MAX_SET_BYTES = 16 << 20

FOUND = "n_words bigint, hits array<struct<start: int, end: int>>, items array<string>"


class WindowSet:
    """Normalised word windows, by length, with the items they come from.

    The benchmark's words are kept once, as text; a window is a hash, a place
    in that text and a list of item numbers, all in arrays.  Together they take
    some 4 times the size of usual prose, and 13 times that of one-letter words.
    """

    def __init__(self, items: pa.Table, size: int):
        self.names = items["item_id"].combine_chunks()
        self.filter = np.zeros(1 << 22, bool)
        texts, done, held, row = [], 0, defaultdict(list), 0
        for batch, part in arrow_text.slices(iter(items.to_batches()), "text"):
            data, bounds = arrow_text.utf8(part)
            data = arrow_text.LOWER[data]
            words = arrow_text.split_words(data, bounds, arrow_text.ALPHANUMERIC)
            text, begins = arrow_text.join_words(data, words, arrow_text.ALPHANUMERIC)
            count = np.diff(words.first)
            for length in np.unique(np.minimum(count[count > 0], size)):
                hashes, document, at = _windows(words, int(length))
                own = np.minimum(count, size)[document] == length
                at = at[own]
                held[int(length)].append((hashes[own], begins[at] + done, begins[at + length] - 1 + done,
                                          document[own] + row))
            texts.append(text)
            done, row = done + len(text), row + batch.num_rows
        self.data = np.concatenate(texts).tobytes() if texts else b""
        self.windows = {length: self._distinct(*map(np.concatenate, zip(*parts))) for length, parts in held.items()}

    def _distinct(self, hashes: np.ndarray, start: np.ndarray, end: np.ndarray, item: np.ndarray) -> tuple:
        """Windows in the order of their hashes, neighbours with the same text
        as one: hash, start and end of the text, and where its items begin in
        the list of items that follows.
        """
        order = np.lexsort((item, hashes))
        hashes, start, end, item = hashes[order], start[order], end[order], item[order]
        new = np.ones(len(order), bool)
        for i in np.flatnonzero(hashes[1:] == hashes[:-1]) + 1:
            new[i] = self.data[start[i]:end[i]] != self.data[start[i - 1]:end[i - 1]]
        kept = new | (np.diff(item, prepend=-1) != 0)
        first = np.append(np.cumsum(kept)[new] - 1, kept.sum())
        self.filter[hashes >> np.uint64(42)] = True
        return (hashes[new], *(x.astype(np.int32) for x in (start[new], end[new], first, item[kept])))

    def scan(self, texts: pa.Array) -> tuple[arrow_text.Words, np.ndarray, list[set]]:
        """The words of the texts, which of them lie in a window, and the
        numbers of the items found in each text.
        """
        data, bounds = arrow_text.utf8(texts)
        data = arrow_text.LOWER[data]
        words = arrow_text.split_words(data, bounds, arrow_text.ALPHANUMERIC)
        count = np.diff(words.first)
        change, found = np.zeros(len(words.start) + 1, np.int64), [set() for _ in range(len(texts))]
        for length, (known, start, end, first, items) in self.windows.items():
            hashes, document, at = _windows(words, length)
            likely = np.flatnonzero(self.filter[hashes >> np.uint64(42)] & (count[document] >= length))
            place = np.searchsorted(known, hashes[likely])
            same = known[np.minimum(place, len(known) - 1)] == hashes[likely]
            for i, k in zip(likely[same], place[same]):
                window = b" ".join(data[words.start[j]:words.end[j]].tobytes() for j in range(at[i], at[i] + length))
                # Different texts with one hash stand next to each other.
                while k < len(known) and known[k] == hashes[i]:
                    if self.data[start[k]:end[k]] == window:
                        found[document[i]].update(items[first[k]:first[k + 1]].tolist())
                        change[at[i]] += 1
                        change[at[i] + length] -= 1
                    k += 1
        return words, np.cumsum(change)[:-1] > 0, found


def _windows(words: arrow_text.Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and first word number of each window of the texts."""
    hashes, document = arrow_text.shingles(words, length)
    count = np.diff(words.first)
    per_text = np.where(count > 0, np.maximum(count - length + 1, 1), 0)
    at = np.arange(len(hashes)) + np.repeat(words.first[:-1] - (np.cumsum(per_text) - per_text), per_text)
    return hashes, document, at


def _found(batches: Iterator[pa.RecordBatch], windows: WindowSet) -> Iterator[pa.RecordBatch]:
    """Add column ``found``, or add to it what an earlier pass has found."""
    kind = pa.struct([("n_words", pa.int64()),
                      ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                      ("items", pa.list_(pa.string()))])
    for batch, texts in arrow_text.slices(batches, "doc.text"):
        words, hit, found = windows.scan(texts)
        before = batch["found"].to_pylist() if "found" in batch.schema.names else [None] * len(texts)
        rows = []
        for items, earlier, a, b in zip(found, before, words.first, words.first[1:]):
            names = {name for i in items if (name := windows.names[i].as_py()) is not None}
            if earlier:
                names.update(earlier["items"])
                for span in earlier["hits"]:
                    hit[a + span["start"]:a + span["end"]] = True
            edges = np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0))
            rows.append({"n_words": int(b - a), "items": sorted(names),
                         "hits": [{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])]})
        yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(rows, kind)], ["doc", "found"])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                  max_set_bytes: int = MAX_SET_BYTES) -> DataFrame:
    """Look for benchmark passages in every document.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Texts are compared as words of letters and digits, A-Z as a-z.  An item
    occurs where ``window`` of its consecutive words do, or all of them if it
    has fewer.  Returns two structs, so no column names can clash: ``doc``,
    the row as it was, and ``found`` with ``n_words``, ``hits`` (ranges of
    word numbers, the end excluded) and ``items`` (ids as text, sorted).  Null
    and empty texts have no words and no hits.  An item without an id still
    hits.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / max_set_bytes))
    seen = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    schema = StructType([seen.schema["doc"], StructField("found", StructType.fromDDL(FOUND))])
    for number in range(passes):
        items = (benchmark.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
                 .select(F.col("item_id").cast("string").alias("item_id"), "text").toArrow())
        windows = WindowSet(items, window)
        seen = seen.mapInArrow(lambda batches, windows=windows: _found(batches, windows), schema)
        if passes > 1:
            seen = materialize(seen)
    return seen


def n_hit(found: str = "found") -> Column:
    """Words inside benchmark passages."""
    return F.aggregate(f"{found}.hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def is_contaminated(found: str = "found", share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies in a benchmark passage."""
    return (n_hit(found) > 0) & (n_hit(found) * share >= F.col(f"{found}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                      share: int = 20) -> DataFrame:
    """The documents that are not contaminated, as they were."""
    return (find_passages(docs, benchmark, window)
            .where(~is_contaminated(share=share)).select("doc.*"))


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """All documents, with benchmark passages cut out of ``text``.  What stands
    between the words of a passage goes too; the rest stays as it was.
    """
    found = find_passages(docs, benchmark, window)

    def cut(batches):
        for batch, texts in arrow_text.slices(batches, "doc.text"):
            data, bounds = arrow_text.utf8(texts)
            words = arrow_text.split_words(arrow_text.LOWER[data], bounds, arrow_text.ALPHANUMERIC)
            kept = []
            for k, row in enumerate(batch["found"].to_pylist()):
                pieces, at = [], bounds[k]
                for span in row["hits"]:
                    pieces.append(data[at:words.start[words.first[k] + span["start"]]].tobytes())
                    at = words.end[words.first[k] + span["end"] - 1]
                kept.append(b"".join([*pieces, data[at:bounds[k + 1]].tobytes()]).decode())
            texts = pa.array([t if old.is_valid else None for t, old in zip(kept, texts)], pa.string())
            fields = batch["doc"].flatten()
            names = [batch["doc"].type.field(i).name for i in range(batch["doc"].type.num_fields)]
            fields[names.index("text")] = texts
            yield pa.RecordBatch.from_arrays(fields, names)

    return found.mapInArrow(cut, docs.schema)
