"""Tokenise documents into Parquet files of token ids.

Documents are range-sorted by id, tokenised and written as list columns.
Token ids take part in Parquet's dictionary encoding (two bytes or less each
for a vocabulary of up to 65,536), numbers that hardly repeat are
delta-encoded, row groups and pages have a set size, and page indexes let a
reader fetch single documents or only the counts without touching the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from roundlens.llm import arrow_text

#: Text that is encoded at a time.
ENCODED_BYTES = 4 << 20
#: Distinct words that a worker remembers (some 30 bytes each).
REMEMBERED_WORDS = 2_000_000
#: New words that are encoded as one text.
JOINED_WORDS = 5_000

WRITER = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(4 << 20),
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "2000",
}


#: Unicode white space, as UTF-8 read as a number.
_SPACES = np.array([int.from_bytes(c.encode(), "big") for c in map(chr, range(0x3001)) if c.isspace()])


def _space_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before byte ``at`` is white space."""
    found = np.isin(data[at - 1], _SPACES[_SPACES < 256])
    wide = np.flatnonzero(data[at - 1] >= 0x80)
    code = np.zeros(len(wide), np.int64)
    for back in (1, 2, 3):
        code |= data[np.maximum(at[wide] - back, 0)].astype(np.int64) << (8 * (back - 1))
        found[wide] |= np.isin(code, _SPACES)
    return found


def _space_after(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that begins at byte ``at`` is white space."""
    found = np.isin(data[at], _SPACES[_SPACES < 256])
    wide = np.flatnonzero(data[at] >= 0x80)
    code = np.zeros(len(wide), np.int64)
    for ahead in (0, 1, 2):
        code = code << 8 | data[np.minimum(at[wide] + ahead, len(data) - 1)]
        found[wide] |= np.isin(code, _SPACES)
    return found


class WordEncoder:
    """Encode texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins what stands before a single space with what
    follows it.  Texts are cut there, and the distinct pieces, each with its
    leading space, are encoded as one text.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.end_id = end_id
        self.forget()
        vocabulary = self.tokenizer.get_vocab()
        #: Whether an id's text begins with a space, which is written so.
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for text, i in vocabulary.items() if text.startswith("\u0120")]] = True

    def forget(self) -> None:
        """Start without known words: sorted hashes, and where each word's ids
        begin and how many there are.
        """
        self.known = np.empty(0, np.uint64)
        self.begin, self.count = np.empty(0, np.int32), np.empty(0, np.int32)
        self.ids = np.array([self.end_id], np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        rows = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(row.ids, np.int32) for row in rows]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text closed by the end id, and where each text begins."""
        data, bounds = arrow_text.utf8(texts)
        border = np.unique(bounds[:-1][np.diff(bounds) > 0])
        space = np.flatnonzero(data == 32)
        inner = space[~np.isin(space, border) & ~np.isin(space + 1, np.append(border, len(data)))]
        inner = inner[~_space_before(data, inner)]
        inner = inner[~_space_after(data, inner + 1)]
        start = np.sort(np.concatenate((border, inner)))
        length = np.diff(start, append=len(data))
        first = np.searchsorted(start, bounds)
        begin, count, piece = self._distinct(data, start, length, border)
        # One more piece: the end of a text, which stands first among the ids.
        begin, count = np.append(begin, np.int32(0)), np.append(count, np.int32(1))
        piece = np.insert(piece, first[1:], len(count) - 1)
        count = count[piece]
        ends = np.cumsum(count, dtype=np.int64)
        source = begin[piece] - (ends - count).astype(np.int32)
        flat = self.ids[np.repeat(source, count) + np.arange(ends[-1], dtype=np.int32)]
        return flat, np.concatenate(([0], ends))[np.concatenate(([0], first[1:] + np.arange(1, len(first))))]

    def _distinct(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, border: np.ndarray):
        """Where the ids of each distinct piece begin, how many there are, and
        which piece stands at each place.
        """
        if not len(start):
            return np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int64)
        cuts = np.searchsorted(start, np.arange(0, len(data) + arrow_text.SLICE_BYTES, arrow_text.SLICE_BYTES))
        hashes = np.concatenate([
            arrow_text.hash_pieces(data[start[a]:start[b - 1] + length[b - 1]], length[a:b])
            for a, b in zip(cuts, cuts[1:]) if a < b])
        order = np.argsort(hashes)
        ordered = hashes[order]
        new = np.diff(ordered, prepend=~ordered[:1]) != 0
        piece = np.empty(len(order), np.int64)
        piece[order] = np.cumsum(new) - 1
        distinct, chosen = ordered[new], order[new]
        known = np.searchsorted(self.known, distinct)
        missing = np.append(self.known, np.uint64(0))[known] != distinct
        if missing.any():
            if len(self.known) + missing.sum() > REMEMBERED_WORDS:
                self.forget()
                missing[:] = True
            self._learn(data, start[chosen[missing]], length[chosen[missing]], distinct[missing], border)
            known = np.searchsorted(self.known, distinct)
        return self.begin[known], self.count[known], piece

    def _learn(self, data: np.ndarray, begin: np.ndarray, size: np.ndarray, hashes: np.ndarray,
               border: np.ndarray) -> None:
        """Encode and remember new pieces."""
        # Pieces that open a text, end in white space or hold more than one
        # space are encoded apart.
        space = np.flatnonzero(data == 32)
        apart = np.searchsorted(space, begin + size) - np.searchsorted(space, begin) != 1
        apart |= (data[begin] != 32) | _space_before(data, begin + size) | np.isin(begin, border)
        joined, others = np.flatnonzero(~apart), np.flatnonzero(apart)
        found, counts = [self.ids], []
        for k in range(0, len(joined), JOINED_WORDS):
            b, n = begin[joined[k:k + JOINED_WORDS]], size[joined[k:k + JOINED_WORDS]]
            at = np.repeat(b - (np.cumsum(n) - n), n) + np.arange(n.sum())
            ids, = self.encode([data[at].tobytes().decode()])
            opens = np.flatnonzero(self.opens_word[ids])
            if len(opens) != len(b):
                raise ValueError("the tokenizer does not keep words apart")
            found.append(ids)
            counts.append(np.diff(opens, append=len(ids)))
        more = self.encode([data[b:b + n].tobytes().decode() for b, n in zip(begin[others], size[others])])
        counts = np.concatenate([*counts, [len(x) for x in more]]).astype(np.int32)
        starts = len(self.ids) + np.cumsum(counts, dtype=np.int32) - counts
        self.ids = np.concatenate([*found, *more])
        order = np.argsort(np.concatenate((joined, others)))  # as the hashes are: ascending
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.begin = np.insert(self.begin, place, starts[order])
        self.count = np.insert(self.count, place, counts[order])


#: A worker process keeps its encoder, and the words it knows, between tasks.
_encoder = lru_cache(maxsize=1)(WordEncoder)


def _tokenised(batches: Iterator[pa.RecordBatch], definition: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = _encoder(definition, end_id)
    for batch, texts in arrow_text.slices(batches, "text", ENCODED_BYTES):
        ids, bounds = encode(texts)
        columns = {"ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                   "n_tokens": pa.array(np.diff(bounds))}
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([batch[n] for n in names] + list(columns.values()),
                                         names + list(columns))


def other_names(columns: list[str]) -> dict[str, str]:
    """The names under which the other columns of documents are written."""
    taken = {"doc_id", "shard", "row", "n_tokens", "ids"}
    others = [c for c in columns if c.lower() not in ("doc_id", "text")]
    names = {c: c for c in others if c.lower() not in taken}
    taken |= {c.lower() for c in names}
    for column in others:
        if column not in names:
            name = f"doc_{column}"
            while name.lower() in taken:
                name = f"doc_{name}"
            names[column] = name
            taken.add(name.lower())
    return {c: names[c] for c in others}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of every document to new Parquet files in ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are written beside
    the ids, so that a reader can select by them.  One that is named like a
    column written here, in any case, gets ``doc_`` in front of its name.
    ``tokenizer`` is the JSON definition of a byte-level BPE tokenizer, as
    text.  Each document ends with ``end_id``; null and empty texts hold
    nothing else.  Files and rows are in ascending ``doc_id`` order, null
    first; rows alike in id are ordered by a hash of their text.  Columns:
    ``doc_id``, ``shard`` (the file's place in the order), ``row`` (the
    document's place in the shard), ``n_tokens`` and ``ids``.
    """
    others = other_names(docs.columns)
    kept = [F.struct(*(F.col(f"`{c}`").alias(name) for c, name in others.items())).alias("kept")] if others else []
    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("tie"), *kept)
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text", F.spark_partition_id().alias("shard"),
                       F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("row"),
                       *(["kept"] if others else [])))
    schema = StructType([*(f for f in ordered.schema if f.name != "text"),
                         *StructType.fromDDL("ids array<int>, n_tokens long")])
    (ordered.mapInArrow(lambda batches: _tokenised(batches, tokenizer, end_id), schema)
     .select("doc_id", "shard", "row", "n_tokens", "ids", *(["kept.*"] if others else []))
     .write.options(**WRITER).parquet(path))


def add_starts(documents: DataFrame, path: str) -> DataFrame:
    """Add ``start``, the number of ids of all documents before this one.

    ``documents`` are all written documents with ``shard``, ``row`` and
    ``n_tokens``.  Prefix sums within the shards meet those over the shards,
    for which only the counts are read from the files in ``path``.
    """
    counts = documents.sparkSession.read.parquet(path).groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    before = counts.select(F.col("shard").alias("of"),
                           (F.sum("held").over(Window.orderBy("shard")) - F.col("held")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("row")) - F.col("n_tokens")
    return (documents.withColumn("start", within).join(before, F.col("shard") == F.col("of"))
            .withColumn("start", F.col("start") + F.col("before")).drop("of", "before"))


def read_tokens(spark: SparkSession, path: str, wanted: Column | None = None) -> DataFrame:
    """The written documents for which ``wanted`` holds.  A condition on
    ``doc_id`` is pushed down to the page indexes, so only few pages are read.
    """
    tokens = spark.read.parquet(path)
    return tokens if wanted is None else tokens.where(wanted)


def ids_crc32(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by their unsigned CRC-32, taken over little-endian
    32-bit integers.
    """
    def digest(batches):
        for batch in batches:
            ids = batch["ids"]
            bounds = ids.offsets.to_numpy()
            held = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            sums = [zlib.crc32(held[a:b]) for a, b in zip(bounds, bounds[1:])]
            names = [n for n in batch.schema.names if n != "ids"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(sums, pa.int64())],
                                             [*names, "ids_crc32"])

    kept = [f for f in tokens.schema if f.name != "ids"]
    return tokens.mapInArrow(digest, StructType(kept).add("ids_crc32", "long"))
