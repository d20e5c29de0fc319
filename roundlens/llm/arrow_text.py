"""Split the texts of Arrow batches into hashed words with numpy.

Arrow holds the texts of a column back to back as UTF-8, so the words of
thousands of documents are found with a few array operations.  Words never
cross documents.  All functions take whole texts; ``slices`` bounds the
memory by cutting batches between documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

#: ASCII capitals to small letters; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_class(excluded: str) -> np.ndarray:
    """Bytes that belong to words: all but the given ASCII characters."""
    inside = np.ones(256, bool)
    inside[np.frombuffer(excluded.encode("ascii"), np.uint8)] = False
    return inside


SPACE = " \t\n\v\f\r"
#: Words between ASCII white space.
BETWEEN_SPACES = byte_class(SPACE)
#: Words of letters and digits; everything beyond ASCII counts as a letter.
ALPHANUMERIC = byte_class("".join(c for c in map(chr, range(128)) if not c.isalnum()))

_RANDOM = np.random.default_rng(20_240_501)
#: Odd random factors for byte positions within a word (low and high digit)
#: and for word positions within a shingle.
_LOW, _HIGH, _PLACE = (_RANDOM.integers(0, 2 ** 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
                       for n in (4096, 4096, 4096))
_HIGH[0] = 1  # so that short words hash alike whether or not long ones are near


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], text: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one
    document.  Yields each slice with its texts.  ``text`` names the column;
    ``a.b`` names field ``b`` of struct ``a``.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        outer, _, inner = text.partition(".")
        column = batch.column(outer)
        column = pc.struct_field(column, inner) if inner else column
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, end - start), column.slice(start, end - start)
            start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each begins (one more at the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    start: np.ndarray  # byte positions
    end: np.ndarray
    first: np.ndarray  # number of each document's first word, and of all words
    hash: np.ndarray

    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> Words:
    """Words of each document, with a 64-bit hash of their bytes."""
    belongs = inside[data]
    border = np.zeros(len(data) + 1, bool)
    border[bounds] = True
    start = np.flatnonzero(belongs & (border[:-1] | ~np.concatenate(([False], belongs[:-1]))))
    end = np.flatnonzero(belongs & (border[1:] | ~np.concatenate((belongs[1:], [False])))) + 1
    first = np.searchsorted(start, bounds)
    if not len(start):
        return Words(start, end, first, np.empty(0, np.uint64))
    return Words(start, end, first, hash_pieces(data[belongs], end - start))


def join_words(data: np.ndarray, words: Words, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and where each begins (one more at
    the end).
    """
    begins = np.concatenate(([0], np.cumsum(words.end - words.start + 1)))
    text = np.full(begins[-1], ord(" "), np.uint8)
    letters = np.ones(len(text), bool)
    letters[begins[1:] - 1] = False
    text[letters] = data[inside[data]]
    return text, begins


def hash_pieces(data: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hashes of the pieces that ``data`` consists of, given their lengths."""
    offset = np.cumsum(length) - length
    place = np.arange(len(data), dtype=np.int32) - np.repeat(offset.astype(np.int32), length)
    factor = _LOW[place & 4095]
    if length.max() > 4096:
        factor *= _HIGH[(place >> 12) & 4095]
    factor *= data.astype(np.uint64) + np.uint64(1)
    return mix_bits(np.add.reduceat(factor, offset))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of a document, and the document of
    each.  A document with fewer words has one shingle of all its words.
    """
    document = words.document()
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(document))
    total = np.zeros(len(document), np.uint64)
    for k in range(size):
        total[:len(total) - k] += np.where(left[:len(total) - k] > k, words.hash[k:] * _PLACE[k],
                                           np.uint64(0))
    kept = left >= size
    kept[words.first[:-1][np.diff(words.first) > 0]] = True
    return mix_bits(total[kept]), document[kept]
