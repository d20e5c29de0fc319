"""Link embedding vectors of the same label that point the same way.

Lattice hashing: in each of several tables, a random rotation cuts a vector
into blocks of eight coordinates, and every block is decoded to its nearest
point of the E8 lattice.  The points of all blocks name the vector's cell.
Each vector looks up its own cell and the neighbouring cells it is closest to,
and whatever it meets there is compared in double precision.

Two vectors just within the threshold meet in one table with a probability of
about 0.7, so 14 tables miss about one such link in ten million.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundlens.llm.arrow_text import mix_bits
from roundlens.llm.graph import components
from roundlens.session import materialize

TABLES = 14
BLOCKS = 6
PROBES = 8
#: Lattice spacing, in distances between vectors just within the threshold.
SPACING = 3.0
_ROWS_AT_ONCE = 512


def shortest_vectors() -> np.ndarray:
    """The 240 steps from a point of the E8 lattice to its nearest others."""
    whole = []
    for i, j in itertools.combinations(range(8), 2):
        for signs in itertools.product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[[i, j]] = signs
            whole.append(step)
    halves = [s for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array([*whole, *halves])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum: if
    rounding gives an odd sum, the coordinate rounded furthest goes the other way.
    """
    point = np.rint(x)
    error = x - point
    worst = np.abs(error).argmax(axis=-1)[..., None]
    step = np.where(np.take_along_axis(error, worst, -1) >= 0, 1.0, -1.0)
    odd = point.sum(axis=-1, keepdims=True) % 2 != 0
    np.put_along_axis(point, worst, np.take_along_axis(point, worst, -1) + step * odd, -1)
    return point


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest points of the E8 lattice: even points, or those shifted by
    one half in every coordinate.
    """
    even, shifted = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - even) ** 2).sum(-1) <= ((x - shifted) ** 2).sum(-1)
    return np.where(closer[..., None], even, shifted)


@lru_cache(maxsize=4)
def _tables(size: int, cosine: float):
    """For vectors of ``size`` coordinates: rotations into blocks, offsets, and
    factors that turn lattice points into numbers.
    """
    draw = np.random.default_rng([size, 8])
    blocks = max(1, min(BLOCKS, size // 8))
    spacing = SPACING * math.sqrt(2 - 2 * cosine) * math.sqrt(64 / max(size, 8))
    turns = [np.linalg.qr(draw.normal(size=(max(size, 8),) * 2))[0][:size, :8 * blocks] / spacing
             for _ in range(TABLES)]
    offsets = draw.random((TABLES, blocks, 8)) * 2
    factors = draw.integers(0, 2 ** 62, (TABLES, blocks, 8)) * 2 + 1
    return turns, offsets, factors


def cells(vectors: np.ndarray, salt: np.ndarray, cosine: float) -> np.ndarray:
    """Keys of each vector's cells: for every table its own, then the
    neighbours it is closest to.  Only vectors with the same salt meet.
    """
    turns, offsets, factors = _tables(vectors.shape[1], cosine)
    steps = shortest_vectors()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = np.empty((len(vectors), TABLES, 1 + PROBES), np.uint64)
    for table, (turn, offset, factor) in enumerate(zip(turns, offsets, factors)):
        x = (unit @ turn).reshape(len(unit), -1, 8) + offset
        point = nearest_points(x)
        own = ((2 * point).astype(np.int64) * factor).sum(axis=(1, 2))
        # The further x leans towards a neighbour, the closer it is to its cell.
        lean = ((x - point) @ steps.T).reshape(len(unit), -1)
        closest = np.argpartition(-lean, PROBES, axis=1)[:, :PROBES]
        moved = ((2 * steps).astype(np.int64)[None] * factor[:, None]).sum(axis=2).ravel()
        numbers = np.concatenate((own[:, None], own[:, None] + moved[closest]), axis=1)
        keys[:, table] = mix_bits(numbers.view(np.uint64) + mix_bits(salt + np.uint64(table))[:, None])
    return keys


def _hashed(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, _ROWS_AT_ONCE):
            batch = whole.slice(start, _ROWS_AT_ONCE)
            lists = batch["vector"].to_numpy(zero_copy_only=False)
            salt = batch["space"].to_numpy().view(np.uint64)
            sizes = np.array([len(v) for v in lists])
            keys = np.empty((len(lists), TABLES, 1 + PROBES), np.uint64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                keys[rows] = cells(np.stack(lists[rows]).astype(float), salt[rows], cosine)
            keys = keys.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["class"], pa.array(list(keys[:, :, 0])), pa.array(list(keys.reshape(len(keys), -1)))],
                ["class", "own", "near"])


def _alike(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (batch[n].flatten().to_numpy(zero_copy_only=False).astype(float) for n in ("vector_a", "vector_b"))
        size = np.diff(batch["vector_a"].offsets.to_numpy())
        at = np.cumsum(size) - size
        dot, aa, bb = (np.add.reduceat(x, at) for x in (a * b, a * a, b * b))
        yield batch.select(["a", "b"]).filter(pa.array(dot / (np.sqrt(aa) * np.sqrt(bb)) >= cosine))


def _usable(vector: Column, label: Column, name: Column) -> Column:
    """Vectors that can link: with id and label, finite, and not zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(label.isNotNull() & name.isNotNull() & sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links between vectors of the same label with at least ``cosine``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Returns per row
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept``, true for that id.
    Equal vectors are hashed and compared once, and count as often as they
    occur.  Rows whose id, label or vector is null, whose vector is zero or
    holds null or non-finite numbers, link with nothing and are kept.  Vectors
    of different lengths never link.
    """
    rows = vectors.select("vec_id", "embedding", "label").withColumn(
        "digest", F.when(_usable(F.col("embedding"), F.col("label"), F.col("vec_id")),
                         F.struct(F.xxhash64("embedding", "label"), F.xxhash64("label", "embedding"))))
    classes = materialize(
        rows.where("digest is not null").groupBy("digest")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector"),
             F.first(F.xxhash64("label", F.size("embedding"))).alias("space"))
        .withColumn("class", F.monotonically_increasing_id()))
    hashed = materialize(classes.select("class", "vector", "space").mapInArrow(
        lambda batches: _hashed(batches, cosine), "class long, own array<long>, near array<long>"))
    asked = hashed.select(F.col("class").alias("a"), F.explode("near").alias("cell"))
    held = hashed.select(F.col("class").alias("b"), F.explode("own").alias("cell"))
    pairs = asked.join(held, "cell").where("a < b").select("a", "b").distinct()
    vector = classes.select("class", "vector")
    links = materialize(
        pairs.join(vector.toDF("a", "vector_a"), "a").join(vector.toDF("b", "vector_b"), "b")
        .select("a", "b", "vector_a", "vector_b")
        .mapInArrow(lambda batches: _alike(batches, cosine), "a long, b long"))

    both = links.union(links.select("b", "a")).toDF("class", "other")
    member = classes.select(F.col("class").alias("other"), "copies")
    linked = both.join(member, "other").groupBy("class").agg(F.sum("copies").alias("linked"))
    classes = materialize(classes.drop("vector", "space").join(linked, "class", "left"))
    ids = classes.select("class", "id")
    edges = (links.join(ids.toDF("a", "low"), "a").join(ids.toDF("b", "high"), "b").select("low", "high")
             .union(rows.join(classes.select("digest", "id"), "digest").select("id", "vec_id").where("id <> vec_id")))
    groups = components(edges).toDF("vec_id", "component")
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id", "digest").join(classes.select("digest", "copies", "linked"), "digest", "left")
            .join(groups, "vec_id", "left")
            .select("vec_id",
                    F.coalesce(F.col("copies") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
