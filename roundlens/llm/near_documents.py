"""Find documents that share most of their word shingles.

b-bit MinHash: of 256 minima per document, bands of four select candidates,
and the two lowest bits of each are packed into eight numbers.  For two
candidates, counting equal bit pairs and correcting for chance matches
estimates their similarity; what may be similar enough is confirmed on the
full shingle sets.

Documents with equal shingle sets are one class, and one of them stands for
all.  Within a band's bucket, classes are first compared with the bucket's
smallest id only.  That joins most of a large group; then only classes that
are still in different groups are compared, against all others, in large
buckets block by block.  So no pair that the bands select is skipped, and the
rows that are shuffled do not grow with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roundlens.llm import arrow_text
from roundlens.llm.graph import components, small
from roundlens.session import materialize

MINIMA = 256
BAND_ROWS, BANDS = 4, 32
#: Two bits agree by chance once in four.
CHANCE = 0.25
#: The estimate's standard error at a similarity of 0.8 is 0.03; pairs are
#: dropped without a full comparison only four errors below the threshold.
MARGIN = 0.12
#: Buckets up to this size are compared pair by pair, larger ones in blocks.
PAIRED = 32
BLOCK = 512

_FACTORS = np.random.default_rng(17).integers(0, 2 ** 63, MINIMA // 2, np.uint64) * np.uint64(2) + np.uint64(1)
_ROWS_AT_ONCE = 256


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  A text with fewer
    words has one shingle, one without words none.
    """
    data, bounds = arrow_text.utf8(texts)
    found = arrow_text.split_words(arrow_text.LOWER[data], bounds, arrow_text.BETWEEN_SPACES)
    hashes, owner = arrow_text.shingles(found, words)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(cuts, cuts[1:]):
        yield np.unique(hashes[a:b])


def minima(hashes: np.ndarray) -> np.ndarray:
    """256 minima of a set.  Each product gives two 32-bit hash values: its
    high half, and its low half, which alone is too regular, combined with it.
    """
    least = np.full(MINIMA, 2 ** 32 - 1, np.uint32)
    for at in range(0, len(hashes), _ROWS_AT_ONCE):
        values = hashes[at:at + _ROWS_AT_ONCE, None] * _FACTORS
        values ^= values >> np.uint64(32)
        np.minimum(least, values.view(np.uint32).min(axis=0), out=least)
    return least


def low_bits(least: np.ndarray) -> np.ndarray:
    """The two lowest bits of all minima: four numbers of first bits, four of
    second bits.  High bits of a minimum are mostly zero, low ones random.
    """
    planes = np.stack([least & 1, (least >> 1) & 1]).astype(np.uint8)
    return np.packbits(planes, axis=1).view(np.int64).ravel()


def _signed(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch, texts in arrow_text.slices(batches, "text"):
        digests, counts, bands, bits = [], [], [], []
        for hashes in shingle_sets(texts, words):
            counts.append(len(hashes))
            digests.append([int(arrow_text.mix_bits(hashes ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64))
                            for salt in (1, 2)])
            least = minima(hashes)
            keys = least[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
            keys = (keys * _FACTORS[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            bands.append(arrow_text.mix_bits(keys).view(np.int64))
            bits.append(low_bits(least))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.list_(pa.int64())),
             pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "bands", "bits"])


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit ``digest`` of the shingle set, the
    keys of its ``bands`` and the packed ``bits`` of its minima.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _signed(batches, words), f"doc_id {kind}, n_shingles long, digest array<long>, "
                                                 "bands array<long>, bits array<long>")


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two documents from the bits in columns ``a`` and ``b``."""
    unequal = F.lit(0)
    for k in range(4):
        differs = [F.col(f"{a}.b{k + plane}").bitwiseXOR(F.col(f"{b}.b{k + plane}")) for plane in (0, 4)]
        unequal = unequal + F.bit_count(differs[0].bitwiseOR(differs[1]))
    return (1 - unequal / F.lit(MINIMA) - CHANCE) / (1 - CHANCE)


def _may_link(similarity: float) -> Column:
    """Whether ``a`` and ``b`` are close enough to compare their full sets."""
    sizes = F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * similarity
    return sizes & (estimated_similarity("a", "b") >= similarity - MARGIN)


def full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and the packed shingle ``set`` of the documents in ``ids``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in arrow_text.slices(batches, "text"):
            held = pa.array([s.tobytes() for s in shingle_sets(texts, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], held], ["doc_id", "set"])

    return materialize(docs.select("doc_id", "text").join(small(materialize(ids.distinct())), "doc_id", "left_semi")
                       .mapInArrow(sets, f"doc_id {kind}, set binary"))


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate((a, b)))
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``low``, ``high``) whose full shingle sets are similar."""
    pairs = materialize(pairs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ((np.frombuffer(x.as_buffer(), np.uint64) for x in pair)
                    for pair in zip(batch["set_low"], batch["set_high"]))
            kept = pa.array([_similar(a, b, percent) for a, b in sets], pa.bool_())
            yield batch.select(["low", "high"]).filter(kept)

    full = full_sets(docs, pairs.select(F.explode(F.array("low", "high")).alias("doc_id")), words)
    return materialize(
        pairs.join(full.toDF("low", "set_low"), "low").join(full.toDF("high", "set_high"), "high")
        .select("low", "high", "set_low", "set_high")
        .mapInArrow(compare, f"low {kind}, high {kind}").distinct())


def _connected(table: pa.Table, percent: int) -> pa.Table:
    """Links that join the groups of one block of a large bucket: each
    left-over document against each document of the block, the most similar
    first; two documents that are connected by then are not compared.
    """
    ids, groups, left = table["id"].to_pylist(), table["group"].to_pylist(), table["left_over"].to_numpy()
    bits, bands = (np.stack(table[n].to_numpy()).view(np.uint64) for n in ("bits", "bands"))
    size = table["n"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["set"]]
    number = int(np.argmax(bands[0] == np.uint64(table["band"][0].as_py() % 2 ** 64)))
    rows, others = np.flatnonzero(left), np.flatnonzero(~left)
    root = {g: g for g in groups}

    def find(group):
        while root[group] != group:
            group = root[group] = root[root[group]]
        return group

    found = []
    for i in rows:
        unequal = np.bitwise_count((bits[i, :4] ^ bits[others, :4]) | (bits[i, 4:] ^ bits[others, 4:])).sum(axis=1)
        estimate = (1 - unequal / MINIMA - CHANCE) / (1 - CHANCE)
        likely = estimate >= percent / 100 - MARGIN
        likely &= np.minimum(size[i], size[others]) * 100 >= np.maximum(size[i], size[others]) * percent
        # A pair that shares several buckets is compared in the first.
        likely &= ~(bands[i, :number] == bands[others, :number]).any(axis=1)
        for j in others[likely][np.argsort(-estimate[likely])]:
            if find(groups[i]) != find(groups[j]) and _similar(sets[i], sets[j], percent):
                root[find(groups[i])] = find(groups[j])
                found.append(sorted((ids[i], ids[j])))
    kind = table["id"].type
    return pa.table({"low": pa.array([a for a, _ in found], kind), "high": pa.array([b for _, b in found], kind)})


def _links_in_blocks(mixed: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare what large buckets leave over with the whole bucket, block by
    block: no task holds more than two blocks, and no row stands for a pair.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = lambda count: F.ceil(F.col(count) / BLOCK).cast("int")
    part = lambda count: F.pmod(F.xxhash64("id"), blocks(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), blocks(count) - 1))
    columns = ["band", "id", "group", "left_over", "rows", "columns"]
    asked = (mixed.where("group <> largest").withColumn("left_over", F.lit(True))
             .withColumn("rows", part("left")).withColumn("columns", every("held")))
    whole = (mixed.withColumn("left_over", F.lit(False))
             .withColumn("columns", part("held")).withColumn("rows", every("left")))
    full = full_sets(docs, mixed.select(F.col("id").alias("doc_id")), words)
    profile = classes.select(F.col("doc_id").alias("id"), "n", "bits", "bands").join(
        full.withColumnRenamed("doc_id", "id"), "id").dropDuplicates(["id"])
    return materialize(
        asked.select(columns).union(whole.select(columns)).join(profile, "id")
        .groupBy("band", "rows", "columns")
        .applyInArrow(lambda table: _connected(table, percent), f"low {kind}, high {kind}"))


def links(docs: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough links (``low``, ``high``) to connect every group of documents."""
    similarity = percent / 100
    signed = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(signed.groupBy("digest").agg(F.min(F.struct(
        "doc_id", F.col("n_shingles").alias("n"), "bands", "bits")).alias("one")).select("digest", "one.*"))
    copies = (signed.select("doc_id", "digest").join(classes.select("digest", F.col("doc_id").alias("low")), "digest")
              .where("doc_id <> low").select("low", F.col("doc_id").alias("high")))

    packed = F.struct(F.col("doc_id").alias("id"), "n", *(F.col("bits")[k].alias(f"b{k}") for k in range(8)))
    members = classes.select(F.explode("bands").alias("band"), packed.alias("a"))
    shared = members.groupBy("band").agg(F.count("*").alias("held"), F.min("a").alias("b")).where("held > 1")
    members = materialize(members.join(shared, "band"))
    pair = [F.least("a.id", "b.id").alias("low"), F.greatest("a.id", "b.id").alias("high")]
    first = confirmed(members.where("a.id <> b.id").where(_may_link(similarity)).select(*pair).distinct(),
                      docs, words, percent)

    # What a bucket's largest group leaves over is compared with the whole bucket.
    grouped = materialize(
        members.where("held > 2").select("band", "held", "a", F.col("a.id").alias("id"))
        .join(components(first), "id", "left")
        .select("band", "held", "a", "id", F.coalesce("component", "id").alias("group")))
    largest = (grouped.groupBy("band", "group").count().groupBy("band")
               .agg(F.max(F.struct("count", "group")).alias("most"), F.count("*").alias("groups"))
               .where("groups > 1")
               .select("band", F.col("most.group").alias("largest"), F.col("most.count").alias("joined")))
    mixed = materialize(grouped.join(largest, "band").withColumn("left", F.col("held") - F.col("joined")))
    few = mixed.where(F.col("held") <= PAIRED)
    others = few.select("band", F.col("a").alias("b"), F.col("group").alias("other_group"))
    second = (few.where("group <> largest").join(others, "band")
              .where((F.col("group") != F.col("other_group")) & _may_link(similarity)).select(*pair).distinct())
    return (copies.union(first)
            .union(confirmed(second.join(first, ["low", "high"], "left_anti"), docs, words, percent))
            .union(_links_in_blocks(mixed.where(F.col("held") > PAIRED), classes, docs, words, percent)))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that share ``percent`` of their word shingles.

    ``docs`` needs ``doc_id`` and ``text``.  Two documents are linked when
    their sets of shingles (``words`` consecutive words, A-Z as a-z) have a
    Jaccard similarity of at least ``percent`` in 100.  Returns per row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links) and ``kept``, true for that smallest id.  Texts that are null,
    empty or without words link with nothing.  Rows that share an id are one
    document.  Rows without an id stay alone and are kept.
    """
    signed = materialize(signatures(docs, words))
    found = components(links(docs, signed, words, percent)).toDF("doc_id", "component")
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, as it was: the one with the smallest id.
    Of several rows with that id one stays.
    """
    groups = near_duplicates(docs, words, percent)
    dropped = small(materialize(groups.where("not kept").select("doc_id").distinct()))
    repeated = small(materialize(docs.where("doc_id is not null").groupBy("doc_id").count()
                                 .where("count > 1").select("doc_id")))
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    one = (kept.join(repeated, "doc_id", "left_semi").select(F.struct("*").alias("doc"), "doc_id", "text")
           .withColumn("place", first).where("place = 1").select("doc.*"))
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(one)
