"""Mix sources of documents to target weights.

Every source gets a budget of words.  Documents carry a hash-random key; a
source is read in key order as often as its budget allows, and the last,
partial reading stops where the running word count meets the budget.  The
stopping key is found with distributed prefix sums: word counts are summed
per key range first, and only the one range in which the budget runs out is
sorted document by document.  The result is a few cut keys per source, so the
documents themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roundlens.session import materialize

#: Key ranges per source; a range holds 1/4096 of its source's documents.
RANGE_BITS = 12

#: Up to so many sources, what was found per source is sent to every task;
#: beyond, Spark joins by source and splits large ones.
MAX_BROADCAST_SOURCES = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(doc_id: Column, text: Column, seed: int = 0) -> Column:
    """A reproducible random key.  Rows alike in id and text share it."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words) and ``key`` of every document."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       random_key(F.col("doc_id"), F.col("text"), seed).alias("key"))


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, ... ``cycle``, repeating over the sources in code
    point order, null last.  ``sources`` has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % cycle + 1).cast("double"))


def targets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target``, each source's share of all words, in words.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    Shares follow the weights; no target exceeds ``max_epochs`` times the
    source, and what a full source leaves over goes to the others by weight.
    With sources ordered by how early they fill up, the common level (words
    per unit of weight) of the sources that never fill up follows from running
    sums.  A null or non-positive weight gives a target of 0.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * F.lit(float(max_epochs))).otherwise(F.lit(0.0))
    every = Window.partitionBy()
    earlier = (Window.orderBy(F.col("_fills").asc_nulls_last(), F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    before = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0.0))
    level = F.try_divide(F.sum("source_size").over(every) - before("_cap"),
                         F.sum("_weight").over(every) - before("_weight"))
    return (sources.withColumn("_weight", weight).withColumn("_cap", cap)
            .withColumn("_fills", F.try_divide(F.col("_cap"), F.col("_weight")))
            .withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_fills"),
                                               F.col("_level"))).over(every))
            .withColumn("target", F.least(F.col("_cap"), F.coalesce(
                F.col("_level") * F.col("_weight"), F.col("_cap"))))
            .drop("_weight", "_cap", "_fills", "_level"))


def _position(key: Column) -> Column:
    """Keys in unsigned order, as signed numbers."""
    return key.bitwiseXOR(F.lit(-2 ** 63))


def _sent_whole(sources: DataFrame) -> DataFrame:
    return F.broadcast(sources) if sources.count() <= MAX_BROADCAST_SOURCES else sources


def _fill(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Spend each source's remaining budget on the documents that follow.

    Documents larger than the budget are passed over.  What was taken is added
    to ``cuts``: positions ``start`` up to, but not with, ``stop`` (null: no
    bound), and sizes up to ``most``.
    """
    budget = sources.select(F.col("source").alias("of"), "start", "rest")
    place = F.call_function("shiftright", F.col("position"), F.lit(64 - RANGE_BITS))
    left = (sizes.join(_sent_whole(budget), F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("size") <= F.col("rest")) & F.coalesce(F.col("position") >= F.col("start"), F.lit(True)))
            .select("of", "rest", "size", "position", place.alias("range")))
    upto = F.sum("held").over(Window.partitionBy("of").orderBy("range"))
    ranges = materialize(left.groupBy("of", "range").agg(F.sum("size").alias("held"), F.first("rest").alias("rest"))
                         .withColumn("upto", upto))
    # Only the first range that does not fit as a whole is searched by document.
    last = materialize(ranges.where("upto > rest").groupBy(F.col("of").alias("source"))
                       .agg(F.min(F.struct("range", (F.col("upto") - F.col("held")).alias("before"))).alias("last"))
                       .select("source", F.col("last.range").alias("last_range"), "last.before"))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("position"))
    in_last = F.col("of").eqNullSafe(F.col("source")) & (F.col("range") == F.col("last_range"))
    stops = (left.join(_sent_whole(last), in_last)
             .groupBy("of", "position").agg(F.sum("size").alias("size"), F.first("before").alias("before"),
                                            F.first("rest").alias("rest"))
             .withColumn("upto", running).groupBy(F.col("of").alias("stopped"))
             .agg(F.min(F.when(F.col("upto") > F.col("rest"), F.col("position"))).alias("stop"),
                  F.max("before").alias("before"),
                  F.sum(F.when(F.col("upto") <= F.col("rest"), F.col("size"))).alias("more"))
             .select("stopped", "stop", (F.col("before") + F.coalesce("more", F.lit(0))).alias("taken")))
    cut = F.struct("start", "stop", F.col("rest").alias("most"))
    return materialize(
        sources.join(stops, F.col("source").eqNullSafe(F.col("stopped")), "left")
        .select("source", "source_size", "target", "epochs", F.array_append("cuts", cut).alias("cuts"),
                F.col("stop").alias("start"),
                # Without a stop, all that fits is taken.
                F.when(F.col("stop").isNull(), F.lit(0.0)).otherwise(F.col("rest") - F.col("taken")).alias("rest")))


def cut_points(sizes: DataFrame, weigh=cyclic_weights, max_epochs: int = 3, fills: int = 4) -> DataFrame:
    """Which documents each source's budget pays for.

    ``sizes`` is a result of :func:`measured`; ``weigh`` adds ``weight`` to one
    row per source.  Returns ``source``, ``source_size``, ``target``,
    ``epochs`` (whole readings of the source) and ``cuts``, the documents that
    are taken once more.  The first fill stops at the document that exceeds
    the budget; the next ones spend what is left on smaller documents after
    it, so a source ends close below its target.
    """
    sizes = sizes.select("source", "size", _position(F.col("key")).alias("position"))
    sources = targets(weigh(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), max_epochs)
    epochs = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("int")
    kind = "array<struct<start: bigint, stop: bigint, most: double>>"
    sources = materialize(sources.withColumn("epochs", epochs).select(
        "source", "source_size", "target", "epochs", F.array().cast(kind).alias("cuts"),
        F.lit(None).cast("long").alias("start"),
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")))
    for _ in range(fills):
        sources = _fill(sizes, sources)
    return _sent_whole(sources.drop("start", "rest"))


def copies(key: Column, size: Column) -> Column:
    """Times the mix takes a document, given its source's cuts."""
    position = _position(key)
    taken = lambda cut: ((cut["most"] >= 1) & (size <= cut["most"])
                         & F.coalesce(position >= cut["start"], F.lit(True))
                         & F.coalesce(position < cut["stop"], F.lit(True)))
    return F.col("epochs") + F.exists("cuts", taken).cast("int")


def mix(docs: DataFrame, weigh=cyclic_weights, max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: ``docs`` with each row as often as the mix takes it.

    Needs ``doc_id``, ``text`` and ``source``; all columns are kept, whatever
    their names.  A null source is a source of its own.  Documents without
    words weigh nothing and follow their source's readings.  Rows alike in id
    and text are taken or left together.  An empty table stays empty.
    """
    cuts = cut_points(materialize(measured(docs, seed)), weigh, max_epochs)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    # Measured below the join, so that each text is counted once.
    return (rows.withColumns({"key": random_key(F.col("doc.doc_id"), F.col("doc.text"), seed),
                              "size": word_count(F.col("doc.text"))})
            .join(cuts, F.col("doc.source").eqNullSafe(F.col("source")))
            .withColumn("copies", copies(F.col("key"), F.col("size"))).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))


def mixed_sizes(docs: DataFrame, weigh=cyclic_weights, max_epochs: int = 3,
                seed: int = 0) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``size``,
    ``source_size``, ``target`` (both of its source) and ``taken``, in words,
    repeats counted.
    """
    sizes = materialize(measured(docs, seed))
    cuts = cut_points(sizes, weigh, max_epochs)
    return (sizes.withColumnRenamed("source", "of").join(cuts, F.col("of").eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * copies(F.col("key"), F.col("size"))).alias("taken")))
