"""How items are held: in which rounds together, for how long, and in which weeks."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roundlens.functions.stats import is_win, ratio, utc_date
from roundlens.operators.scopes import final_rounds, item_presence, labelled_baskets
from roundlens.session import broadcast_if_small, materialize

#: Stands for an item that every basket holds; items are numbered from 0.
EVERY = -1


def item_pair_rounds(items: DataFrame, min_pair_count: int = 20) -> DataFrame:
    """Item pairs held together in the same round, per round number.

    Names are numbered in their order, a round's items are collected to one
    sorted list of numbers, and pairs are expanded inside it; counts are
    combined before the shuffle.  ``lift`` compares the pair's share of the
    matches with any item in that round to what two independent items would have.
    """
    # An item of fewer rows has no frequent pair, but its rounds still count.
    names = materialize(items.groupBy("item_name").agg(F.count("*").alias("n")).where(F.col("n") >= min_pair_count)
                        .orderBy("item_name").select("item_name", F.monotonically_increasing_id().alias("item")))
    baskets = (items.join(broadcast_if_small(names), "item_name", "left")
               .groupBy("match_id", F.col("round_index").alias("round")).agg(F.collect_set("item").alias("held")))
    # Every basket also holds EVERY: its pairs count the matches and the holders of each item.
    held = baskets.select("round", F.concat(F.array(F.lit(EVERY).cast("long")), F.array_sort("held")).alias("held"))
    first = held.select("round", "held", F.posexplode("held").alias("at", "a"))
    counts = materialize(first.select("round", "a", F.explode(F.slice("held", F.col("at") + 1, F.size("held"))).alias("b"))
                         .groupBy("round", "a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= min_pair_count))
    of_all = counts.where(F.col("a") == EVERY)
    matches = of_all.where(F.col("b") == EVERY).select("round", F.col("n").alias("M"))
    single = of_all.join(names, F.col("b") == F.col("item")).select("round", "item", "item_name", "n")
    return (counts.where((F.col("a") != EVERY) & (F.col("a") != F.col("b"))).withColumnRenamed("n", "nAB")
            .join(matches, "round")
            .join(single.toDF("round", "a", "A_name", "nA"), ["round", "a"])
            .join(single.toDF("round", "b", "B_name", "nB"), ["round", "b"])
            .withColumn("lift", F.col("nAB") / F.col("M") / ((F.col("nA") / F.col("M")) * (F.col("nB") / F.col("M"))))
            .select("round", F.col("A_name").alias("A"), F.col("B_name").alias("B"), "nAB", "nA", "nB", "M", "lift"))


def item_retention(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """Of the matches that took an item, the share still holding it later on.

    An item is taken in the first round that holds it.  ``at_risk`` counts the
    matches with a stored round so many rounds later, ``still_held`` those that
    hold the item in it.
    """
    held = item_presence(items).groupBy("match_id", "item_name").agg(
        F.collect_set("round_index").alias("held"), F.min("round_index").alias("taken"))
    stored = rounds.groupBy("match_id").agg(F.collect_set("round_index").alias("stored"))
    later = (held.join(stored, "match_id")
             .select("item_name", "held", "taken", F.explode("stored").alias("round_index"))
             .where(F.col("round_index") >= F.col("taken")))
    return (later.groupBy("item_name", (F.col("round_index") - F.col("taken")).alias("rounds_after"))
            .agg(F.count("*").alias("at_risk"),
                 F.count_if(F.array_contains("held", F.col("round_index"))).alias("still_held"))
            .withColumn("retention", F.col("still_held") / F.col("at_risk")))


def item_weekly_trend(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """Share and wins of every item in the final baskets of each week.

    A match belongs to the week (from Monday, UTC) of its earliest load.
    Items that no basket of a week holds have a row of zeros there.
    ``share_change`` compares with the week before that has baskets.
    """
    day = F.unix_date(utc_date(F.col("first")))
    # Day 0 was a Thursday.
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))
    week = rounds.groupBy("match_id").agg(F.min("scraped_at").alias("first")).select(
        "match_id", monday.alias("week_start"))
    baskets = materialize(labelled_baskets(rounds, items).join(week, "match_id"))
    matches = baskets.select("week_start", "match_id").distinct().groupBy("week_start").agg(
        F.count("*").alias("n_matches"))
    counted = baskets.groupBy("week_start", "item_name").agg(
        F.count("*").alias("matches"), F.count_if(is_win(F.col("final_result"))).alias("wins"))
    # Every item meets every week: the weeks are one short list on each item.
    weeks = matches.agg(F.collect_list(F.struct("week_start", "n_matches"))).scalar()
    grid = baskets.select("item_name").distinct().select("item_name", F.inline(weeks))
    before = Window.partitionBy("item_name").orderBy("week_start")
    return (grid.join(counted, ["week_start", "item_name"], "left")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("matches", "wins")})
            .withColumn("share", ratio("matches", "n_matches"))
            .withColumn("share_change", F.col("share") - F.lag("share").over(before))
            .select("week_start", "item_name", "n_matches", "matches", "wins", "share", "share_change"))


def frequent_builds(rounds: DataFrame, items: DataFrame, min_share: float = 0.02, least_items: int = 3) -> DataFrame:
    """Sets of items that many players end a match with, and how often they win.

    All sets of ``least_items`` or more that at least ``min_share`` of the
    matches with a final basket hold together.  Sets grow item by item from
    smaller frequent ones, and each size is counted in one pass over the
    baskets, kept as bits.  The lists of items and sets that the passes share
    depend on the share and on how much a basket holds, not on the number of
    matches.
    """
    labelled = labelled_baskets(rounds, items)
    baskets = materialize(labelled.groupBy("match_id").agg(
        F.collect_list("item_name").alias("items"), F.first(is_win(F.col("final_result"))).alias("won"))
        .select("items", F.coalesce("won", F.lit(False)).alias("won")))
    # A hair below the share, so that rounding cannot raise the count it asks for.
    least = max(1, min_share * baskets.count() - 1e-6)
    names = [r["item_name"] for r in baskets.select(F.explode("items").alias("item_name")).groupBy("item_name").count()
             .where(F.col("count") >= least).orderBy("item_name").collect()]
    found = baskets.sparkSession.createDataFrame([], "held array<int>, matches long, wins long")
    blocks = materialize(basket_bits(baskets, names))
    sets = larger_sets([(i,) for i in range(len(names))])
    while sets:
        counts = materialize(count_sets(blocks, len(names), sets).where(F.col("matches") >= least))
        if len(sets[0]) >= least_items:
            found = found.union(counts)
        sets = larger_sets([tuple(r["held"]) for r in counts.select("held").collect()])
    name = F.array(*map(F.lit, names)).cast("array<string>")
    return found.select(F.transform("held", lambda i: F.get(name, i)).alias("items"), "matches", "wins",
                        ratio("wins", "matches").alias("winrate"))


def basket_bits(baskets: DataFrame, names: list[str]) -> DataFrame:
    """Blocks of baskets: a line of bits for each name says which baskets hold
    it, and a last one which were ``won``.
    """
    def pack(batches):
        for batch in batches:
            held = batch.column("items")
            basket = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy(zero_copy_only=False))
            item = pc.index_in(held.flatten(), pa.array(names, held.type.value_type)).to_numpy(zero_copy_only=False)
            known = ~np.isnan(item.astype(float))
            # Lines are filled up to whole 64-bit words.
            bits = np.zeros((len(names) + 1, -(-len(held) // 64) * 64), bool)
            bits[item[known].astype(int), basket[known]] = True
            bits[-1, :len(held)] = batch.column("won").to_numpy(zero_copy_only=False)
            yield pa.record_batch({"bits": pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())})

    return baskets.select("items", "won").mapInArrow(pack, "bits binary")


def count_sets(blocks: DataFrame, n_names: int, sets: list[tuple[int, ...]]) -> DataFrame:
    """How many baskets hold each of ``sets``, all of one size, and how many of them were won."""
    wanted = np.array(sets, np.int32)

    def count(batches):
        matches, wins = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
        for batch in batches:
            for block in batch.column("bits"):
                lines = np.frombuffer(block.as_py(), np.uint64).reshape(n_names + 1, -1)
                for at in range(0, len(wanted), 256):
                    part = slice(at, at + 256)
                    together = np.bitwise_and.reduce(lines[wanted[part]], axis=1)
                    matches[part] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
                    wins[part] += np.bitwise_count(together & lines[-1]).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(matches)
        yield pa.record_batch({"held": pa.array(list(wanted[some]), pa.list_(pa.int32())),
                               "matches": matches[some], "wins": wins[some]})

    return (blocks.mapInArrow(count, "held array<int>, matches long, wins long")
            .groupBy("held").agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins")))


def larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets of one more item all of whose parts are among ``sets`` (sorted tuples of one size)."""
    known, by_start = set(sets), defaultdict(list)
    for held in sorted(sets):
        by_start[held[:-1]].append(held[-1])
    grown = (start + pair for start, ends in by_start.items() for pair in combinations(ends, 2))
    return [held for held in grown if all(part in known for part in combinations(held, len(held) - 1))]
