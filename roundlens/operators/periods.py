"""Win rates with subtotals and over rolling days, and matches per span of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roundlens.functions.stats import is_win, ratio, utc_date
from roundlens.operators.scopes import item_presence, round_map

#: Registers of a day's sketch, as a power of two: a standard error of 1.6 %.
SKETCH_BITS = 12


def _round_facts(rounds: DataFrame) -> DataFrame:
    """Per match a map from round number to whether it was won and its day."""
    result = F.max(F.struct("source_file", "result"))["result"]
    return round_map(rounds, F.struct(is_win(result).alias("won"), utc_date(F.min("scraped_at")).alias("day")), "rounds")


def _held(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Items of stored rounds, with the match's facts and the round's."""
    return (item_presence(items).join(facts, "match_id")
            .withColumn("fact", F.try_element_at("rounds", F.col("round_index"))).where(F.col("fact").isNotNull()))


def winrate_subtotals(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """Rounds and wins by round number, item and match length, with every
    subtotal; a dimension that is summed up is null.

    The logs are reduced once to counts of the finest groups, of which there
    are as many as items, rounds and lengths allow; all other groups are sums
    of these.  A round holds several items, so totals without the item are
    counted from the rounds themselves.
    """
    facts = _round_facts(rounds)
    length = F.array_max(F.map_keys("rounds")).alias("match_length")
    finest = lambda rows, *by: rows.groupBy(*by).agg(F.count("*").alias("rounds"), F.count_if("won").alias("wins"))
    totals = finest(facts.select(length, F.explode("rounds").alias("round", "fact"))
                    .select("round", "match_length", "fact.won"), "round", "match_length")
    held = finest(_held(facts, items).select(F.col("round_index").alias("round"), "item_name", length, "fact.won"),
                  "round", "item_name", "match_length")
    sums = [F.sum("rounds").alias("rounds"), F.sum("wins").alias("wins")]
    round_, item, match_length = F.col("round"), F.col("item_name"), F.col("match_length")
    all_rounds = totals.cube("round", "match_length").agg(*sums).withColumn("item_name", F.lit(None).cast("string"))
    per_item = held.groupingSets([[item], [item, round_], [item, match_length], [item, round_, match_length]],
                                 item, round_, match_length).agg(*sums)
    # Without rounds there is no grand total either.
    return (per_item.unionByName(all_rounds).where(F.col("rounds") > 0)
            .select("round", "item_name", "match_length", "rounds", "wins", ratio("wins", "rounds").alias("winrate")))


def rolling_winrate(rounds: DataFrame, items: DataFrame, days: int = 28) -> DataFrame:
    """For every item and day, the rounds that held it on that day or one of
    the ``days - 1`` before, and their wins.

    A round counts on the day it was first stored.  Rounds are summed by item
    and day first, so the frames run over one row a day.  An item's rows begin
    with its first round and go on to the last day of any round.
    """
    facts = _round_facts(rounds)
    daily = (_held(facts, items).select("item_name", "fact.day", "fact.won").groupBy("item_name", "day")
             .agg(F.count("*").alias("held"), F.count_if("won").alias("won")))
    last_day = facts.select(F.explode("rounds").alias("_", "fact")).agg(F.max("fact.day")).first()[0]
    calendar = daily.groupBy("item_name").agg(F.min("day").alias("first")).select(
        "item_name", F.explode(F.sequence("first", F.lit(last_day).cast("date"))).alias("day"))
    frame = Window.partitionBy("item_name").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    summed = lambda c: F.coalesce(F.sum(c).over(frame), F.lit(0)).cast("long")
    return (calendar.join(daily, ["item_name", "day"], "left")
            .select("day", "item_name", summed("held").alias("rounds_held"), summed("won").alias("wins"))
            .withColumn("winrate", ratio("wins", "rounds_held")))


def sightings_by_day(rounds: DataFrame, files: DataFrame) -> DataFrame:
    """``day`` and ``match_id`` of every stored round row and arrived file."""
    return (rounds.select(F.col("scraped_at").alias("at"), "match_id")
            .unionByName(files.select(F.col("received_at").alias("at"), F.col("match_index").alias("match_id")))
            .where(F.col("match_id").isNotNull()).select(utc_date(F.col("at")).alias("day"), "match_id"))


def store_day_summaries(sightings: DataFrame, summary_dir: str) -> None:
    """Add a sketch of each day's matches to the folder of summaries.

    Only the days in ``sightings`` are touched.  Sketches of one day merge, so
    a day may be added in parts or twice.
    """
    sketches = sightings.groupBy("day").agg(F.hll_sketch_agg("match_id", SKETCH_BITS).alias("matches"))
    sketches.write.mode("append").parquet(summary_dir)


def distinct_matches_by_span(spark: SparkSession, summary_dir: str) -> DataFrame:
    """About how many different matches were seen between any two days on
    which some were, from the stored summaries alone.
    """
    days = (spark.read.schema("day date, matches binary").parquet(summary_dir)
            .groupBy("day").agg(F.hll_union_agg("matches").alias("matches")))
    spans = days.select(F.col("day").alias("first_day")).join(
        days.withColumnRenamed("day", "last_day"), F.col("first_day") <= F.col("last_day"))
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("first_day", "last_day",
                        F.hll_sketch_estimate(F.hll_union_agg("matches").over(so_far)).alias("matches"))
