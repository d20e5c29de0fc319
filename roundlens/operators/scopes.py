"""Building blocks: item presences, round outcomes and a match's last round.

Nearly every report is per match first (its last round, its final basket,
its last few rounds) and per item second.  So the item table is shuffled
once, by ``match_id``, and every later step that is keyed by the match runs
inside those partitions: the join of items to their match's rounds and the
per-match baskets need no further exchange.  Only small partial aggregates
per item or per round cross the network after that.

Repeated rows are collapsed *before* that shuffle: each task first gathers
the distinct rows of every match it reads (a partial ``collect_set``), so a
group of copies, however large, reaches the shuffle as one row.  After
deduplication a match holds at most a few hundred rows (18 rounds of a
bounded basket), so partitioning by match never gathers an unbounded group,
while grouping by item first would send the hot item's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.functions.stats import is_win


def distinct_by_match(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct ``(match_id, *cols)`` rows, hash-partitioned by ``match_id``.

    Copies are merged map-side (partial ``collect_set`` per match) before the
    one shuffle by match, then the per-match sets are unpacked again.
    """
    sets = df.groupBy("match_id").agg(F.collect_set(F.struct(*cols)).alias("_rows"))
    return sets.select("match_id", F.inline("_rows"))


def item_presence(items: DataFrame) -> DataFrame:
    """Distinct ``(match_id, round_index, item_name)``; names compared exactly.

    Partitioned by ``match_id``.
    """
    return distinct_by_match(items, ["round_index", "item_name"])


def round_baskets(items: DataFrame) -> DataFrame:
    """One row per ``(match_id, round_index)``: ``items``, the distinct names held in it."""
    return items.groupBy("match_id", "round_index").agg(F.collect_set("item_name").alias("items"))


def round_outcomes(rounds: DataFrame) -> DataFrame:
    """One row per ``(match_id, round_index)`` with the result of its stored row.

    Where a key was stored more than once, the row with the greatest
    ``source_file`` (string order) gives the result.  Rows equal in key and
    file are copies, so the choice is well defined.  Partitioned by
    ``match_id``.
    """
    keyed = distinct_by_match(rounds, ["round_index", "source_file", "result"])
    return (keyed.groupBy("match_id", "round_index")
            .agg(F.max(F.struct("source_file", "result")).alias("_m"))
            .select("match_id", "round_index", F.col("_m.result").alias("result")))


def match_results(rounds: DataFrame) -> DataFrame:
    """One row per match: ``results``, a map from each stored round number to
    its result.

    A match has at most one entry per round number, so the map is small.
    Joining items to this table on ``match_id`` alone gives every item row
    its round's result without a second shuffle of the items.
    """
    return round_outcomes(rounds).groupBy("match_id").agg(
        F.map_from_entries(F.collect_list(F.struct("round_index", "result"))).alias("results"))


def round_map(rounds: DataFrame, value: F.Column, name: str) -> DataFrame:
    """One row per match: ``name``, a map from each stored round number to
    ``value`` aggregated over that round's rows (e.g. ``F.min("scraped_at")``).

    Items join it on ``match_id`` alone and look their round up, which keeps
    both sides in the match partitioning.
    """
    per_round = rounds.groupBy("match_id", "round_index").agg(value.alias("_v"))
    return per_round.groupBy("match_id").agg(
        F.map_from_entries(F.collect_list(F.struct("round_index", "_v"))).alias(name))


def final_rounds(rounds: DataFrame) -> DataFrame:
    """Per match: ``last_r``, its greatest round index, and that round's result.

    Gaps before the last round do not matter.  Where the last round was
    stored more than once, the row with the greatest ``source_file`` counts.
    One maximum per match, combined map-side.
    """
    last = F.max(F.struct("round_index", "source_file", "result")).alias("last")
    return rounds.groupBy("match_id").agg(last).select(
        "match_id", F.col("last.round_index").alias("last_r"), F.col("last.result").alias("final_result"))


def _near_the_end(rounds: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """Item rows of the last ``n`` round numbers of their match, repeats included.

    Most rows are dropped by this join, before anything is made distinct.
    """
    held = items.select("match_id", "round_index", "item_name")
    return (held.join(final_rounds(rounds), "match_id")
            .where(F.col("round_index").between(F.col("last_r") - F.lit(n - 1), F.col("last_r"))))


def final_items(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """Item presences in each match's last recorded round (its final basket).

    A match whose last round has no item gives no row; items of rounds after
    the last stored round row do not count.
    """
    return _near_the_end(rounds, items, 1).select("match_id", "round_index", "item_name").distinct()


def trailing_items(rounds: DataFrame, items: DataFrame, n: int = 3) -> DataFrame:
    """Distinct ``(match_id, item_name)`` held in round numbers ``last_r-n+1..last_r``.

    The window counts round numbers, not recorded rounds, so a gap shortens it.
    """
    return _near_the_end(rounds, items, n).select("match_id", "item_name").distinct()


def labelled_baskets(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """Final basket items labelled with the match's last round and final result."""
    return (_near_the_end(rounds, items, 1)
            .select("match_id", "item_name", "last_r", "final_result").distinct())


def basket_outcomes(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct ``items`` of every round of either table, and whether it was ``won``.

    Rows of both tables meet in one grouping, so neither is sorted for a join.
    A round without a stored row is never won.
    """
    stored = rounds.select("match_id", "round_index", F.lit(None).cast("string").alias("item_name"),
                           F.struct("source_file", "result").alias("stored"))
    held = items.select("match_id", "round_index", "item_name",
                        F.lit(None).cast(stored.schema["stored"].dataType).alias("stored"))
    return (held.union(stored).groupBy("match_id", "round_index")
            .agg(F.collect_set("item_name").alias("items"), F.max("stored").alias("stored"))
            .select("match_id", "round_index", "items", is_win(F.col("stored.result")).alias("won")))
