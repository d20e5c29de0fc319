"""Relative win rate: per round and item, wins with and without the item.

Both win rates divide by *all* matches that reached the round, so they are
joint shares rather than conditional rates, and ``delta_winrate`` equals
``(2·wins_with − round_wins) / n``.  Wins without the item are computed as
``round_wins − wins_with`` instead of an anti-join: round outcomes are unique
per key, so the subtraction is exact and avoids pairing every winning round
with every item seen at that round number.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.functions.stats import is_win, ratio, wilson_bounds
from roundlens.operators.scopes import basket_outcomes, item_presence, round_outcomes
from roundlens.session import materialize

log = logging.getLogger(__name__)


def round_totals(rounds: DataFrame) -> DataFrame:
    """Per round number: matches that reached it and matches that won it."""
    return (round_outcomes(rounds)
            .groupBy(F.col("round_index").alias("round"))
            .agg(F.count("*").alias("n_reached"),
                 F.count_if(is_win(F.col("result"))).alias("round_wins")))


def item_round_counts(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """Per ``(round, item_name)`` with a presence: holders and winning holders.

    Items of a round without a stored round row count as held, never as won.
    """
    return (basket_outcomes(rounds, items)
            .select("round_index", F.explode("items").alias("item_name"), "won")
            .groupBy(F.col("round_index").alias("round"), "item_name")
            .agg(F.count("*").alias("usage_matches"),
                 F.count_if("won").alias("wins_with")))


def _with_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    return (counts.join(totals, "round", "left")
            .withColumn("n_reached", F.coalesce("n_reached", F.lit(0)).cast("bigint"))
            .withColumn("round_wins", F.coalesce("round_wins", F.lit(0)).cast("bigint")))


def item_usage(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """Per round and item: matches reaching the round and matches holding the item.

    No reach limit; ``usage_rate`` is NULL when no match reached the round.
    """
    pres = item_presence(items)
    usage = (pres.groupBy(F.col("round_index").alias("round"), "item_name")
             .agg(F.count("*").alias("usage_matches")))
    reach = round_totals(rounds).select("round", "n_reached")
    return (usage.join(reach, "round", "left")
            .select("round", "item_name",
                    F.coalesce("n_reached", F.lit(0)).cast("bigint").alias("n_reached"),
                    "usage_matches",
                    ratio("usage_matches", "n_reached").alias("usage_rate")))


def item_round_wins(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """Per round and item: winning matches holding the item and not holding it."""
    both = _with_totals(item_round_counts(rounds, items), round_totals(rounds))
    return both.select("round", "item_name", "round_wins", "wins_with",
                       (F.col("round_wins") - F.col("wins_with")).alias("wins_without"))


def relative_winrate(rounds: DataFrame, items: DataFrame, min_reached: int = 25,
                     z: float = 1.96, ordered: bool = True) -> DataFrame:
    """The relative win rate report with Wilson intervals on both win counts.

    Keeps rounds reached by at least ``min_reached`` matches.  Ordered by
    round, delta descending, reach descending, item name (``ordered=False``
    skips the global sort when the report feeds another operator).
    """
    both = _with_totals(item_round_counts(rounds, items), round_totals(rounds))
    both = both.where(F.col("n_reached") >= min_reached)
    n = F.col("n_reached")
    wins_without = F.col("round_wins") - F.col("wins_with")
    w_lo, w_hi = wilson_bounds(F.col("wins_with"), n, z)
    o_lo, o_hi = wilson_bounds(F.col("wins_without"), n, z)
    out = both.select(
        "round", "item_name", "n_reached", "usage_matches",
        ratio("usage_matches", "n_reached").alias("usage_rate"),
        "wins_with", wins_without.alias("wins_without"),
        ratio("wins_with", "n_reached").alias("winrate_with"),
        ratio(wins_without, n).alias("winrate_without"),
    ).withColumn("delta_winrate", F.col("winrate_with") - F.col("winrate_without"))
    out = out.select("*", w_lo.alias("wilson_with_lo"), w_hi.alias("wilson_with_hi"),
                     o_lo.alias("wilson_without_lo"), o_hi.alias("wilson_without_hi"))
    return in_report_order(out) if ordered else out


def in_report_order(report: DataFrame) -> DataFrame:
    """By round, then the items that gain most first."""
    return report.orderBy(F.asc("round"), F.desc("delta_winrate"), F.desc("n_reached"),
                          F.asc("item_name"))


def item_holders(items: DataFrame, pattern: str) -> DataFrame:
    """Matches that held, in any round, an item whose name matches ``pattern``."""
    return (items.where(F.col("item_name").rlike("(?iu)" + pattern))
            .select("match_id").distinct())


def cohort_matches(rounds: DataFrame, items: DataFrame, pattern: str | None) -> DataFrame:
    """Matches of ``rounds`` that held an item whose name matches ``pattern``.

    The pattern is a Java regular expression searched anywhere in the name,
    ignoring case for all Unicode letters.  If no match qualifies (or the
    pattern is None), every match is kept and a warning is logged.
    """
    every = rounds.select("match_id").distinct()
    if pattern is None:
        return every
    cohort = materialize(every.join(item_holders(items, pattern), "match_id", "left_semi"))
    if cohort.isEmpty():
        log.warning("no match holds an item matching %r; keeping all matches", pattern)
        return every
    return cohort


def cohort_relative_winrate(rounds: DataFrame, items: DataFrame, pattern: str,
                            min_reached: int = 25, z: float = 1.96) -> DataFrame:
    """The relative win rate report over the cohort of ``pattern`` only.

    The cohort comes from the items alone: a match without stored rounds
    joins it, and a pattern that nothing matches gives an empty report.
    """
    cohort = materialize(item_holders(items, pattern))
    r = rounds.join(cohort, "match_id", "left_semi")
    i = items.join(cohort, "match_id", "left_semi")
    return relative_winrate(r, i, min_reached=min_reached, z=z)
