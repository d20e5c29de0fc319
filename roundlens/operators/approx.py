"""Approximate reports for very large logs, and a sampled pair estimate.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quartiles
use Spark's Greenwald-Khanna based ``percentile_approx``; both keep a small
fixed-size sketch per group, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.operators.cooccurrence import cooccurrence
from roundlens.operators.scopes import final_items, final_rounds, item_presence


def approx_item_frequency(items: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per item: exact presence count and approximate distinct matches."""
    return (item_presence(items).groupBy("item_name")
            .agg(F.count("*").alias("cnt"),
                 F.approx_count_distinct("match_id", rsd).alias("matches"))
            .orderBy(F.desc("cnt"), F.asc("item_name")))


def approx_round_reach(rounds: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate number of matches with a stored row at each round."""
    return (rounds.groupBy(F.col("round_index").alias("round"))
            .agg(F.approx_count_distinct("match_id", rsd).alias("n_reached"))
            .orderBy("round"))


def approx_final_round_quantiles(rounds: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per final result: exact match count and approximate quartiles of the
    last round (rank error at most ``n / accuracy``)."""
    q = F.percentile_approx("last_r", [0.25, 0.5, 0.75], accuracy)
    return (final_rounds(rounds).groupBy("final_result")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("final_result", "n",
                    F.col("_q")[0].cast("int").alias("q1"),
                    F.col("_q")[1].cast("int").alias("median"),
                    F.col("_q")[2].cast("int").alias("q3")))


def sample_matches(scope: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep the rows of a deterministic hash sample of matches.

    A match is in the sample when a seeded hash of its id falls below
    ``fraction``; every row of a sampled match is kept, so baskets stay whole.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.col("match_id"), F.lit(seed)), F.lit(buckets))
    return scope.where(h < F.lit(int(round(fraction * buckets))))


def sampled_pair_lift(rounds: DataFrame, items: DataFrame, fraction: float = 0.25,
                      seed: int = 42, min_pair_count: int = 5) -> DataFrame:
    """Estimate final-basket pair lift and PMI from a sample of matches.

    Lift and PMI are ratios of shares, so the sample estimates them directly;
    ``nAB_est`` scales the sampled pair count back to the whole log.
    """
    scope = final_items(rounds, items).select("match_id", "item_name")
    sampled = sample_matches(scope, fraction, seed)
    rep = cooccurrence(sampled, min_pair_count)
    return rep.select("A", "B", F.col("nAB").alias("nAB_sample"),
                      F.round(F.col("nAB") / F.lit(fraction)).cast("bigint").alias("nAB_est"),
                      F.col("M").alias("M_sample"), "lift", "pmi",
                      F.lit(fraction).alias("fraction"))
