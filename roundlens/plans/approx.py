"""Approximate reports and sampled estimates for very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roundlens.operators import approx as ops
from roundlens.plans.common import facts
from roundlens.sources.tables import read_match_rounds, read_round_items


def approx_item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item frequency with approximate distinct match counts."""
    return ops.approx_item_frequency(read_round_items(spark, data_dir))


def approx_round_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate matches reaching each round."""
    return ops.approx_round_reach(read_match_rounds(spark, data_dir))


def approx_final_round_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of match length per final result."""
    return ops.approx_final_round_quantiles(read_match_rounds(spark, data_dir))


def sampled_pair_lift(spark: SparkSession, data_dir: str, fraction: float = 0.25,
                      seed: int = 42, min_pair_count: int = 5) -> DataFrame:
    """Final-basket pair lift estimated from a hash sample of matches."""
    return ops.sampled_pair_lift(*facts(spark, data_dir), fraction=fraction, seed=seed,
                                 min_pair_count=min_pair_count)
