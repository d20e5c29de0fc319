"""Jobs on how items are held over rounds, matches and weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roundlens.operators import trends as ops
from roundlens.plans.common import facts
from roundlens.sources.tables import read_round_items


def item_pair_rounds(spark: SparkSession, data_dir: str, min_pair_count: int = 20) -> DataFrame:
    """Item pairs held together in the same round, with their lift per round."""
    return ops.item_pair_rounds(read_round_items(spark, data_dir), min_pair_count)


def item_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the matches that took an item, the share still holding it later on."""
    return ops.item_retention(*facts(spark, data_dir))


def item_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and wins of every item in the final baskets of each week."""
    return ops.item_weekly_trend(*facts(spark, data_dir))


def common_builds(spark: SparkSession, data_dir: str, min_share: float = 0.02) -> DataFrame:
    """Sets of three or more items that many players end a match with."""
    return ops.frequent_builds(*facts(spark, data_dir), min_share=min_share)
