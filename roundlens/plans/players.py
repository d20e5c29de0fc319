"""Jobs on what players do next: items they swap and rounds they win."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roundlens.operators import forecast, replacements
from roundlens.plans.common import facts, output_dir, write_report
from roundlens.sources.reports import write_parquet
from roundlens.sources.tables import read_round_items


def item_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that players give up just as they gain another."""
    return replacements.item_replacements(read_round_items(spark, data_dir))


def next_round_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chance of each match to win its next round.

    Writes the forecast and, as report ``forecast_quality``, its log loss beside
    that of a constant forecast, below ``out_dir`` or in a new folder.
    """
    out = output_dir(spark, out_dir, "forecast")
    write_parquet(forecast.next_round_forecast(*facts(spark, data_dir)), f"{out}/next_round_forecast.parquet")
    stored = spark.read.parquet(f"{out}/next_round_forecast.parquet")
    write_report(spark, forecast.forecast_quality(stored), out, "forecast_quality")
    return stored


ITEM_REPLACEMENTS_SQL = """
WITH held AS (SELECT DISTINCT match_id, round_index, item_name FROM round_items),
baskets AS (SELECT DISTINCT match_id, round_index FROM held),
steps AS (
  SELECT a.match_id, a.round_index FROM baskets a
  JOIN baskets b ON b.match_id = a.match_id AND b.round_index = a.round_index + 1),
outs AS (
  SELECT s.match_id, s.round_index, h.item_name AS dropped FROM steps s JOIN held h USING (match_id, round_index)
  WHERE NOT EXISTS (SELECT 1 FROM held n WHERE n.match_id = s.match_id AND n.round_index = s.round_index + 1
                    AND n.item_name = h.item_name)),
ins AS (
  SELECT s.match_id, s.round_index, n.item_name AS gained FROM steps s
  JOIN held n ON n.match_id = s.match_id AND n.round_index = s.round_index + 1
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.match_id = s.match_id AND h.round_index = s.round_index
                    AND h.item_name = n.item_name)),
both_moves AS (
  SELECT dropped, gained, count(*) AS n_both, count(DISTINCT match_id) AS matches
  FROM outs JOIN ins USING (match_id, round_index) GROUP BY ALL)
SELECT dropped, gained, n_both, matches, n_dropped, n_gained, n_steps,
       n_both * n_steps / (n_dropped * n_gained) AS lift
FROM both_moves
JOIN (SELECT dropped, count(*) AS n_dropped FROM outs GROUP BY ALL) USING (dropped)
JOIN (SELECT gained, count(*) AS n_gained FROM ins GROUP BY ALL) USING (gained)
CROSS JOIN (SELECT count(*) AS n_steps FROM steps)"""
