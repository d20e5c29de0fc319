"""Win rate subtotals, rolling win rates and matches per span of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roundlens.operators import periods as ops
from roundlens.plans.common import SQL_PRESENCE, SQL_ROUNDS, facts, output_dir, sql_with
from roundlens.sources.tables import read_match_files, read_match_rounds


def round_winrate_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rounds won by round, item and match length, with subtotals."""
    return ops.winrate_subtotals(*facts(spark, data_dir))


def item_rolling_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate of each item over the last 28 days, for every day."""
    return ops.rolling_winrate(*facts(spark, data_dir))


def distinct_matches_by_span(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Summarise each day of the logs in ``summary_dir`` and return about how
    many different matches were seen between any two days.
    """
    summaries = f"{output_dir(spark, summary_dir, 'day-summaries')}/matches"
    ops.store_day_summaries(
        ops.sightings_by_day(read_match_rounds(spark, data_dir), read_match_files(spark, data_dir)), summaries)
    return ops.distinct_matches_by_span(spark, summaries)


# Reference SQL (DuckDB): every selection of dimensions counted from the
# rounds themselves, and a search over 28 days for every item and day.
_SELECTIONS = [(r, i, m) for r in (0, 1) for i in (0, 1) for m in (0, 1)]
_SUBTOTAL = """SELECT {round} AS round, {item} AS item_name, {length} AS match_length, count(*) AS rounds,
  count(*) FILTER (WHERE result = 'win') AS wins, count(*) FILTER (WHERE result = 'win') / count(*) AS winrate
FROM {table} GROUP BY ALL HAVING count(*) > 0"""

ROUND_WINRATE_SUBTOTALS_SQL = sql_with(SQL_ROUNDS, SQL_PRESENCE, """rounds AS (
  SELECT *, max(round_index) OVER (PARTITION BY match_id) AS length FROM rounds_dedup)""", """held AS (
  SELECT * FROM rounds JOIN presence USING (match_id, round_index))""") + "\nUNION ALL\n".join(
    _SUBTOTAL.format(round="round_index" if r else "CAST(NULL AS INT)", item="item_name" if i else "CAST(NULL AS TEXT)",
                     length="length" if m else "CAST(NULL AS INT)", table="held" if i else "rounds")
    for r, i, m in _SELECTIONS)

ITEM_ROLLING_WINRATE_SQL = sql_with(SQL_ROUNDS, SQL_PRESENCE, """days AS (
  SELECT match_id, round_index, CAST(timezone('UTC', min(scraped_at)) AS DATE) AS day
  FROM match_rounds GROUP BY ALL)""", """held AS (
  SELECT item_name, day, result FROM rounds_dedup JOIN days USING (match_id, round_index)
  JOIN presence USING (match_id, round_index))""", """calendar AS (
  SELECT item_name, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM days), INTERVAL 1 DAY)) AS DATE) AS day
  FROM held GROUP BY item_name)""") + """
SELECT c.day, c.item_name, count(h.day) AS rounds_held, count(*) FILTER (WHERE h.result = 'win') AS wins,
       CASE WHEN count(h.day) > 0 THEN count(*) FILTER (WHERE h.result = 'win') / count(h.day) END AS winrate
FROM calendar c LEFT JOIN held h ON h.item_name = c.item_name AND h.day BETWEEN c.day - 27 AND c.day
GROUP BY c.day, c.item_name"""
