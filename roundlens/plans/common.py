"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roundlens.session import fresh_dir
from roundlens.sources import reports
from roundlens.sources.tables import read_match_rounds, read_round_items


def facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored ``match_rounds`` and ``round_items`` tables."""
    return read_match_rounds(spark, data_dir), read_round_items(spark, data_dir)


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, name)


def write_report(spark: SparkSession, df: DataFrame, out_dir: str, name: str,
                 parquet: bool = True) -> DataFrame:
    """Write ``df`` as ``<name>.csv`` (and a ``<name>.parquet`` copy).

    The Parquet copy is written from the same plan and then read back, so
    callers get the stored report without recomputing it.
    """
    pq = f"{out_dir}/{name}.parquet"
    if parquet:
        reports.write_parquet(df, pq)
        stored = spark.read.parquet(pq)
        reports.write_csv(stored, f"{out_dir}/{name}.csv")
        return stored
    reports.write_csv(df, f"{out_dir}/{name}.csv")
    return df


# Reference SQL (DuckDB, over views named after the tables) that states what
# the jobs return, written in the direct form: real distinct counts, a
# NOT EXISTS for wins without an item and a self-join for pairs.  The tests
# compare each job with its SQL.  These are the shared common table
# expressions: the winning row of each stored round, each match's last
# round, the distinct item presences and the final and trailing scopes.
SQL_ROUNDS = """rounds_dedup AS (
  SELECT match_id, round_index, result FROM match_rounds
  QUALIFY row_number() OVER (PARTITION BY match_id, round_index ORDER BY source_file DESC) = 1)"""

SQL_LAST = """last_rounds AS (
  SELECT match_id, max(round_index) AS last_r FROM match_rounds GROUP BY match_id)"""

SQL_FINALS = """finals AS (
  SELECT l.match_id, l.last_r, d.result AS final_result
  FROM last_rounds l JOIN rounds_dedup d ON d.match_id = l.match_id AND d.round_index = l.last_r)"""

SQL_PRESENCE = """presence AS (
  SELECT DISTINCT match_id, round_index, item_name FROM round_items)"""

SQL_FINAL_ITEMS = """final_items AS (
  SELECT p.match_id, p.round_index, p.item_name
  FROM presence p JOIN last_rounds l ON p.match_id = l.match_id AND p.round_index = l.last_r)"""

SQL_TRAILING_ITEMS = """trailing_scope AS (
  SELECT DISTINCT p.match_id, p.item_name
  FROM presence p JOIN last_rounds l ON p.match_id = l.match_id
  WHERE p.round_index BETWEEN l.last_r - 2 AND l.last_r)"""


def sql_with(*ctes: str) -> str:
    """``WITH`` clause of the given common table expressions."""
    return "WITH " + ",\n".join(ctes) + "\n"
