"""Jobs that compare scrapes with the store, and scrape runs with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roundlens.operators import history as ops
from roundlens.operators import scrape_runs
from roundlens.plans.common import output_dir
from roundlens.sources.tables import read_match_files, read_match_rounds


def results_known_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the store said about each listed round when its file arrived."""
    return ops.results_known_at_arrival(read_match_files(spark, data_dir), read_match_rounds(spark, data_dir))


def overlapping_scrape_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many scrape runs were under way together with each run."""
    return scrape_runs.overlapping_runs(scrape_runs.scrape_runs(read_match_files(spark, data_dir)))


def store_rebuild_diff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the round store rebuilt from the latest scrapes to ``out_dir``,
    apart from the old one, and return how the two differ.
    """
    old = read_match_rounds(spark, data_dir)
    rebuilt = f"{output_dir(spark, out_dir, 'rebuilt')}/match_rounds"
    ops.rebuilt_rounds(old, read_match_files(spark, data_dir)).write.parquet(rebuilt)
    return ops.round_store_diff(old, spark.read.parquet(rebuilt))


# Reference SQL (DuckDB) in the direct form: a search per row, all pairs of
# runs, and a comparison key by key.
LISTED_SQL = """listed AS (
  SELECT source_file, received_at, match_index AS match_id, r.round_index AS round_index,
         lower(r.result) AS result, r.gold AS gold
  FROM (SELECT source_file, received_at, match_index, unnest(rounds) AS r FROM match_files)
  WHERE match_index IS NOT NULL AND r.round_index IS NOT NULL)"""

RESULTS_KNOWN_AT_ARRIVAL_SQL = f"""
WITH {LISTED_SQL},
arrivals AS (SELECT DISTINCT source_file, match_id, round_index, received_at FROM listed)
SELECT a.source_file, a.match_id, a.round_index, a.received_at, s.scraped_at AS stored_at, s.result AS stored_result
FROM arrivals a LEFT JOIN match_rounds s
  ON s.match_id = a.match_id AND s.round_index = a.round_index AND s.scraped_at <= a.received_at
QUALIFY row_number() OVER (PARTITION BY a.source_file, a.match_id, a.round_index
                           ORDER BY s.scraped_at DESC NULLS LAST, s.source_file DESC) = 1"""

OVERLAPPING_SCRAPE_RUNS_SQL = """
WITH runs AS (
  SELECT run_id, timezone('UTC', strptime(run_id, '%Y-%m-%d_%H-%M-%S')) AS run_start,
         max(received_at) AS run_end, count(*) AS files
  FROM match_files WHERE run_id IS NOT NULL GROUP BY run_id),
valid AS (SELECT * FROM runs WHERE run_end >= run_start)
SELECT a.run_id, a.run_start, a.run_end, a.files,
       (SELECT count(*) FROM valid b WHERE b.run_id <> a.run_id
          AND b.run_start <= a.run_end AND b.run_end >= a.run_start) AS overlaps,
       (SELECT max(n) FROM (
          SELECT count(*) AS n FROM valid s JOIN valid c
            ON c.run_start <= s.run_start AND c.run_end >= s.run_start
          WHERE s.run_start BETWEEN a.run_start AND a.run_end GROUP BY s.run_id)) AS max_parallel
FROM valid a"""

STORE_REBUILD_DIFF_SQL = f"""
WITH {LISTED_SQL},
latest AS (
  SELECT match_id, received_at, source_file FROM listed
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC, source_file DESC) = 1),
old AS (
  SELECT match_id, round_index, result, gold, count(*) OVER (PARTITION BY match_id, round_index) AS n FROM match_rounds
  QUALIFY row_number() OVER (PARTITION BY match_id, round_index ORDER BY source_file DESC) = 1),
new AS (
  SELECT match_id, round_index, result, gold FROM listed SEMI JOIN latest USING (match_id, source_file)
  QUALIFY row_number() OVER (PARTITION BY match_id, round_index
                             ORDER BY result DESC NULLS LAST, gold DESC NULLS LAST) = 1
  UNION ALL
  SELECT match_id, round_index, result, gold FROM old WHERE match_id NOT IN (SELECT match_id FROM latest)),
both_sides AS (
  SELECT coalesce(o.match_id, w.match_id) AS match_id, coalesce(o.round_index, w.round_index) AS round_index,
         CASE WHEN o.match_id IS NULL THEN 'added' WHEN w.match_id IS NULL THEN 'removed'
              WHEN o.result IS DISTINCT FROM w.result OR o.gold IS DISTINCT FROM w.gold THEN 'changed'
              WHEN o.n > 1 THEN 'repeated' END AS change,
         coalesce(o.n, 0) AS old_rows, o.result AS old_result, o.gold AS old_gold,
         w.result AS new_result, w.gold AS new_gold
  FROM old o FULL JOIN new w ON o.match_id = w.match_id AND o.round_index = w.round_index)
SELECT * FROM both_sides WHERE change IS NOT NULL"""
