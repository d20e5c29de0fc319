"""Stored history, scrape runs and periods against SQL and worked examples."""

import datetime as dt
import tempfile

import pytest
from roundlens.operators import periods as period_ops
from roundlens.operators import scrape_runs
from roundlens.plans import history, periods
from tests.oracle import spark_vs_sql

JOBS = [(history.results_known_at_arrival, history.RESULTS_KNOWN_AT_ARRIVAL_SQL),
        (history.overlapping_scrape_runs, history.OVERLAPPING_SCRAPE_RUNS_SQL),
        (history.store_rebuild_diff, history.STORE_REBUILD_DIFF_SQL),
        (periods.round_winrate_subtotals, periods.ROUND_WINRATE_SUBTOTALS_SQL),
        (periods.item_rolling_winrate, periods.ITEM_ROLLING_WINRATE_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_job_equals_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert spark_vs_sql(job(spark, folder), sql, folder) > 0


def at(hours):
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=hours)


def test_many_runs_at_once_against_all_pairs(spark):
    import random

    rng = random.Random(1)
    runs = []
    for i in range(300):
        start = rng.choice([rng.randrange(40) * 1800, rng.randrange(400_000)])
        runs.append((f"r{i}", at(start / 3600), at((start + rng.choice([0, 1800, 3600, 60_000, 200_000])) / 3600), 1))
    table = spark.createDataFrame(runs, "run_id string, run_start timestamp, run_end timestamp, files long")
    got = {r.run_id: (r.overlaps, r.max_parallel) for r in scrape_runs.overlapping_runs(table).collect()}
    for name, start, end, _ in runs:
        near = [r for r in runs if r[1] <= end and r[2] >= start]
        most = max(sum(r[1] <= s[1] <= r[2] for r in near) for s in near if s[1] >= start)
        # A run that began earlier counts at this run's start.
        assert got[name] == (len(near) - 1, most)


def test_distinct_matches_within_five_percent(spark, mid_dir):
    from roundlens.sources.tables import read_match_files, read_match_rounds

    seen = {}
    for day, match in period_ops.sightings_by_day(read_match_rounds(spark, mid_dir),
                                                  read_match_files(spark, mid_dir)).distinct().collect():
        seen.setdefault(day, set()).add(match)
    rows = periods.distinct_matches_by_span(spark, mid_dir).collect()
    days, close = sorted(seen), 0
    assert len(rows) == len(days) * (len(days) + 1) // 2
    estimates = {(r.first_day, r.last_day): r.matches for r in rows}
    for i, first in enumerate(days):
        union = set()
        for last in days[i:]:
            union |= seen[last]
            close += abs(estimates[first, last] - len(union)) <= 0.05 * len(union)
    assert close >= 0.95 * len(rows)


def test_a_new_day_needs_only_its_own_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/matches"
    day = lambda n, matches: spark.createDataFrame([(dt.date(2026, 3, n), m) for m in matches], "day date, match_id long")
    period_ops.store_day_summaries(day(1, range(100)), folder)
    period_ops.store_day_summaries(day(3, range(50, 150)), folder)
    period_ops.store_day_summaries(day(3, range(50, 160)), folder)
    got = {(r.first_day.day, r.last_day.day): r.matches
           for r in period_ops.distinct_matches_by_span(spark, folder).collect()}
    assert got == {(1, 1): 100, (3, 3): 110, (1, 3): 160}
