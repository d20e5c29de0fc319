"""Streams that watch feed and store: restarts, late rows and bounded state.

All rows are made up for the tests.
"""

import datetime as dt
import tempfile
import types

import pandas as pd
import pyarrow as pa
import pytest

from roundlens import schemas
from roundlens.streaming import feed

START = dt.datetime(2026, 8, 1)


def at(hours):
    return START + dt.timedelta(hours=hours)


def run_id(hours):
    return at(hours).strftime("%Y-%m-%d_%H-%M-%S")


@pytest.fixture
def base():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def arrive(spark, folder, arrivals):
    """Files given as hours of arrival and of the start of their run."""
    land(spark, folder, [(f"{a}-{b}-{i}", at(a), None if b is None else run_id(b), 1, 1, 1, [])
                         for i, (a, b) in enumerate(arrivals)], schemas.MATCH_FILES)


def test_sessions_survive_a_restart(spark, base):
    landing = f"{base}/landing"
    read = lambda: sorted(map(tuple, feed.scrape_sessions(spark, landing, f"{base}/out", f"{base}/ck", 1).collect()),
                          key=str)
    # Begins 0 and 0.5 are one session; exactly an hour later another one begins.
    arrive(spark, landing, [(1, 0), (1.2, 0.5), (2, 1.5), (2, None), (30, 1), (0.2, 0.4)])
    expected = [(at(0), at(0.5), 2), (at(1.5), at(1.5), 1), (None, None, 2)]
    assert read() == sorted(expected, key=str)
    assert read() == sorted(expected, key=str)
    arrive(spark, landing, [(200, 199), (201, 199.5), (202, 3)])
    expected = [*expected[:2], (at(199), at(199.5), 2), (None, None, 3)]
    assert read() == sorted(expected, key=str)


def test_sliding_hours_leave_the_state(spark, base):
    landing = f"{base}/landing"
    for day in range(6):
        arrive(spark, landing, [(24 * day + h, 24 * day + h - 200) for h in range(24)])
    query = feed.start_arrivals_stream(spark, landing, f"{base}/out", f"{base}/ck", 1)
    query.awaitTermination()
    held = [p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators]
    # A day has 144 windows, and six days have 864.
    assert len(held) >= 6 and max(held) < 300
    rows = feed.arrivals_by_sliding_hour(spark, landing, f"{base}/out", f"{base}/ck", 1).collect()
    assert len(rows) == 6 * 24 * 6 and {(r.files, r.late_files) for r in rows} == {(1, 1)}
