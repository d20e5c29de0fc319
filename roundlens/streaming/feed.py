"""Streams that watch the feed: scrape sessions, and arrivals per sliding hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.operators.scrape_runs import run_begin
from roundlens.sources.tables import path_exists
from roundlens.streaming.sources import (FILES_PER_BATCH, last_moment, late_run, match_file_stream, run_to_end,
                                         tick, with_clock)

#: A file on time arrives at most this long after its run began.
ON_TIME = "24 hours"


def start_session_streams(spark: SparkSession, landing_dir: str, clock_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int = FILES_PER_BATCH) -> list:
    """Write finished sessions to ``out_dir``/sessions and late files to
    ``out_dir``/late.

    Runs that begin less than an hour after the one before are one session.  It
    is finished, and leaves the state, once no file of it can be on time any
    more.  Both sinks write each row once, also after a restart.
    """
    files = match_file_stream(spark, landing_dir, max_files_per_trigger)
    begin = run_begin(F.col("run_id"))
    files = files.select("source_file", "received_at", begin.alias("begin")).where(F.col("begin").isNotNull())
    on_time = F.col("received_at").between(F.col("begin"), F.col("begin") + F.expr(f"INTERVAL {ON_TIME}"))
    timed = with_clock(files.where(on_time).select("begin"), "begin", ON_TIME, clock_dir)
    # Runs begin at full seconds, and Spark joins windows that only touch.
    # Spark wants a key besides the session; this one is the same for all rows.
    one_feed = (F.unix_micros("begin") < 0).alias("key")
    sessions = timed.groupBy(F.session_window("begin", "3599 seconds"), one_feed).agg(
        F.min("begin").alias("session_start"), F.max("begin").alias("session_end"), F.count("*").alias("files"))
    return [(rows.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/{name}")
             .option("checkpointLocation", f"{checkpoint_dir}/{name}").trigger(availableNow=True).start())
            for name, rows in (("sessions", sessions.drop("session_window", "key")),
                               ("late", files.where(~on_time).select("source_file")))]


def scrape_sessions(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Read the whole feed, let time go on until every session is finished, and
    return the sessions.  Late files, if any, are one more row without times.
    """
    clock = f"{out_dir}/clock"
    if not path_exists(spark, clock):
        tick(spark, clock)
    drain = lambda: [run_to_end(q) for q in start_session_streams(
        spark, landing_dir, clock, out_dir, checkpoint_dir, max_files_per_trigger)]
    drain()
    last = last_moment(spark, landing_dir, "received_at")
    if last:
        tick(spark, clock, last + dt.timedelta(days=2))
        drain()
    late = spark.read.schema("source_file string").parquet(f"{out_dir}/late").agg(F.count("*").alias("files"))
    sessions = spark.read.schema("session_start timestamp, session_end timestamp, files long").parquet(f"{out_dir}/sessions")
    return sessions.unionByName(late.where("files > 0"), allowMissingColumns=True)


def start_arrivals_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int = FILES_PER_BATCH):
    """Write the counts of every sliding hour to ``out_dir`` as they change.

    An hour leaves the state when files that arrived later than its end by
    another hour have been read.  A micro-batch that is run again replaces its
    own rows.
    """
    files = match_file_stream(spark, landing_dir, max_files_per_trigger).withWatermark("received_at", "1 hour")
    late = late_run(F.col("received_at"), F.col("run_id"))
    counts = files.groupBy(F.window("received_at", "1 hour", "10 minutes")).agg(
        F.count("*").alias("files"), F.count_if(late).alias("late_files"))
    write = lambda rows, batch: rows.select("window.start", "files", "late_files").write.mode("overwrite").parquet(
        f"{out_dir}/batch={batch}")
    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def arrivals_by_sliding_hour(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                             max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Read the whole feed and return the files, and the late ones, of each
    hour that begins at full ten minutes.
    """
    run_to_end(start_arrivals_stream(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger))
    counts = spark.read.schema("start timestamp, files long, late_files long").parquet(out_dir)
    # Counts only grow, so the greatest is the latest.
    return counts.groupBy(F.col("start").alias("window_start")).agg(
        F.max("files").alias("files"), F.max("late_files").alias("late_files"))
