"""Scrape runs, and which of them were under way together.

Runs that overlap are counted, not paired: a run overlaps with all that began
before its end, but for those that had ended before its start.  Time is cut
into hours; running counts inside an hour go on from the totals of the hours
before.  A run id names a second, so an hour holds at most 3,600 starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundlens.session import materialize

HOUR = 3_600_000_000


def run_begin(run_id: Column) -> Column:
    """The moment that a run id 'YYYY-MM-DD_HH-MM-SS' (UTC) names, else null."""
    return F.try_to_timestamp(F.concat(run_id, F.lit("Z")), F.lit("yyyy-MM-dd_HH-mm-ssX"))


def scrape_runs(files: DataFrame) -> DataFrame:
    """``run_id``, ``run_start``, ``run_end`` (when its last file arrived) and
    ``files`` of every run that does not end before it starts.
    """
    runs = (files.where(run_begin(F.col("run_id")).isNotNull()).groupBy("run_id")
            .agg(F.max("received_at").alias("run_end"), F.count("*").alias("files")))
    return (runs.select("run_id", run_begin(F.col("run_id")).alias("run_start"), "run_end", "files")
            .where(F.col("run_end") >= F.col("run_start")))


def _running_counts(runs: DataFrame) -> DataFrame:
    """For the start and the end of every run: ``started``, the runs that have
    begun by then, and ``ended``, those that ended before.
    """
    marks = runs.select("run_id", F.inline(F.array(
        F.struct(F.unix_micros("run_start").alias("at"), F.lit(1).alias("start"), F.lit(0).alias("end")),
        F.struct(F.unix_micros("run_end").alias("at"), F.lit(0).alias("start"), F.lit(1).alias("end")))))
    marks = marks.withColumn("hour", F.floor(F.col("at") / HOUR))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = marks.groupBy("hour").agg(F.sum("start").alias("starts"), F.sum("end").alias("ends"))
    hours = hours.select("hour", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("starts", "ends")))
    inside = Window.partitionBy("hour").orderBy("at")
    count = lambda c, last: F.coalesce(F.sum(c).over(inside.rangeBetween(Window.unboundedPreceding, last)), F.lit(0))
    return (marks.withColumns({"_s": count("start", 0), "_e": count("end", -1)}).join(hours, "hour")
            .select("run_id", "hour", "at", "start", (F.col("starts") + F.col("_s")).alias("started"),
                    (F.col("ends") + F.col("_e")).alias("ended")))


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """``runs`` with ``overlaps``, the number of other runs that were under way
    at some moment together with it, and ``max_parallel``, the most at once.
    """
    marks = materialize(_running_counts(runs))
    starts = marks.where("start = 1").select("hour", "at", (F.col("started") - F.col("ended")).alias("parallel"))
    # The most at once is reached when some run starts: in the hour of the
    # start or of the end, or else at the peak of an hour between them.
    by_hour = starts.groupBy("hour").agg(F.collect_list(F.struct("at", "parallel")).alias("starts"))
    peaks = starts.groupBy("hour").agg(F.max("parallel").alias("peak"))
    span = peaks.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    every = span.select("first", F.explode(F.sequence("first", "last")).alias("hour")).join(peaks, "hour", "left")
    peaks = every.agg(F.min("first").alias("first"), F.sort_array(F.collect_list(
        F.struct("hour", F.coalesce("peak", F.lit(0)).alias("peak")))).alias("hours"))
    counts = marks.groupBy("run_id").agg(
        F.min("at").alias("from"), F.max("at").alias("to"),
        (F.max("started") - F.min("ended") - 1).alias("overlaps"))
    counts = counts.withColumns({"hour": F.floor(F.col("from") / HOUR), "last_hour": F.floor(F.col("to") / HOUR)})
    within = lambda column: F.array_max(F.transform(
        F.filter(column, lambda s: s["at"].between(F.col("from"), F.col("to"))), lambda s: s["parallel"]))
    ends = by_hour.select(F.col("hour").alias("last_hour"), F.col("starts").alias("last_starts"))
    between = F.slice("hours", (F.col("hour") - F.col("first") + 2).cast("int"),
                      F.greatest(F.col("last_hour") - F.col("hour") - 1, F.lit(0)).cast("int"))
    most = (counts.join(by_hour, "hour").join(ends, "last_hour", "left").crossJoin(F.broadcast(peaks))
            .select("run_id", "overlaps", F.greatest(
                within("starts"), within("last_starts"), F.array_max(F.transform(between, lambda h: h["peak"])))
                .alias("max_parallel")))
    return runs.join(most, "run_id").select(*runs.columns, "overlaps", "max_parallel")
