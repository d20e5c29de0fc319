"""Streaming round reach and first-seen matches per arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens.functions.stats import utc_date
from roundlens.sources.tables import path_exists as exists
from roundlens.streaming.sources import FILES_PER_BATCH, late_run, match_file_stream, run_to_end


def arriving_round_keys(stream: DataFrame) -> DataFrame:
    """``(match_id, round_index)`` of every listed round with both keys set."""
    r = stream.select(F.col("match_index").alias("match_id"), F.explode("rounds").alias("r"))
    return (r.select("match_id", F.col("r.round_index").alias("round_index"))
            .where(F.col("match_id").isNotNull() & F.col("round_index").isNotNull()))


def start_round_reach_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                             checkpoint_dir: str, max_files_per_trigger: int = FILES_PER_BATCH,
                             available_now: bool = True):
    """Stream every arriving round key to ``out_dir``.

    The file sink with its checkpoint writes each file's keys exactly once.
    Keys that come again or are stored are left in: the reach is a distinct
    count over both sources, so no micro-batch joins the stored table and the
    stream keeps no state.
    """
    keys = arriving_round_keys(match_file_stream(spark, landing_dir, max_files_per_trigger))
    writer = (keys.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_round_reach(spark: SparkSession, stored_rounds: DataFrame, new_keys_dir: str) -> DataFrame:
    """Round reach over the stored keys plus the keys streamed so far.

    The union is deduplicated (combined map-side), so a key in both sources
    counts once.
    """
    keys = stored_rounds.select("match_id", "round_index")
    if exists(spark, f"{new_keys_dir}/_spark_metadata"):
        keys = keys.unionByName(spark.read.parquet(new_keys_dir).select("match_id", "round_index"))
    return (keys.distinct().groupBy(F.col("round_index").alias("round"))
            .agg(F.count("*").alias("n_reached")).orderBy("round"))


def stream_round_reach(spark: SparkSession, landing_dir: str, stored_rounds: DataFrame,
                       out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Drain the landed files through the reach stream; return the reach."""
    run_to_end(start_round_reach_stream(spark, landing_dir, out_dir, checkpoint_dir,
                                        max_files_per_trigger))
    return current_round_reach(spark, stored_rounds, out_dir)


def _append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def start_new_matches_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                             checkpoint_dir: str, max_files_per_trigger: int = FILES_PER_BATCH,
                             available_now: bool = True):
    """Stream per-file arrival facts and per-match first arrival times.

    Files yield ``(source_file, arrival_date, late)`` rows; match numbers
    are aggregated to their earliest ``received_at`` in streaming state
    (update mode), so the result does not depend on the order in which files
    are processed.  Stored matches are removed when the counts are read, so
    no micro-batch joins the stored table.  Each micro-batch's output is
    written to its own folder, replacing a partial earlier attempt.
    """
    stream = match_file_stream(spark, landing_dir, max_files_per_trigger)
    facts = stream.select("source_file", utc_date(F.col("received_at")).alias("arrival_date"),
                          late_run(F.col("received_at"), F.col("run_id")).alias("late"))
    first = (stream.where(F.col("match_index").isNotNull())
             .select("match_index", "received_at")
             .groupBy("match_index").agg(F.min("received_at").alias("first_received_at")))

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")

    q1 = trig(facts.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_dir}/files")
              .option("checkpointLocation", f"{checkpoint_dir}/files")).start()
    q2 = trig(first.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _append_batch(df, f"{out_dir}/first_seen", bid))
              .option("checkpointLocation", f"{checkpoint_dir}/first_seen")).start()
    return q1, q2


def new_matches_by_day(spark: SparkSession, out_dir: str, stored_rounds: DataFrame) -> DataFrame:
    """Per arrival date: files, matches first carried that day (and not
    stored), late files."""
    files = spark.read.parquet(f"{out_dir}/files")
    per_day = files.groupBy("arrival_date").agg(
        F.count("*").alias("files"), F.count_if("late").alias("late_files"))
    first_path = f"{out_dir}/first_seen"
    if exists(spark, first_path):
        stored = stored_rounds.select(F.col("match_id").alias("match_index"))
        first = (spark.read.parquet(first_path).groupBy("match_index")
                 .agg(F.min("first_received_at").alias("t"))
                 .join(stored, "match_index", "left_anti")
                 .groupBy(utc_date(F.col("t")).alias("arrival_date"))
                 .agg(F.count("*").alias("new_matches")))
        per_day = per_day.join(first, "arrival_date", "left")
    else:
        per_day = per_day.withColumn("new_matches", F.lit(None).cast("bigint"))
    return per_day.select("arrival_date", "files",
                          F.coalesce("new_matches", F.lit(0)).cast("bigint").alias("new_matches"),
                          "late_files").orderBy("arrival_date")


def stream_new_matches_by_day(spark: SparkSession, landing_dir: str, stored_rounds: DataFrame,
                              out_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Drain the landed files through the stream; return the daily counts."""
    for q in start_new_matches_stream(spark, landing_dir, out_dir, checkpoint_dir,
                                      max_files_per_trigger):
        run_to_end(q)
    return new_matches_by_day(spark, out_dir, stored_rounds)
