"""Continuous load: append unseen round and item keys as files arrive.

Within a stream the *first arrival* wins: a key already stored, or written
by an earlier micro-batch, is skipped; inside one micro-batch the earliest
``received_at`` wins and, among files received at the same instant, the
greatest ``source_file``.  Each micro-batch first writes its new rows to a
per-batch log folder and then appends the log to the store, skipping keys
already there, so a batch that is run again after a failure appends exactly
what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlens import schemas
from roundlens.functions.stats import valid_count
from roundlens.operators.ingest import in_store_order, null_key_rows, unloadable_items, unseen
from roundlens.plans.ingest import store_tables
from roundlens.sources.tables import path_exists as exists
from roundlens.streaming.sources import FILES_PER_BATCH, match_file_stream, run_to_end


def _arrival_rank(df: DataFrame) -> DataFrame:
    # Greatest rank = earliest arrival, then greatest file name.
    return df.withColumn("_arr", -F.unix_micros("received_at"))


def first_arrivals(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per key, the round and item candidates of the earliest arrival.

    Returns ``(rounds, items, quarantine)``; the quarantine holds round
    elements with a NULL match number or round number, with their items.
    """
    r = _arrival_rank(files).select("source_file", "_arr",
                                    F.col("match_index").alias("match_id"),
                                    F.explode("rounds").alias("r"))
    rounds = r.select("source_file", "_arr", "match_id",
                      F.col("r.round_index").alias("round_index"),
                      F.lower(F.col("r.result")).alias("result"),
                      F.col("r.gold").alias("gold"), F.col("r.items").alias("_items"))
    quarantine = null_key_rows(rounds, schemas.ROUND_KEY).drop("_arr").withColumnRenamed("_items", "items")
    keyed = rounds.where(F.col("match_id").isNotNull() & F.col("round_index").isNotNull())
    best_round = (keyed.groupBy(*schemas.ROUND_KEY)
                  .agg(F.max(F.struct("_arr", "source_file", "result", "gold")).alias("_w"))
                  .select(F.col("_w.source_file").alias("source_file"), *schemas.ROUND_KEY,
                          F.col("_w.result").alias("result"), F.col("_w.gold").alias("gold")))
    entries = keyed.select("source_file", "_arr", "match_id", "round_index",
                           F.explode("_items").alias("e"))
    entries = entries.select("source_file", "_arr", "match_id", "round_index",
                             F.col("e.name").alias("item_name"),
                             valid_count(F.col("e.count")).alias("item_count"))
    entries = entries.where(F.col("item_count").isNotNull() & F.col("item_name").isNotNull())
    best_item = (entries.groupBy(*schemas.ITEM_KEY)
                 .agg(F.max(F.struct("_arr", "source_file", "item_count")).alias("_w"))
                 .select(F.col("_w.source_file").alias("source_file"), *schemas.ITEM_KEY,
                         F.col("_w.item_count").alias("item_count")))
    return best_round, best_item, quarantine


def _append_new(rows: DataFrame, stored: DataFrame, keys: list[str], matches: DataFrame, log: str, table: str) -> None:
    """Log the rows whose key is not ``stored`` yet and append them to ``table``."""
    spark = rows.sparkSession
    # Only a batch that is run again finds its log, and may find some of its rows in the store.
    again = exists(spark, f"{log}/_SUCCESS")
    if not again:
        new = unseen(rows, stored, keys, matches).withColumn("scraped_at", F.current_timestamp())
        new.select(*stored.columns).write.mode("overwrite").parquet(log)
    logged = spark.read.parquet(log)
    in_store_order(unseen(logged, stored, keys) if again else logged).write.mode("append").parquet(table)


def append_arrivals(spark: SparkSession, files: DataFrame, store_dir: str, batch_id: int) -> None:
    """Load one micro-batch of arrived files into the store."""
    base = store_dir.rstrip("/")
    stored_rounds, stored_items = store_tables(spark, base)
    rounds, items, quarantine = first_arrivals(files)
    quarantine.write.mode("overwrite").parquet(f"{base}/quarantine/stream/batch={batch_id}/rounds")
    unloadable_items(files).write.mode("overwrite").parquet(
        f"{base}/quarantine/stream/batch={batch_id}/round_items")
    matches = files.select(F.col("match_index").alias("match_id"))
    for rows, stored, keys, table in ((rounds, stored_rounds, schemas.ROUND_KEY, "match_rounds"),
                                      (items, stored_items, schemas.ITEM_KEY, "round_items")):
        _append_new(rows, stored, keys, matches, f"{base}/stream_log/{table}/batch={batch_id}", f"{base}/{table}")


def start_stream_load(spark: SparkSession, landing_dir: str, store_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int = FILES_PER_BATCH,
                      available_now: bool = True):
    """Start the continuous load; returns the ``StreamingQuery``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling the landing folder.
    """
    stream = match_file_stream(spark, landing_dir, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: append_arrivals(df.sparkSession, df, store_dir, bid))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_ingest_match_files(spark: SparkSession, landing_dir: str, store_dir: str,
                              checkpoint_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Run the continuous load over every landed file and return the round
    rows the stream appended (from the per-batch log)."""
    run_to_end(start_stream_load(spark, landing_dir, store_dir, checkpoint_dir,
                                 max_files_per_trigger))
    log = f"{store_dir.rstrip('/')}/stream_log/match_rounds"
    if not exists(spark, log):
        return spark.createDataFrame([], schemas.MATCH_ROUNDS).drop("scraped_at")
    return spark.read.parquet(log).select("source_file", "match_id", "round_index", "result", "gold")
