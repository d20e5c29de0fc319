"""Flatten, validate and deduplicate a batch of scraped match files.

A batch is a DataFrame in the ``match_files`` layout: one row per file with
its path, match number and nested rounds (item quantities still as text).
The load rules:

* a candidate round is keyed ``(match_id, round_index)`` and a candidate item
  ``(match_id, round_index, item_name)``, names compared exactly;
* an item entry is kept only when its quantity text, trimmed of spaces, is a
  decimal integer above 0, and this filter runs before deduplication, so a
  zero never removes an item;
* candidates with a NULL key, and quantities too large for the store's int
  column, are quarantined, never loaded;
* per key the candidate from the greatest ``source_file`` (string order,
  so ``…_9.json`` beats ``…_10.json``) wins; files that reuse one match
  number therefore merge item by item, while each round comes from one file
  (the caller may name another match id to keep such files apart);
* keys already stored are skipped, so the first write wins, but a later file
  can still add items to a stored round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundlens.functions.stats import count_text_reason, fold_name, utc_date, valid_count
from roundlens.operators.scopes import item_presence, round_map, round_outcomes
from roundlens.schemas import ITEM_KEY, ROUND_KEY
from roundlens.session import broadcast_if_small, materialize


def _match_id(match_id: Column | str) -> Column:
    return (F.col(match_id) if isinstance(match_id, str) else match_id).alias("match_id")


def flatten_rounds(files: DataFrame, match_id: Column | str = "match_index") -> DataFrame:
    """One row per listed round element; repeats inside a file are kept.

    ``result`` is lower-cased and otherwise unchanged (leading spaces stay).
    Files without rounds give no row.  ``match_id`` names the column, or is
    the expression, that tells matches apart.
    """
    r = files.select("source_file", _match_id(match_id),
                     F.explode("rounds").alias("r"))
    return r.select("source_file", "match_id",
                    F.col("r.round_index").alias("round_index"),
                    F.lower(F.col("r.result")).alias("result"),
                    F.col("r.gold").alias("gold"))


def item_entries(files: DataFrame, match_id: Column | str = "match_index") -> DataFrame:
    """One row per item entry with its raw quantity text (``count_text``)."""
    r = files.select("source_file", _match_id(match_id),
                     F.explode("rounds").alias("r"))
    e = r.select("source_file", "match_id", F.col("r.round_index").alias("round_index"),
                 F.explode("r.items").alias("e"))
    return e.select("source_file", "match_id", "round_index",
                    F.col("e.name").alias("item_name"), F.col("e.count").alias("count_text"))


def flatten_round_items(files: DataFrame, match_id: Column | str = "match_index") -> DataFrame:
    """Item entries with a positive integer quantity, parsed to ``item_count``."""
    e = item_entries(files, match_id).withColumn("item_count", valid_count(F.col("count_text")))
    return e.where(F.col("item_count").isNotNull()).select(
        "source_file", "match_id", "round_index", "item_name", "item_count")


def quarantined_item_entries(files: DataFrame) -> DataFrame:
    """Item entries a load drops, with the reason: missing, not_integer, not_positive."""
    e = item_entries(files).withColumn("reason", count_text_reason(F.col("count_text")))
    return e.where(F.col("reason").isNotNull())


def unloadable_items(files: DataFrame, match_id: Column | str = "match_index") -> DataFrame:
    """Item entries with a positive quantity that still cannot be stored: a key
    is NULL (``null_key``) or the quantity exceeds the int column (``too_large``).
    """
    e = item_entries(files, match_id).where(count_text_reason(F.col("count_text")).isNull())
    no_key = F.col(ITEM_KEY[0]).isNull() | F.col(ITEM_KEY[1]).isNull() | F.col(ITEM_KEY[2]).isNull()
    reason = F.when(no_key, F.lit("null_key")).when(
        valid_count(F.col("count_text")).isNull(), F.lit("too_large"))
    return e.withColumn("reason", reason).where(F.col("reason").isNotNull())


def _keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def null_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with a NULL in any key column: they cannot be loaded."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.where(cond)


def dedup_by_source(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``source_file``.

    Ties (copies inside one file) are broken on the value columns, so the
    choice is deterministic.  Rows with a NULL key are dropped.
    """
    return (_keyed(df, keys).groupBy(*keys)
            .agg(F.max(F.struct("source_file", *values)).alias("_w"))
            .select(F.col("_w.source_file").alias("source_file"), *keys,
                    *[F.col(f"_w.{v}").alias(v) for v in values]))


def dedup_batch_rounds(flat_rounds: DataFrame) -> DataFrame:
    """The batch's rounds reduced to one row per round key."""
    return dedup_by_source(flat_rounds, ROUND_KEY, ["result", "gold"]).select(
        "source_file", "match_id", "round_index", "result", "gold")


def dedup_batch_round_items(flat_items: DataFrame) -> DataFrame:
    """The batch's item entries reduced to one row per item key."""
    return dedup_by_source(flat_items, ITEM_KEY, ["item_count"]).select(
        "source_file", "match_id", "round_index", "item_name", "item_count")


def near_matches(rows: DataFrame, ranges: int = 32) -> Column:
    """A condition that holds for the match ids in ``rows`` and few others.

    It lists at most so many ranges of ids that cover them.  Parquet scans skip
    what lies between, since loads write rows sorted by match id.
    """
    parts = (rows.select("match_id").distinct().repartitionByRange(ranges, "match_id")
             .groupBy(F.spark_partition_id()).agg(F.min("match_id"), F.max("match_id")).collect())
    near = F.lit(False)
    for _, least, greatest in parts:
        near |= F.col("match_id").between(F.lit(least), F.lit(greatest))
    return near


def unseen(candidates: DataFrame, stored: DataFrame, keys: list[str], matches: DataFrame | None = None) -> DataFrame:
    """Candidates whose key has no row in ``stored`` (first write wins).

    Of the store only rows of the candidates' own matches are compared: the
    scan skips what is far from them, and their ids, sent to every task if they
    are few enough, drop the rest before any row of the store is shuffled.  The
    ids come from ``matches``, the rows that the candidates were made from, if
    given; candidates grouped by ``keys`` then meet the store where they are.
    """
    ids = materialize((candidates if matches is None else matches)
                      .select("match_id").where(F.col("match_id").isNotNull()).distinct())
    own = stored.select(*keys).where(near_matches(ids)).join(broadcast_if_small(ids), "match_id", "left_semi")
    return candidates.join(own, keys, "left_anti").select(*candidates.columns)


def in_store_order(rows: DataFrame) -> DataFrame:
    """Rows sorted by match id, so that stored files cover narrow id ranges."""
    return rows.repartitionByRange("match_id").sortWithinPartitions("match_id")


def new_round_rows(files: DataFrame, stored_rounds: DataFrame) -> DataFrame:
    """Rows a load of ``files`` appends to the stored rounds."""
    flat = flatten_rounds(files)
    return unseen(dedup_batch_rounds(flat), stored_rounds, ROUND_KEY, flat)


def new_round_item_rows(files: DataFrame, stored_items: DataFrame) -> DataFrame:
    """Rows a load of ``files`` appends to the stored items."""
    return unseen(dedup_batch_round_items(flatten_round_items(files)), stored_items, ITEM_KEY, flatten_rounds(files))


def stamp(df: DataFrame) -> DataFrame:
    """Add the load time ``scraped_at`` (one value per query)."""
    return df.withColumn("scraped_at", F.current_timestamp())


def first_writes(stored: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the one loaded first; of those, the one from the
    greatest source file.  Rows are kept whole.
    """
    values = [c for c in stored.columns if c not in (*keys, "scraped_at", "source_file")]
    first = F.max(F.struct((-F.unix_micros("scraped_at")).alias("_age"), "source_file", "scraped_at", *values))
    return (stored.groupBy(*keys).agg(first.alias("_row"))
            .select(*(c if c in keys else F.col(f"_row.{c}").alias(c) for c in stored.columns)))


def apart_by_repeats(stored: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``stored`` in two parts: rows whose key surely occurs once, and the rest.

    Only hashes of the keys are counted over the whole table.  Two keys that
    share one are in the second part, whose keys may therefore be single, too.
    """
    marked = stored.withColumn("_hash", F.xxhash64(*keys))
    again = materialize(marked.groupBy("_hash").agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select("_hash"))
    again = broadcast_if_small(again)
    return (marked.join(again, "_hash", "left_anti").select(*stored.columns),
            materialize(marked.join(again, "_hash", "left_semi").select(*stored.columns)))


def table_counts(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """One row: the row counts of both stored tables, repeats included."""
    spark = rounds.sparkSession
    return spark.range(1).select(
        rounds.agg(F.count("*")).scalar().alias("rounds_rows"),
        items.agg(F.count("*")).scalar().alias("items_rows"))


def _stored_again(stored: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Keys with several rows, and how many files and values these have.

    Keys are only counted at first; files and values are gathered for those
    few that repeat.
    """
    repeated = materialize(stored.groupBy(*keys).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1))
    return (stored.join(broadcast_if_small(repeated), keys).groupBy(*keys, "n_rows")
            .agg(F.size(F.collect_set("source_file")).cast("bigint").alias("n_files"),
                 F.size(F.collect_set(value)).cast("bigint").alias(name)))


def round_key_violations(rounds: DataFrame) -> DataFrame:
    """Round keys stored in more than one row, with the files and results involved."""
    return _stored_again(rounds, ROUND_KEY, "result", "n_results")


def round_item_key_violations(items: DataFrame) -> DataFrame:
    """Item keys stored in more than one row, with the files and counts involved."""
    return _stored_again(items, ITEM_KEY, "item_count", "n_counts")


def invalid_match_files(files: DataFrame) -> DataFrame:
    """Files that cannot be loaded whole: no match number, no rounds, or a
    round without a round number."""
    n_rounds = F.coalesce(F.size("rounds"), F.lit(0))
    no_index = F.coalesce(
        F.size(F.filter("rounds", lambda r: r["round_index"].isNull())), F.lit(0))
    out = files.select("source_file",
                       F.col("match_index").isNull().alias("missing_match_index"),
                       n_rounds.cast("int").alias("n_rounds"),
                       no_index.cast("int").alias("rounds_without_index"))
    return out.where(F.col("missing_match_index") | (F.col("n_rounds") == 0)
                     | (F.col("rounds_without_index") > 0))


def match_index_collisions(files: DataFrame) -> DataFrame:
    """Match numbers used by files with different contents (a load merges them)."""
    return (files.where(F.col("match_index").isNotNull())
            .groupBy("match_index")
            .agg(F.count("*").alias("n_files"),
                 F.count_distinct("rounds").alias("n_contents"))
            .where(F.col("n_contents") > 1))


def duplicate_match_files(files: DataFrame) -> DataFrame:
    """Files whose match number and rounds repeat an earlier file exactly.

    The first file of each group of copies (string order) is the original.
    Documents are compared by a SHA-256 digest of their JSON form, so only
    digests are shuffled; the group is reduced to its original before the
    join, so a large group of copies never has to sit in one task.
    """
    content = F.to_json(F.struct("match_index", "rounds"), {"ignoreNullFields": "false"})
    f = files.select("source_file", F.sha2(content, 256).alias("digest"))
    originals = (f.groupBy("digest").agg(F.min("source_file").alias("same_as"), F.count("*").alias("_n"))
                 .where(F.col("_n") > 1))
    return (f.join(originals, "digest").where(F.col("source_file") != F.col("same_as"))
            .select("source_file", "same_as"))


def rescrape_conflicts(files: DataFrame, stored_rounds: DataFrame) -> DataFrame:
    """Batch round keys already stored with another result (the stored one stays)."""
    batch = dedup_batch_rounds(flatten_rounds(files)).select(
        *ROUND_KEY, F.col("result").alias("batch_result"), F.col("source_file").alias("batch_file"))
    relevant = stored_rounds.join(batch.select("match_id").distinct(), "match_id", "left_semi")
    stored = round_outcomes(relevant).withColumnRenamed("result", "stored_result")
    j = batch.join(stored, ROUND_KEY, "inner")
    return j.where(~F.col("stored_result").eqNullSafe(F.col("batch_result"))).select(
        "match_id", "round_index", "stored_result", "batch_result", "batch_file")


def orphan_round_items(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """Stored item rounds with no stored round row, and their distinct item count.

    Items look their round up in a per-match map of stored rounds, so both
    tables stay in the match partitioning.
    """
    stored = round_map(rounds, F.count("*"), "_rounds")
    per_round = (item_presence(items).join(stored, "match_id", "left")
                 .where(~F.coalesce(F.map_contains_key("_rounds", F.col("round_index")),
                                    F.lit(False)))
                 .groupBy(*ROUND_KEY).agg(F.count("*").alias("n_items")))
    return per_round


def late_item_additions(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows a later load added to a round stored earlier.

    A round's load time is the earliest ``scraped_at`` of its rows; items look
    it up in a per-match map.  Few rows are late, so the rest is dropped
    before rows of one key and file are merged.
    """
    loaded = round_map(rounds, F.min("scraped_at"), "_loaded")
    late = (items.select(*ITEM_KEY, "source_file", "scraped_at").join(loaded, "match_id")
            .withColumn("round_loaded_at", F.try_element_at("_loaded", F.col("round_index")))
            .where(F.col("scraped_at") > F.col("round_loaded_at")))
    return (late.groupBy(*ITEM_KEY, "source_file", "round_loaded_at")
            .agg(F.max("scraped_at").alias("item_loaded_at"))
            .select(*ITEM_KEY, "source_file", "item_loaded_at", "round_loaded_at"))


def daily_load_summary(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """Per UTC load date: rows written to each table, files and matches touched."""
    r = rounds.select(utc_date(F.col("scraped_at")).alias("load_date"), "source_file", "match_id",
                      F.lit(1).alias("_r"), F.lit(0).alias("_i"))
    i = items.select(utc_date(F.col("scraped_at")).alias("load_date"), "source_file", "match_id",
                     F.lit(0).alias("_r"), F.lit(1).alias("_i"))
    return (r.unionByName(i).groupBy("load_date")
            .agg(F.sum("_r").cast("bigint").alias("rounds_rows"),
                 F.sum("_i").cast("bigint").alias("items_rows"),
                 F.count_distinct("source_file").alias("files"),
                 F.count_distinct("match_id").alias("matches"))
            .orderBy("load_date"))


def case_variant_item_names(items: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Names that differ only by letter case or surrounding white space.

    Names come from the stored items and, if given, from the item entries of
    a batch of files.  ``rows`` counts stored item rows carrying one of the
    variants.
    """
    stored = items.groupBy("item_name").agg(F.count("*").alias("_rows"))
    names = stored
    if files is not None:
        batch = (item_entries(files).select("item_name").where(F.col("item_name").isNotNull())
                 .distinct().withColumn("_rows", F.lit(0).cast("bigint")))
        names = stored.unionByName(batch).groupBy("item_name").agg(F.sum("_rows").alias("_rows"))
    return (names.groupBy(fold_name(F.col("item_name")).alias("folded_name"))
            .agg(F.array_sort(F.collect_set("item_name")).alias("variants"),
                 F.sum("_rows").cast("bigint").alias("rows"))
            .withColumn("n_variants", F.size("variants").cast("int"))
            .where(F.col("n_variants") > 1)
            .select("folded_name", "variants", "n_variants", "rows"))
