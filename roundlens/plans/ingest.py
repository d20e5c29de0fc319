"""Batch load of scraped match files into the stored tables, and its parts.

The store is a folder with two Parquet tables, ``match_rounds`` and
``round_items``.  A load appends only keys not stored yet, stamped with the
load time, so running the same batch again (or restarting a failed run)
appends nothing.  Appends are idempotent for a single writer; two loads must
not run against one store at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from roundlens import schemas
from roundlens.operators import collisions
from roundlens.operators import ingest as ops
from roundlens.plans.common import output_dir
from roundlens.sources.tables import read_match_documents, read_match_files, read_table


def _read_or_create(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    spark.createDataFrame([], schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def store_tables(spark: SparkSession, store_dir: str,
                 id_type: DataType = LongType()) -> tuple[DataFrame, DataFrame]:
    """The store's two tables, created empty if absent.  ``id_type`` is the
    type of its match ids.
    """
    base = store_dir.rstrip("/")
    typed = lambda schema: StructType(
        [StructField(f.name, id_type) if f.name == "match_id" else f for f in schema])
    return (_read_or_create(spark, f"{base}/match_rounds", typed(schemas.MATCH_ROUNDS)),
            _read_or_create(spark, f"{base}/round_items", typed(schemas.ROUND_ITEMS)))


def load_batch(spark: SparkSession, files: DataFrame, store_dir: str,
               match_id: Column | str = "match_index") -> DataFrame:
    """Append a batch (``match_files`` layout) to the store; return the table counts.

    ``match_id`` says what tells matches apart: by default the match number,
    so files that reuse one merge.  Rounds with a null key, and item entries
    with a null key or a quantity too large to store, are written to a new
    folder of this load below ``<store>/quarantine/`` and never loaded.
    Rounds are appended before items; a run that fails between the two is
    completed by running it again.
    """
    base = store_dir.rstrip("/")
    flat_rounds = ops.flatten_rounds(files, match_id)
    stored_rounds, stored_items = store_tables(spark, base, flat_rounds.schema["match_id"].dataType)
    load = f"{base}/quarantine/load-{uuid.uuid4().hex}"
    ops.null_key_rows(flat_rounds, schemas.ROUND_KEY).write.parquet(f"{load}/rounds")
    ops.unloadable_items(files, match_id).write.parquet(f"{load}/round_items")
    for rows, stored, keys, table in (
            (ops.dedup_batch_rounds(flat_rounds), stored_rounds, schemas.ROUND_KEY, "match_rounds"),
            (ops.dedup_batch_round_items(ops.flatten_round_items(files, match_id)), stored_items,
             schemas.ITEM_KEY, "round_items")):
        new = ops.in_store_order(ops.stamp(ops.unseen(rows, stored, keys, flat_rounds)))
        new.select(*stored.columns).write.mode("append").parquet(f"{base}/{table}")
    return ops.table_counts(*store_tables(spark, base, flat_rounds.schema["match_id"].dataType))


def load_documents(spark: SparkSession, path_glob: str, store_dir: str, multi_line: bool = True,
                   match_id: Column | str = "match_index",
                   source_file: Column | str = "_metadata.file_path") -> DataFrame:
    """Load scraped JSON documents matching ``path_glob`` into the store."""
    files = read_match_documents(spark, path_glob, multi_line, source_file)
    return load_batch(spark, files, store_dir, match_id)


def loaded_rounds(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """The stored rounds with the number of their items and the quantity held."""
    held = items.groupBy(*schemas.ROUND_KEY).agg(
        F.count("*").alias("n_items"), F.sum("item_count").alias("quantity"))
    return (rounds.join(held, schemas.ROUND_KEY, "left")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_items", "quantity")}))


def ingest_match_logs(spark: SparkSession, batch_dir: str, store_dir: str) -> DataFrame:
    """Load the ``match_files`` table under ``batch_dir`` into the store."""
    return load_batch(spark, read_match_files(spark, batch_dir), store_dir)


def separate_colliding_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a batch without merging different matches that share a number.

    Returns which match of its number each file shows.  The batch's rounds and
    items are written below ``out_dir``, or in a new folder, as tables
    ``match_rounds`` and ``round_items`` keyed by match number and variant.
    """
    out, files = output_dir(spark, out_dir, "apart"), read_match_files(spark, data_dir)
    collisions.match_variants(read_table(spark, data_dir, "round_items"), files).write.parquet(f"{out}/match_variants")
    variants = spark.read.parquet(f"{out}/match_variants")
    variant_of = variants.select("source_file", "variant")
    for flat, keys, values, table in (
            (ops.flatten_rounds(files), schemas.ROUND_KEY, ["result", "gold"], "match_rounds"),
            (ops.flatten_round_items(files), schemas.ITEM_KEY, ["item_count"], "round_items")):
        (ops.dedup_by_source(flat.join(variant_of, "source_file"), [*keys, "variant"], values)
         .write.parquet(f"{out}/{table}"))
    return variants.select("source_file", "match_id", "variant", "is_stored")


def flatten_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch's round elements, typed and lower-cased."""
    return ops.flatten_rounds(read_match_files(spark, data_dir))


def flatten_round_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch's item entries with a positive integer quantity."""
    return ops.flatten_round_items(read_match_files(spark, data_dir))


def quarantined_item_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch's item entries that a load drops, with the reason."""
    return ops.quarantined_item_entries(read_match_files(spark, data_dir))


def dedup_batch_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch's rounds, one per key, from the greatest source file."""
    return ops.dedup_batch_rounds(ops.flatten_rounds(read_match_files(spark, data_dir)))


def dedup_batch_round_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch's items, one per key, from the greatest source file."""
    return ops.dedup_batch_round_items(ops.flatten_round_items(read_match_files(spark, data_dir)))


def new_round_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a load of the batch would append to ``match_rounds``."""
    return ops.new_round_rows(read_match_files(spark, data_dir),
                              read_table(spark, data_dir, "match_rounds"))


def new_round_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a load of the batch would append to ``round_items``."""
    return ops.new_round_item_rows(read_match_files(spark, data_dir),
                                   read_table(spark, data_dir, "round_items"))


def invalid_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the batch that cannot be loaded whole."""
    return ops.invalid_match_files(read_match_files(spark, data_dir))


def match_index_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match numbers that several files use for different contents."""
    return ops.match_index_collisions(read_match_files(spark, data_dir))


def duplicate_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files repeating an earlier file's match number and rounds exactly."""
    return ops.duplicate_match_files(read_match_files(spark, data_dir))


def rescrape_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch round keys already stored with another result."""
    return ops.rescrape_conflicts(read_match_files(spark, data_dir),
                                  read_table(spark, data_dir, "match_rounds"))


# The batch flattened to round elements and item entries, with the count
# text parsed; null keys kept (the queries below drop them where needed).
SQL_FLAT = """elements AS (
  SELECT source_file, received_at, match_index AS match_id, unnest(rounds) AS r FROM match_files),
flat_rounds AS (
  SELECT source_file, received_at, match_id, r.round_index AS round_index,
         lower(r.result) AS result, r.gold AS gold
  FROM elements),
entries AS (
  SELECT source_file, received_at, match_id, r.round_index AS round_index,
         unnest(r.items) AS e FROM elements),
flat_entries AS (
  SELECT source_file, received_at, match_id, round_index, e.name AS item_name,
         e.count AS count_text,
         CASE WHEN regexp_full_match(trim(e.count), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(e.count) AS HUGEINT) END AS count_value
  FROM entries),
flat_items AS (
  SELECT source_file, received_at, match_id, round_index, item_name,
         count_value::INTEGER AS item_count
  FROM flat_entries WHERE count_value > 0 AND count_value <= 2147483647),
batch_rounds AS (
  SELECT source_file, match_id, round_index, result, gold FROM flat_rounds
  WHERE match_id IS NOT NULL AND round_index IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, round_index
                             ORDER BY source_file DESC, result DESC NULLS LAST,
                                      gold DESC NULLS LAST) = 1),
batch_items AS (
  SELECT source_file, match_id, round_index, item_name, item_count FROM flat_items
  WHERE match_id IS NOT NULL AND round_index IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, round_index, item_name
                             ORDER BY source_file DESC, item_count DESC) = 1),
new_rounds AS (
  SELECT * FROM batch_rounds b WHERE NOT EXISTS (
    SELECT 1 FROM match_rounds m WHERE m.match_id = b.match_id AND m.round_index = b.round_index)),
new_items AS (
  SELECT * FROM batch_items b WHERE NOT EXISTS (
    SELECT 1 FROM round_items m WHERE m.match_id = b.match_id AND m.round_index = b.round_index
                                  AND m.item_name = b.item_name))"""

_FLAT_WITH = "WITH " + SQL_FLAT + "\n"

FLATTEN_ROUNDS_SQL = _FLAT_WITH + """
SELECT source_file, match_id, round_index, result, gold FROM flat_rounds"""

FLATTEN_ROUND_ITEMS_SQL = _FLAT_WITH + """
SELECT source_file, match_id, round_index, item_name, item_count FROM flat_items"""

QUARANTINED_ITEM_ENTRIES_SQL = _FLAT_WITH + """
SELECT source_file, match_id, round_index, item_name, count_text,
       CASE WHEN count_text IS NULL THEN 'missing'
            WHEN count_value IS NULL THEN 'not_integer'
            ELSE 'not_positive' END AS reason
FROM flat_entries WHERE count_text IS NULL OR count_value IS NULL OR count_value <= 0"""

DEDUP_BATCH_ROUNDS_SQL = _FLAT_WITH + """
SELECT source_file, match_id, round_index, result, gold FROM batch_rounds"""

DEDUP_BATCH_ROUND_ITEMS_SQL = _FLAT_WITH + """
SELECT source_file, match_id, round_index, item_name, item_count FROM batch_items"""

NEW_ROUND_ROWS_SQL = _FLAT_WITH + """
SELECT source_file, match_id, round_index, result, gold FROM new_rounds"""

NEW_ROUND_ITEM_ROWS_SQL = _FLAT_WITH + """
SELECT source_file, match_id, round_index, item_name, item_count FROM new_items"""

INGEST_MATCH_LOGS_SQL = _FLAT_WITH + """
SELECT (SELECT count(*) FROM match_rounds) + (SELECT count(*) FROM new_rounds) AS rounds_rows,
       (SELECT count(*) FROM round_items) + (SELECT count(*) FROM new_items) AS items_rows"""

INVALID_MATCH_FILES_SQL = """
SELECT * FROM (
  SELECT source_file, match_index IS NULL AS missing_match_index,
         coalesce(len(rounds), 0)::INTEGER AS n_rounds,
         coalesce(len(list_filter(rounds, lambda x: x.round_index IS NULL)), 0)::INTEGER
           AS rounds_without_index
  FROM match_files)
WHERE missing_match_index OR n_rounds = 0 OR rounds_without_index > 0"""

MATCH_INDEX_COLLISIONS_SQL = """
SELECT match_index, count(*) AS n_files, count(DISTINCT rounds) AS n_contents
FROM match_files WHERE match_index IS NOT NULL
GROUP BY match_index HAVING count(DISTINCT rounds) > 1"""

DUPLICATE_MATCH_FILES_SQL = """
SELECT source_file, same_as FROM (
  SELECT source_file,
         first_value(source_file) OVER (PARTITION BY match_index, rounds ORDER BY source_file)
           AS same_as
  FROM match_files)
WHERE source_file <> same_as"""

RESCRAPE_CONFLICTS_SQL = _FLAT_WITH + """,
stored AS (
  SELECT match_id, round_index, result FROM match_rounds
  QUALIFY row_number() OVER (PARTITION BY match_id, round_index ORDER BY source_file DESC) = 1)
SELECT b.match_id, b.round_index, s.result AS stored_result, b.result AS batch_result,
       b.source_file AS batch_file
FROM batch_rounds b JOIN stored s ON s.match_id = b.match_id AND s.round_index = b.round_index
WHERE s.result IS DISTINCT FROM b.result"""
