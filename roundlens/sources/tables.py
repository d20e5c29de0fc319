"""Read the stored tables and raw match documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roundlens import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``, with the
    given or the stored schema.

    A table is either ``<name>.parquet`` (a file or a folder of part files)
    or a folder ``<name>``; the first that exists wins.
    """
    base = data_dir.rstrip("/")
    for path in (f"{base}/{name}.parquet", f"{base}/{name}"):
        try:
            return (spark.read.schema(schema) if schema else spark.read).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    raise FileNotFoundError(f"table {name!r} not found under {data_dir}")


def read_match_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_rounds")


def read_round_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "round_items")


def read_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_files", schemas.MATCH_FILES)


def read_match_documents(spark: SparkSession, path_glob: str, multi_line: bool = True,
                         source_file: Column | str = "_metadata.file_path") -> DataFrame:
    """Scan scraped JSON match documents into the batch layout.

    Documents may carry extra top-level fields (the paged layout adds
    ``runId``, ``pageNo`` and ``matchIndexOnPage``); the explicit schema keeps
    the ones the loader needs.  ``items`` is an object of item name to
    quantity; it becomes a list of ``(name, count)`` entries with the quantity
    as text, as in the ``match_files`` table.  Malformed JSON fails the read.
    ``multi_line`` reads one pretty-printed object per file; turn it off for
    JSON Lines, so that a file can hold many documents.  ``source_file`` says
    what names a document: the path it is read from, or a field or expression,
    such as ``sourceFile``, the path it was scraped to.
    """
    docs = (spark.read.schema(schemas.RAW_DOCUMENT)
            .option("multiLine", multi_line)
            .option("mode", "FAILFAST")
            .json(path_glob))
    rounds = F.transform(
        F.col("rounds"),
        lambda r: F.struct(
            r["roundIndex"].try_cast("int").alias("round_index"),
            r["result"].alias("result"),
            r["gold"].try_cast("int").alias("gold"),
            F.transform(F.map_entries(r["items"]),
                        lambda e: F.struct(e["key"].alias("name"),
                                           e["value"].alias("count"))).alias("items"),
        ))
    return docs.select(
        (F.col(source_file) if isinstance(source_file, str) else source_file).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("runId").alias("run_id"),
        F.col("pageNo").try_cast("int").alias("page_no"),
        F.col("matchIndex").try_cast("bigint").alias("match_index"),
        F.col("matchIndexOnPage").try_cast("int").alias("match_index_on_page"),
        rounds.alias("rounds"),
    )
