"""Tell matches apart where the site used one match number for several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roundlens.operators.scopes import item_presence
from roundlens.session import broadcast_if_small, materialize

#: The items of a match as (round, name) pairs.
CONTENT = "array<struct<round_index: int, item_name: string>>"


def _file_contents(files: DataFrame) -> DataFrame:
    """``match_id``, ``source_file`` and the sorted ``content`` of every file with a match number."""
    none = F.array().cast(CONTENT)
    pairs = F.transform(F.coalesce("rounds", F.array().cast(files.schema["rounds"].dataType)), lambda r: F.coalesce(
        F.transform(r["items"], lambda i: F.struct(r["round_index"].alias("round_index"), i["name"].alias("item_name"))),
        none))
    known = F.filter(F.flatten(pairs), lambda p: p["round_index"].isNotNull() & p["item_name"].isNotNull())
    return files.where(F.col("match_index").isNotNull()).select(
        F.col("match_index").alias("match_id"), "source_file", F.array_sort(F.array_distinct(known)).alias("content"))


def _stored_contents(items: DataFrame, numbers: DataFrame) -> DataFrame:
    """The same of the stored matches with the given numbers, without a file."""
    near = items.join(broadcast_if_small(numbers), "match_id", "left_semi")
    return (item_presence(near).groupBy("match_id")
            .agg(F.array_sort(F.collect_list(F.struct("round_index", "item_name"))).cast(CONTENT).alias("content"))
            .select("match_id", F.lit(None).cast("string").alias("source_file"), "content"))


def match_variants(items: DataFrame, files: DataFrame) -> DataFrame:
    """Which match of its number each file shows: ``source_file``, ``match_id``,
    ``variant`` and ``is_stored``.

    Two scrapes of a number show one match if they share at least half of all
    (round, item) pairs that either has, directly or through other scrapes.
    Scrapes without items are matches of their own.  Variants count from 0: the
    stored match first, then by smallest file name.  Files without a number
    are left out.

    Equal scrapes are merged first, so only different contents of one number
    are compared, and only the stored matches of the batch are read.
    """
    scrapes = _file_contents(files)
    sources = scrapes.union(_stored_contents(items, scrapes.select("match_id").distinct()))
    # The stored match sorts before all files.  Empty scrapes stay apart.
    name = F.struct(F.col("source_file").isNotNull().alias("is_file"), F.coalesce("source_file", F.lit("")).alias("file"))
    alone = F.when(F.size("content") == 0, F.col("source_file"))
    contents = materialize(sources.groupBy("match_id", "content", alone.alias("alone")).agg(
        F.min(name).alias("name"), F.collect_list("source_file").alias("files")))

    other = contents.select("match_id", F.col("name").alias("other"), F.col("content").alias("other_content"))
    shared = F.size(F.array_intersect("content", "other_content"))
    links = materialize(
        contents.join(other, "match_id").where(F.col("name") != F.col("other"))
        .where((shared > 0) & (3 * shared >= F.size("content") + F.size("other_content")))
        .select("match_id", "name", "other"))
    group = contents.select("match_id", "name", F.col("name").alias("first"))
    while True:
        # Everyone takes the smallest name that a neighbour has come to know.
        heard = (links.join(group.select("match_id", F.col("name").alias("other"), F.col("first").alias("theirs")),
                            ["match_id", "other"])
                 .groupBy("match_id", "name").agg(F.min("theirs").alias("theirs")))
        moved = materialize(group.join(heard, ["match_id", "name"], "left").select(
            "match_id", "name", F.least("first", "theirs").alias("first"), (F.col("theirs") < F.col("first")).alias("new")))
        group = moved.drop("new")
        if moved.where("new").isEmpty():
            break

    variant = F.dense_rank().over(Window.partitionBy("match_id").orderBy("first")) - 1
    return (group.withColumn("variant", variant).join(contents, ["match_id", "name"])
            .select(F.explode("files").alias("source_file"), "match_id", "variant",
                    (~F.col("first.is_file")).alias("is_stored")))
