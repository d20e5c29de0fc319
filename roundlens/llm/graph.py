"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.session import materialize

#: Tables of ids up to this many rows (some 10 MB) are sent to every task.
MAX_BROADCAST_ROWS = 1_000_000


def small(rows: DataFrame) -> DataFrame:
    """``rows``, marked to be broadcast if a count finds few enough of them."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with, directly or
    through others.

    ``links`` has two columns of ids.  Ids without a link to another id are
    left out.  In turn, every id hands its larger neighbours and its smaller
    neighbours over to the smallest one it knows, until each component is a
    star around its smallest id.  No group of links is ever gathered: each
    step takes minima, which are computed before the shuffle, and one join.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = materialize(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .where("high <> low").distinct())
    while True:
        both = edges.union(edges.select("low", "high")).toDF("id", "other")
        nearest = both.groupBy("id").agg(F.min("other").alias("least"))
        up = (both.where("other > id").join(nearest, "id")
              .select(F.col("other").alias("high"), F.least("least", "id").alias("low")).distinct())
        down = up.groupBy("high").agg(F.min("low").alias("least"))
        stars = (up.join(down, "high").where("low <> least").select(F.col("low").alias("high"), "least")
                 .union(down.select("high", "least")).toDF("high", "low").distinct())
        edges = materialize(stars)
        centres = edges.select(F.col("low").alias("high")).distinct()
        if edges.join(centres, "high", "left_semi").isEmpty() and (
                edges.groupBy("high").count().where("count > 1").isEmpty()):
            return edges.toDF("id", "component")
