"""Which item takes the place of which from one round to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roundlens.operators.scopes import item_presence
from roundlens.session import broadcast_if_small, materialize


def item_replacements(items: DataFrame) -> DataFrame:
    """Ordered pairs of an item given up and one gained in the same step.

    A step leads from a round with items to the next round number, if that has
    items too.  ``n_both`` counts the steps that drop ``dropped`` and gain
    ``gained``, ``matches`` their matches, and ``lift`` compares ``n_both`` to
    what two independent moves would give.

    Steps are found and pairs counted inside each match, so one row per match
    and pair is all that is shuffled to the pairs, and counts are combined
    before that.
    """
    baskets = item_presence(items).groupBy("match_id", "round_index").agg(F.collect_list("item_name").alias("held"))
    ahead = Window.partitionBy("match_id").orderBy("round_index")
    steps = materialize(
        baskets.withColumns({"next": F.lead("round_index").over(ahead), "then": F.lead("held").over(ahead)})
        .where(F.col("next") == F.col("round_index") + 1)
        .select("match_id", F.array_except("held", "then").alias("out"), F.array_except("then", "held").alias("in")))
    pairs = (steps.select("match_id", "in", F.explode("out").alias("dropped"))
             .select("match_id", "dropped", F.explode("in").alias("gained"))
             .groupBy("match_id", "dropped", "gained").agg(F.count("*").alias("n"))
             .groupBy("dropped", "gained").agg(F.sum("n").alias("n_both"), F.count("*").alias("matches")))

    def moves(column: str, name: str) -> DataFrame:
        return broadcast_if_small(materialize(
            steps.select(F.explode(column).alias(name)).groupBy(name).agg(F.count("*").alias(f"n_{name}"))))

    lift = F.col("n_both") * F.col("n_steps").cast("double") / (F.col("n_dropped").cast("double") * F.col("n_gained"))
    return (pairs.join(moves("out", "dropped"), "dropped").join(moves("in", "gained"), "gained")
            .withColumn("n_steps", F.lit(steps.count()).cast("long")).withColumn("lift", lift)
            .select("dropped", "gained", "n_both", "matches", "n_dropped", "n_gained", "n_steps", "lift"))
