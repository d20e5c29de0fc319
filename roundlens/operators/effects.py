"""The effect of items on the odds of winning a round, other things being equal."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlens.operators.scopes import item_presence, round_outcomes
from roundlens.session import materialize

#: Longest list of item names that one model takes; its coefficients are on the driver.
MAX_FEATURES = 1_000_000


def item_win_effects(rounds: DataFrame, items: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Per item the rounds that held it and its odds ratio of winning.

    A logistic regression over all won and lost rounds, with one feature per
    item held and one per round number.  ``penalty`` times the sum of squared
    coefficients is added to the mean loss, which keeps rare items near 1.
    """
    schema = "item_name string, rounds_held long, odds_ratio double"
    spark = rounds.sparkSession
    seen = round_outcomes(rounds).where(F.col("result").isin("win", "loss"))
    held = item_presence(items).groupBy("match_id", "round_index").agg(F.collect_list("item_name").alias("items"))
    # Names are marked, so that an item called like a round stays apart.
    names = F.coalesce("items", F.array().cast("array<string>"))
    marked = F.concat(F.transform(names, lambda i: F.concat(F.lit("item "), i)),
                      F.array(F.concat(F.lit("round "), F.col("round_index").cast("string"))))
    observed = materialize(seen.join(held, ["match_id", "round_index"], "left").select(
        (F.col("result") == "win").cast("double").alias("label"), marked.alias("held")))
    counts = materialize(observed.select(F.explode("held").alias("name")).groupBy("name").agg(F.count("*").alias("n")))
    if counts.count() > MAX_FEATURES:
        raise ValueError(f"more than {MAX_FEATURES} item names")
    found = {r["name"]: r["n"] for r in counts.orderBy("name").collect()}
    if observed.select("label").distinct().count() < 2:
        return spark.createDataFrame([], schema)
    vectors = CountVectorizerModel.from_vocabulary(list(found), inputCol="held", outputCol="features", binary=True)
    # The library halves the squares.
    fit = LogisticRegression(regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-10)
    model = fit.fit(vectors.transform(observed).select("label", "features"))
    rows = [(name.removeprefix("item "), n, float(c)) for (name, n), c in zip(found.items(), model.coefficients)
            if name.startswith("item ")]
    return spark.createDataFrame(rows, schema).withColumn("odds_ratio", F.exp("odds_ratio"))
