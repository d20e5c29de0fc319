"""How likely a match is to win its next round, judged by its rounds so far."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roundlens.functions.stats import is_win
from roundlens.operators.scopes import round_baskets, round_outcomes
from roundlens.session import materialize

#: Places that signs of a match's state are hashed to.
FEATURES = 1 << 14


def _signs(items: DataFrame, rounds: DataFrame) -> DataFrame:
    """Every round that has a next one, with what is known by then as words."""
    so_far = Window.partitionBy("match_id").orderBy("round_index")
    won = is_win(F.col("result"))
    last = [F.lag(won.cast("int"), n).over(so_far) for n in (2, 1, 0)]
    seen = round_outcomes(rounds).withColumns({
        "next_round": F.lead("round_index").over(so_far), "won": F.lead(won).over(so_far),
        "wins": F.sum(won.cast("int")).over(so_far), "played": F.count("*").over(so_far),
        "last": F.concat(*(F.coalesce(x.cast("string"), F.lit("-")) for x in last))})

    def sign(name: str, *columns: str) -> Column:
        return F.concat_ws(" ", F.lit(name), *(F.col(c).cast("string") for c in columns))

    # Each kind of sign has a name, so that an item called like another sign stays apart.
    words = F.concat(
        F.array(sign("round", "round_index"), sign("last", "last"), sign("lost", "lost"), sign("state", "round_index", "lost")),
        F.transform(F.coalesce("items", F.array().cast("array<string>")), lambda i: F.concat(F.lit("item "), i)))
    return (seen.where(F.col("next_round").isNotNull()).withColumn("lost", F.col("played") - F.col("wins"))
            .join(round_baskets(items), ["match_id", "round_index"], "left")
            .select("match_id", "round_index", "next_round", "won", words.alias("signs")))


def next_round_forecast(rounds: DataFrame, items: DataFrame, folds: int = 3, penalty: float = 0.002) -> DataFrame:
    """``p_win`` for every stored round that has a next one, beside whether that was won.

    A logistic regression over the round number, wins and losses so far, the
    last three results and the items held.  Matches are dealt to ``folds`` by
    their id, and each fold is scored by a model of the others, so no match has
    a say in its own forecast.  Signs are hashed: nothing but the model is
    learned, and that has a fixed size.  Where the other folds hold no rounds
    or only one outcome, their share of wins is the forecast, or one half.
    """
    fold = F.pmod(F.xxhash64("match_id"), F.lit(folds)).cast("int")
    hashed = HashingTF(inputCol="signs", outputCol="features", numFeatures=FEATURES, binary=True)
    seen = materialize(hashed.transform(_signs(items, rounds)).select(
        "match_id", "round_index", "next_round", "won", F.col("won").cast("double").alias("label"), "features",
        fold.alias("fold")))
    fit = LogisticRegression(regParam=penalty, standardization=False, maxIter=100)
    scored = []
    for number in range(folds):
        others, own = seen.where(F.col("fold") != number), seen.where(F.col("fold") == number)
        least, share, most = others.agg(F.min("label"), F.avg("label"), F.max("label")).first()
        if least == most:
            own = own.withColumn("p_win", F.lit(0.5 if share is None else share))
        else:
            own = fit.fit(others).transform(own).withColumn("p_win", vector_to_array("probability")[1])
        scored.append(own.select("match_id", "round_index", "next_round", "won", "p_win"))
    found = scored[0]
    for part in scored[1:]:
        found = found.union(part)
    return found


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """``n_rounds`` and the mean ``log_loss`` of a forecast, beside that of
    giving every round the overall share of wins (``constant_log_loss``).
    """
    p = F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), F.when(F.col("won"), F.col("p_win")).otherwise(1 - F.col("p_win"))))
    share = F.avg(F.col("won").cast("double"))
    # A share of 0 or 1 has no loss.
    part = lambda q: F.when(q > 0, -q * F.log(q)).otherwise(0.0)
    return (forecast.agg(F.count("*").alias("n_rounds"), F.avg(-F.log(p)).alias("log_loss"), share.alias("share"))
            .select("n_rounds", "log_loss", (part(F.col("share")) + part(1 - F.col("share"))).alias("constant_log_loss")))
