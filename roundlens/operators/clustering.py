"""Play styles: k-means over final baskets, and the multi-start k-means fit.

Baskets become sparse 0/1 vectors over a capped vocabulary of frequent
final-basket items (at most ``max_items`` names, so the only list that
reaches the driver has a fixed bound).  The fit is MLlib's distributed
k-means, repeated from several seeds; the start with the lowest
within-cluster sum of squares wins.  Each fit runs Lloyd's iterations until
no centre moves (``tol=0``), so at the end every point is assigned to its
nearest centre and every centre is the mean of its points.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlens.operators.scopes import final_items, round_baskets
from roundlens.operators.winrate import cohort_matches
from roundlens.session import materialize

log = logging.getLogger(__name__)


def final_baskets(rounds: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct ``(match_id, item_name)`` of final baskets."""
    return final_items(rounds, items).select("match_id", "item_name")


def item_vocabulary(baskets: DataFrame, min_freq: int = 15, max_items: int = 300) -> DataFrame:
    """The clustering features: items in at least ``min_freq`` final baskets,
    the ``max_items`` most frequent (ties by name), with their rank from 1."""
    freq = (baskets.groupBy("item_name").agg(F.count("*").alias("freq"))
            .where(F.col("freq") >= min_freq))
    top = freq.orderBy(F.desc("freq"), F.asc("item_name")).limit(max_items)
    # The window sees at most max_items rows.
    w = Window.orderBy(F.desc("freq"), F.asc("item_name"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def basket_vectors(baskets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each basket cut to the vocabulary, as a sorted list of names.

    Matches without a vocabulary item give no row.
    """
    kept = baskets.join(F.broadcast(vocabulary.select("item_name")), "item_name", "left_semi")
    return (kept.groupBy("match_id")
            .agg(F.array_sort(F.collect_set("item_name")).alias("items"))
            .withColumn("n_items", F.size("items").cast("int")))


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """The vocabulary names in rank order (a list of at most ``max_items``)."""
    return [r["item_name"] for r in vocabulary.orderBy("rank").select("item_name").collect()]


def basket_features(vectors: DataFrame, vocab: list[str]) -> DataFrame:
    """Sparse binary feature vectors over ``vocab`` for ``basket_vectors`` rows."""
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="items", outputCol="features",
                                              binary=True)
    return cv.transform(vectors).select("match_id", "features")


#: A centre that moves less than this stands still.
SETTLED = 1e-9


def multi_start_kmeans(features: DataFrame, id_col: str, k: int, n_init: int = 20,
                       seed: int = 42, max_iter: int = 300, parallel: int = 8):
    """Fit k-means from ``n_init`` seeds and keep the lowest-cost model.

    The input is written once to the shared folder and cached; up to
    ``parallel`` starts run at the same time as concurrent Spark jobs.  Ties
    in cost go to the earlier seed.  A start that has not converged after
    ``max_iter`` iterations is fitted again with twice as many, until that no
    longer lowers its cost: sums of fractions vary in their last digits with
    the order of rows, so centres may never quite stand still.  With fewer
    rows than ``k`` there are as many clusters as rows.  Returns ``(assignment, model)``;
    ``assignment`` has ``id_col`` and ``cluster``, with clusters renumbered
    by their smallest member so that labels do not depend on the start.
    Raises ``ValueError`` on empty input.
    """
    data = materialize(features.select(id_col, "features"))
    cached = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = cached.count()
        if n == 0:
            raise ValueError("k-means input is empty")
        k_eff = max(1, min(k, n))

        def fit(i: int):
            limit, cost = max_iter, float("inf")
            while True:
                km = KMeans(k=k_eff, seed=seed + i, maxIter=limit, tol=SETTLED,
                            featuresCol="features", predictionCol="_c")
                model = km.fit(cached)
                settled = model.summary.trainingCost >= cost * (1 - SETTLED)
                cost = model.summary.trainingCost
                if model.summary.numIter < limit or settled:
                    return cost, i, model
                log.warning("k-means start %d needs more than %d iterations", i, limit)
                limit *= 2

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, n_init))) as pool:
            fits = list(pool.map(fit, range(n_init)))
        model = min(fits, key=lambda f: (f[0], f[1]))[2]
    finally:
        cached.unpersist()
    raw = model.transform(data).select(id_col, "_c")
    firsts = raw.groupBy("_c").agg(F.min(id_col).alias("_first"))
    # One row per cluster: at most k rows in this window.
    firsts = firsts.withColumn("cluster", (F.row_number().over(Window.orderBy("_first")) - 1)
                               .cast("int"))
    assignment = raw.join(F.broadcast(firsts.select("_c", "cluster")), "_c") \
        .select(id_col, "cluster")
    return assignment, model


def cluster_final_baskets(baskets: DataFrame, k: int = 8, n_init: int = 20, seed: int = 42,
                          min_freq: int = 15, max_items: int = 300) -> DataFrame:
    """K-means play styles of final baskets (distinct ``(match_id, item_name)``).

    Every match whose basket holds a vocabulary item becomes an unscaled 0/1
    vector over the vocabulary.  Returns ``(match_id, cluster)``; fails with
    ``ValueError`` when the basket matrix is empty.
    """
    vocabulary = item_vocabulary(baskets, min_freq, max_items)
    vocab = vocabulary_list(vocabulary)
    if not vocab:
        raise ValueError("empty basket matrix: no item reaches the vocabulary threshold")
    vectors = basket_vectors(baskets, vocabulary)
    assignment, _ = multi_start_kmeans(basket_features(vectors, vocab), "match_id", k,
                                       n_init=n_init, seed=seed)
    return assignment


def cohort_facts(rounds: DataFrame, items: DataFrame, pattern: str | None):
    """Both tables cut to the matches that ever held an item matching ``pattern``."""
    if pattern is None:
        return rounds, items
    cohort = cohort_matches(rounds, items, pattern)
    return (rounds.join(cohort, "match_id", "left_semi"),
            items.join(cohort, "match_id", "left_semi"))


def cluster_baskets(rounds: DataFrame, items: DataFrame, k: int = 8, n_init: int = 20,
                    seed: int = 42, min_freq: int = 15, max_items: int = 300,
                    pattern: str | None = None) -> DataFrame:
    """Assign each match with a vocabulary item in its final basket to one of
    ``k`` play styles; with ``pattern``, only the cohort of matches that ever
    held a matching item is clustered (vocabulary from the cohort too).
    """
    rounds, items = cohort_facts(rounds, items, pattern)
    baskets = materialize(final_baskets(rounds, items))
    return cluster_final_baskets(baskets, k, n_init, seed, min_freq, max_items)


def round_styles(rounds: DataFrame, items: DataFrame, k: int = 8, n_init: int = 20, seed: int = 42,
                 min_freq: int = 15, max_items: int = 300) -> DataFrame:
    """The play style of every round's basket, and of the match's next one.

    Styles are the clusters of the final baskets.  A round belongs to the
    style whose mean final basket is nearest to what is held in it; rounds
    without a vocabulary item give no row.
    """
    baskets = materialize(final_baskets(rounds, items))
    vocabulary = materialize(item_vocabulary(baskets, min_freq, max_items))
    names = vocabulary_list(vocabulary)
    if not names:
        raise ValueError("no final basket holds a vocabulary item")
    finals = basket_features(basket_vectors(baskets, vocabulary), names)
    _, model = multi_start_kmeans(finals, "match_id", k, n_init=n_init, seed=seed)
    held = round_baskets(items.join(F.broadcast(vocabulary.select("item_name")), "item_name", "left_semi"))
    vectors = CountVectorizerModel.from_vocabulary(names, inputCol="items", outputCol="features", binary=True)
    styled = model.transform(vectors.transform(held)).select("match_id", "round_index", F.col("_c").alias("cluster"))
    ahead = Window.partitionBy("match_id").orderBy("round_index")
    return styled.withColumns({"next_round": F.lead("round_index").over(ahead),
                               "next_cluster": F.lead("cluster").over(ahead)})


def style_moves(styles: DataFrame) -> DataFrame:
    """Per round, style and next style: matches, and their share of the
    style's matches in that round.  A match's last round has no next style.
    """
    moves = styles.groupBy("round_index", "cluster", "next_cluster").agg(F.count("*").alias("matches"))
    every = F.sum("matches").over(Window.partitionBy("round_index", "cluster"))
    return moves.withColumn("share", F.col("matches") / every)
