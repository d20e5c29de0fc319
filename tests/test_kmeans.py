"""K-means: planted groups come back, and every row is nearest its own centre."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import LongType, StructField, StructType

from roundlens.operators import clustering
from roundlens.operators.clustering import (basket_features, basket_vectors, final_baskets,
                                            item_vocabulary, multi_start_kmeans,
                                            vocabulary_list)
from roundlens.sources.tables import read_match_rounds, read_round_items


def test_planted_groups(spark):
    rows = []
    for g, names in enumerate([["a", "b"], ["c", "d"], ["e", "f"]]):
        rows += [(g * 100 + i, names) for i in range(30)]
    vectors = spark.createDataFrame(rows, "match_id bigint, items array<string>")
    feats = basket_features(vectors, list("abcdef"))
    assignment, _ = multi_start_kmeans(feats, "match_id", 3, n_init=3)
    labels = {r.match_id: r.cluster for r in assignment.collect()}
    groups = [{labels[g * 100 + i] for i in range(30)} for g in range(3)]
    assert all(len(s) == 1 for s in groups)
    assert len(set.union(*groups)) == 3


def test_empty_matrix_fails(spark):
    schema = StructType([StructField("match_id", LongType()),
                         StructField("features", VectorUDT())])
    empty = spark.createDataFrame([], schema)
    with pytest.raises(ValueError):
        multi_start_kmeans(empty, "match_id", 3, n_init=1)


def test_basket_clusters_are_a_lloyd_fixed_point(spark, small_dir):
    rounds, items = read_match_rounds(spark, small_dir), read_round_items(spark, small_dir)
    assignment = clustering.cluster_baskets(rounds, items, k=8, n_init=3)
    baskets = final_baskets(rounds, items)
    vocab = item_vocabulary(baskets)
    names = vocabulary_list(vocab)
    feats = basket_features(basket_vectors(baskets, vocab), names).join(assignment, "match_id")
    data = [(r.cluster, r.features.toArray()) for r in feats.collect()]
    assert {c for c, _ in data} <= set(range(8))
    x = np.array([v for _, v in data])
    labels = np.array([c for c, _ in data])
    centres = {c: x[labels == c].mean(axis=0) for c in set(labels.tolist())}
    ids = sorted(centres)
    dist = np.stack([((x - centres[c]) ** 2).sum(axis=1) for c in ids], axis=1)
    own = dist[np.arange(len(labels)), [ids.index(c) for c in labels]]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    assert assignment.count() == feats.count()


def test_cohort_clustering_keeps_only_the_cohort(spark, small_dir):
    from roundlens.operators.winrate import cohort_matches

    rounds, items = read_match_rounds(spark, small_dir), read_round_items(spark, small_dir)
    cohort = {r.match_id for r in cohort_matches(rounds, items, "staff").collect()}
    got = clustering.cluster_baskets(rounds, items, k=8, n_init=2, pattern="staff").collect()
    assert got and {r.match_id for r in got} <= cohort
    everyone = clustering.cluster_baskets(rounds, items, k=8, n_init=1,
                                          pattern="no such item anywhere").count()
    assert everyone == clustering.cluster_baskets(rounds, items, k=8, n_init=1).count()


def test_fractions_in_any_order_settle(spark):
    rng = np.random.default_rng(4)
    points = np.round(rng.random((400, 3)) / 3, 5)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<double>")
    features = table.repartition(7).select("id", array_to_vector("v").alias("features"))
    assignment, _ = multi_start_kmeans(features, "id", 5, n_init=2, max_iter=2)
    labels = np.array([c for _, c in sorted(map(tuple, assignment.collect()))])
    centres = np.array([points[labels == c].mean(axis=0) for c in range(5)])
    away = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert np.all(away[np.arange(400), labels] <= away.min(axis=1) + 1e-9)
