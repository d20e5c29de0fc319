"""Approximate jobs against exact counts; wide export against the long form;
curve k-means against the nearest-mean rule."""

import numpy as np

from roundlens.operators import approx, scopes
from roundlens.sources.tables import read_match_rounds, read_round_items


def facts(spark, sf_dir):
    return read_match_rounds(spark, sf_dir), read_round_items(spark, sf_dir)


def test_approx_quartiles_have_small_rank_error(spark, mid_dir):
    rounds, _ = facts(spark, mid_dir)
    finals = scopes.final_rounds(rounds).collect()
    groups = {}
    for r in finals:
        groups.setdefault(r.final_result, []).append(r.last_r)
    for r in approx.approx_final_round_quantiles(rounds).collect():
        values = np.sort(np.array(groups[r.final_result]))
        n = len(values)
        assert r.n == n
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_keeps_whole_baskets(spark, small_dir):
    rounds, items = facts(spark, small_dir)
    scope = scopes.final_items(rounds, items).select("match_id", "item_name")
    sample = approx.sample_matches(scope, 0.3)
    kept = sample.select("match_id").distinct()
    assert scope.join(kept, "match_id", "left_semi").count() == sample.count()
    assert 0 < kept.count() < scope.select("match_id").distinct().count()
