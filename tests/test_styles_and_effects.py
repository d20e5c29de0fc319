"""Store repair, moves between play styles, and win effects against direct Python."""

import numpy as np
import pytest

from roundlens.operators import clustering, forecast
from roundlens.operators.ingest import apart_by_repeats
from roundlens.operators.winrate import item_round_counts
from roundlens.sources.tables import read_match_rounds, read_round_items


def test_rows_are_set_apart_by_repeated_keys(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, "c"), (2, 1, "d")], "m long, r int, v string")
    single, repeated = apart_by_repeats(rows, ["m", "r"])
    assert [tuple(r) for r in single.collect()] == [(1, 1, "a")]
    assert sorted(r.v for r in repeated.collect()) == ["b", "b", "c", "d"]


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_wins_are_counted_without_a_join(spark):
    rounds = spark.createDataFrame(
        [(1, 1, "a", "loss"), (1, 1, "b", "win"), (2, 1, "a", None), (3, 2, "a", "win")],
        "match_id long, round_index int, source_file string, result string")
    # Copies count once, and match 4 has no stored round.
    items = spark.createDataFrame([(1, 1, "Axe"), (1, 1, "Axe"), (2, 1, "Axe"), (4, 1, "Axe"), (4, 1, "Bow")],
                                  "match_id long, round_index int, item_name string")
    counts = item_round_counts(rounds, items)
    assert sorted(map(tuple, counts.collect())) == [(1, "Axe", 3, 1), (1, "Bow", 1, 0)]
    assert "Join" not in plan_of(counts)


def test_two_kinds_of_baskets_are_two_styles(spark):
    baskets = spark.createDataFrame([(m, name) for m in range(40) for name in (("Axe", "Bow") if m % 2 else ("Cap",))],
                                    "match_id long, item_name string")
    styles = clustering.cluster_final_baskets(baskets, k=2, n_init=2)
    assert {(r.match_id % 2, r.cluster) for r in styles.collect()} == {(0, 0), (1, 1)}


def test_round_baskets_are_gathered_once(spark, small_dir):
    signs = forecast._signs(read_round_items(spark, small_dir), read_match_rounds(spark, small_dir))
    assert plan_of(signs).count("Generate") == 1  # only the rounds' stored rows are unpacked
