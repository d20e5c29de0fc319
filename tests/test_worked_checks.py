"""Data checks, quarantine and loads on tiny hand-worked tables (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roundlens import schemas
from roundlens.operators import clustering, ingest, scopes, winrate
from roundlens.plans import ingest as job
from tests.test_kmeans import basket_features

DAY = [dt.datetime(2026, 3, d) for d in range(1, 5)]


@pytest.fixture(scope="module")
def store(spark):
    """Match 1: round 1 stored twice with two results, a late item; match 2:
    items without a round; two names that differ by case.
    """
    rounds = [("a.json", 1, 1, "win", 5, DAY[0]), ("b.json", 1, 1, "loss", 5, DAY[1]),
              ("a.json", 1, 2, "win", 5, DAY[0]), ("a.json", 1, 2, "win", 5, DAY[0])]
    items = [("a.json", 1, 1, "Oak", 1, DAY[0]), ("b.json", 1, 1, "Oak", 2, DAY[1]), ("c.json", 1, 2, "oak ", 1, DAY[2]),
             ("c.json", 1, 2, "oak ", 1, DAY[3]), ("a.json", 2, 1, "Elm", 1, DAY[0])]
    return spark.createDataFrame(rounds, schemas.MATCH_ROUNDS), spark.createDataFrame(items, schemas.ROUND_ITEMS)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_store_checks(store):
    rounds, items = store
    assert rows(ingest.round_key_violations(rounds)) == [(1, 1, 2, 2, 2), (1, 2, 2, 1, 1)]
    assert rows(ingest.round_item_key_violations(items)) == [(1, 1, "Oak", 2, 2, 2), (1, 2, "oak ", 2, 1, 1)]
    assert rows(ingest.orphan_round_items(rounds, items)) == [(2, 1, 1)]
    assert rows(ingest.late_item_additions(rounds, items)) == [
        (1, 1, "Oak", "b.json", DAY[1], DAY[0]), (1, 2, "oak ", "c.json", DAY[3], DAY[0])]
    assert rows(ingest.daily_load_summary(rounds, items)) == [
        (DAY[0].date(), 3, 2, 1, 2), (DAY[1].date(), 1, 1, 1, 1), (DAY[2].date(), 0, 1, 1, 1), (DAY[3].date(), 0, 1, 1, 1)]
    assert rows(ingest.case_variant_item_names(items)) == [("oak", ["Oak", "oak "], 2, 4)]


def test_greatest_file_gives_the_result_of_a_round_stored_twice(store):
    assert rows(scopes.round_outcomes(store[0])) == [(1, 1, "loss"), (1, 2, "win")]
    once = store[0].where("round_index = 1")
    assert rows(scopes.final_rounds(once)) == [(1, 1, "loss")]


def files(spark, entries):
    return spark.createDataFrame([(name, DAY[0], None, None, match, None, rounds) for name, match, rounds in entries],
                                 schemas.MATCH_FILES)


def test_batch_checks(spark, store):
    one, two = [(1, "WIN", 1, [("Oak", "1")])], [(1, "loss", 1, [])]
    batch = files(spark, [("a", 1, one), ("b", 1, one), ("c", 1, two), ("d", 2, one), ("e", None, []), ("f", 3, [(None, "win", 1, [])])])
    assert rows(ingest.duplicate_match_files(batch)) == [("b", "a")]
    assert rows(ingest.match_index_collisions(batch)) == [(1, 3, 2)]
    assert rows(ingest.invalid_match_files(batch)) == [("e", True, 0, 0), ("f", False, 1, 1)]
    assert rows(ingest.rescrape_conflicts(files(spark, [("z", 1, one)]), store[0])) == [(1, 1, "loss", "win", "z")]


def test_load_quarantines_what_it_cannot_store(spark, tmp_path):
    entries = [("Oak", "1"), (None, "2"), ("Elm", "2147483648"), ("Ash", "99999999999999999999"), ("Fir", "0"), ("Yew", "2147483647")]
    store = str(tmp_path / "store")
    counts = job.load_batch(spark, files(spark, [("a", 1, [(1, "win", 1, entries), (None, "win", 1, [("Oak", "1")])])]), store)
    assert rows(counts) == [(1, 2)]
    held = spark.read.parquet(f"{store}/quarantine/*/round_items")
    assert sorted((r.item_name or "", r.reason) for r in held.collect()) == [
        ("", "null_key"), ("Ash", "too_large"), ("Elm", "too_large"), ("Oak", "null_key")]
    assert spark.read.parquet(f"{store}/quarantine/*/rounds").count() == 1


def test_caller_names_the_match(spark, tmp_path):
    batch = files(spark, [("a", 1, [(1, "win", 1, [("Oak", "1")])]), ("b", 1, [(1, "loss", 1, [("Elm", "1")])])])
    assert rows(job.load_batch(spark, batch, str(tmp_path / "merged"))) == [(1, 2)]
    apart = F.concat_ws("/", "source_file", "match_index")
    for _ in range(2):  # loading again adds nothing
        assert rows(job.load_batch(spark, batch, str(tmp_path / "apart"), apart)) == [(2, 2)]
    assert {r.match_id for r in spark.read.parquet(str(tmp_path / "apart" / "match_rounds")).collect()} == {"a/1", "b/1"}


def test_load_reads_only_the_touched_part_of_the_store(spark, store):
    batch = files(spark, [("z", 7, [(1, "win", 1, [])]), ("y", 9, [(1, "win", 1, [])])])
    plan = ingest.new_round_rows(batch, store[0])._jdf.queryExecution().optimizedPlan().toString()
    assert ">= 7" in plan and "<= 9" in plan


def test_cohort_comes_from_the_items_alone(spark, store):
    rounds, items = store
    extra = items.union(spark.createDataFrame([("x", 5, 1, "Oak", 1, DAY[0])], schemas.ROUND_ITEMS))
    got = winrate.cohort_relative_winrate(rounds, extra, "OAK", min_reached=1).where("round = 1 and item_name = 'Oak'")
    assert got.first().usage_matches == 2
    assert winrate.cohort_relative_winrate(rounds, items, "no such item", min_reached=1).count() == 0


def test_kmeans_goes_on_until_it_converges(spark, caplog):
    names = list("abcdefgh")
    vectors = spark.createDataFrame([(i, [n for k, n in enumerate(names) if (i * 37 + k * k * 11) % 5 < 2]) for i in range(200)],
                                    "match_id bigint, items array<string>")
    features = basket_features(vectors, names)
    short, _ = clustering.multi_start_kmeans(features, "match_id", 4, n_init=2, max_iter=1)
    assert "more than 1 iterations" in caplog.text
    full, _ = clustering.multi_start_kmeans(features, "match_id", 4, n_init=2)
    assert rows(short) == rows(full)
