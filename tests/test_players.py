"""Replaced items, forecasts and reused match numbers against direct Python."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roundlens.operators import forecast
from roundlens.plans import ingest, players
from roundlens.sources.tables import read_match_files, read_match_rounds, read_round_items
from tests.oracle import spark_vs_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_replacements(spark, request, which):
    folder = request.getfixturevalue(which)
    assert spark_vs_sql(players.item_replacements(spark, folder), players.ITEM_REPLACEMENTS_SQL, folder) > 0


def expected_variants(stored, files):
    """Each number's scrapes, joined while any two groups hold a linked pair."""
    sources = defaultdict(list)
    for name, number, content in files:
        if number is not None:
            sources[number].append((1, name, content))
    found = {}
    for number, scrapes in sources.items():
        if number in stored:
            scrapes.append((0, "", stored[number]))
        groups = [[s] for s in sorted(scrapes, key=lambda s: s[:2])]
        linked = lambda a, b: len(a[2] & b[2]) > 0 and 2 * len(a[2] & b[2]) >= len(a[2] | b[2])
        merged = True
        while merged:
            merged = False
            for i, a in enumerate(groups):
                for b in groups[i + 1:]:
                    if not merged and any(linked(x, y) for x in a for y in b):
                        a.extend(b)
                        groups.remove(b)
                        merged = True
        groups.sort(key=lambda g: min(s[:2] for s in g))
        for variant, group in enumerate(groups):
            for is_file, name, _ in group:
                if is_file:
                    found[name] = (number, variant, any(not s[0] for s in group))
    return found


def scrapes_of(spark, folder):
    stored = defaultdict(set)
    for r in read_round_items(spark, folder).collect():
        stored[r.match_id].add((r.round_index, r.item_name))
    files = [(f.source_file, f.match_index, {
        (r.round_index, i.name) for r in f.rounds or () for i in r["items"] or ()
        if r.round_index is not None and i.name is not None}) for f in read_match_files(spark, folder).collect()]
    return stored, files


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_reused_numbers(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    rows = ingest.separate_colliding_matches(spark, folder, str(tmp_path)).collect()
    expected = expected_variants(*scrapes_of(spark, folder))
    assert {r.source_file: (r.match_id, r.variant, r.is_stored) for r in rows} == expected
    assert len(rows) == len(expected) and any(v for _, v, _ in expected.values())
    key = ["match_id", "variant", "round_index"]
    for table, keys in (("match_rounds", key), ("round_items", [*key, "item_name"])):
        written = spark.read.parquet(f"{tmp_path}/{table}")
        assert written.count() == written.select(*keys).distinct().count() > 0


def write_tables(spark, folder, files):
    kind = ("source_file string, match_index long, rounds array<struct<round_index: int, result: string, gold: int, "
            "items: array<struct<name: string, count: string>>>>")
    spark.createDataFrame(files, kind).write.parquet(str(folder / "match_files"))
    (spark.createDataFrame([], "match_id long, round_index int, item_name string")
     .write.parquet(str(folder / "round_items")))
    return str(folder)


def test_chained_scrapes_are_one_match(spark, tmp_path):
    """Made-up scrapes: the first and last share too little, but each shares enough with the second."""
    content = lambda names: [(1, "win", 1, [(n, "1") for n in names])]
    files = [("b", 7, content("abcd")), ("c", 7, content("cdef")), ("a", 7, content("bcde")), ("d", 7, []),
             ("e", 7, []), ("f", 7, content("xyz")), ("g", 7, content("zyx")), ("h", None, content("abcd"))]
    folder = write_tables(spark, tmp_path / "in", files)
    rows = ingest.separate_colliding_matches(spark, folder, str(tmp_path / "out")).collect()
    assert {r.source_file: (r.variant, r.is_stored) for r in rows} == {
        "a": (0, False), "b": (0, False), "c": (0, False), "d": (1, False), "e": (2, False), "f": (3, False),
        "g": (3, False)}


def test_forecast_beats_the_constant(spark, mid_dir, tmp_path):
    rows = players.next_round_forecast(spark, mid_dir, str(tmp_path)).collect()
    results = defaultdict(dict)
    for r in sorted(read_match_rounds(spark, mid_dir).collect(), key=lambda r: r.source_file):
        results[r.match_id][r.round_index] = r.result == "win"
    expected = {(m, a): (b, by_round[b]) for m, by_round in results.items()
                for a, b in zip(sorted(by_round), sorted(by_round)[1:])}
    assert {(r.match_id, r.round_index): (r.next_round, r.won) for r in rows} == expected and len(rows) == len(expected)
    loss = -sum(math.log(r.p_win if r.won else 1 - r.p_win) for r in rows) / len(rows)
    share = sum(r.won for r in rows) / len(rows)
    constant = -share * math.log(share) - (1 - share) * math.log(1 - share)
    quality = spark.read.parquet(f"{tmp_path}/forecast_quality.parquet").first()
    assert tuple(quality) == pytest.approx((len(rows), loss, constant))
    assert loss < 0.99 * constant


def test_forecast_does_not_look_ahead(spark, small_dir):
    """Other results later in a match leave its own earlier forecasts as they were."""
    rounds, items = read_match_rounds(spark, small_dir), read_round_items(spark, small_dir)
    match = rounds.agg(F.min("match_id")).first()[0]
    later = (F.col("match_id") == match) & (F.col("round_index") > 3)
    other = rounds.withColumn("result", F.when(later, F.lit("win")).otherwise(F.col("result")))
    before, after = ({r.round_index: r.p_win for r in forecast.next_round_forecast(table, held).where(
        (F.col("match_id") == match) & (F.col("round_index") <= 3)).collect()}
        for table, held in ((rounds, items), (other, items.where(~later))))
    assert before == pytest.approx(after) and before


def test_forecast_of_few_rounds(spark):
    rounds = spark.createDataFrame([(1, 1, "win", "a"), (1, 3, None, "a")],
                                   "match_id long, round_index int, result string, source_file string")
    items = spark.createDataFrame([], "match_id long, round_index int, item_name string")
    assert [tuple(r) for r in forecast.next_round_forecast(rounds, items).collect()] == [(1, 1, 3, False, 0.5)]
    assert forecast.next_round_forecast(rounds.limit(0), items).count() == 0
