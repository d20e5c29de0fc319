"""Retention, weekly trends, pairs per round and builds against direct Python."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest

from roundlens.operators import trends as operators
from roundlens.plans import trends
from roundlens.sources.tables import read_match_rounds, read_round_items


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def log(spark, request):
    folder = request.getfixturevalue(request.param)
    rounds, loaded, held = defaultdict(dict), {}, defaultdict(lambda: defaultdict(set))
    for r in sorted(read_match_rounds(spark, folder).collect(), key=lambda r: r.source_file):
        rounds[r.match_id][r.round_index] = r.result
        loaded[r.match_id] = min(r.scraped_at, loaded.get(r.match_id, r.scraped_at))
    for r in read_round_items(spark, folder).select("match_id", "round_index", "item_name").collect():
        held[r.match_id][r.round_index].add(r.item_name)
    return folder, rounds, loaded, held


def test_pairs_per_round(spark, log):
    folder, _, _, held = log
    pairs, single, matches = defaultdict(int), defaultdict(int), defaultdict(int)
    for by_round in held.values():
        for number, items in by_round.items():
            matches[number] += 1
            for item in items:
                single[number, item] += 1
            for a, b in combinations(sorted(items), 2):
                pairs[number, a, b] += 1
    got = {(r["round"], r.A, r.B): r for r in trends.item_pair_rounds(spark, folder).collect()}
    assert {k: r.nAB for k, r in got.items()} == {k: n for k, n in pairs.items() if n >= 20}
    for (number, a, b), r in got.items():
        assert (r.nA, r.nB, r.M) == (single[number, a], single[number, b], matches[number])
        assert r.lift == pytest.approx(r.nAB * r.M / (r.nA * r.nB))


def test_pairs_per_round_keep_counts_only(spark, monkeypatch):
    rows = [(m, 1, name) for m in range(300) for name in ("Axe", "Bow", "Cap")] + [(300, 1, "Rare")]
    kept = []

    def materialize(df):
        done = df.localCheckpoint()
        kept.append(done.count())
        return done

    monkeypatch.setattr(operators, "materialize", materialize)
    items = spark.createDataFrame(rows, "match_id long, round_index int, item_name string")
    got = {(r.A, r.B): (r.nAB, r.nA, r.nB, r.M) for r in operators.item_pair_rounds(items).collect()}
    assert got == dict.fromkeys([("Axe", "Bow"), ("Axe", "Cap"), ("Bow", "Cap")], (300, 300, 300, 301))
    # What is stored on the way grows with the names, not with the matches.
    assert sum(kept) < 50


def test_retention(spark, log):
    folder, rounds, _, held = log
    expected = defaultdict(lambda: [0, 0])
    for match, by_round in held.items():
        for item in set().union(*by_round.values()):
            taken = min(n for n, items in by_round.items() if item in items)
            for number in rounds.get(match, ()):
                if number >= taken:
                    expected[item, number - taken][0] += 1
                    expected[item, number - taken][1] += item in by_round.get(number, ())
    got = {(r.item_name, r.rounds_after): [r.at_risk, r.still_held] for r in trends.item_retention(spark, folder).collect()}
    assert got == dict(expected)


def final_baskets(rounds, held):
    found = {m: (held[m].get(max(r)), r[max(r)]) for m, r in rounds.items() if m in held}
    return {m: b for m, b in found.items() if b[0]}


def test_weekly_trend(spark, log):
    folder, rounds, loaded, held = log
    weeks, names = defaultdict(list), set()
    for match, (items, result) in final_baskets(rounds, held).items():
        day = loaded[match].date()
        weeks[day - dt.timedelta(days=day.weekday())].append((items, result == "win"))
        names |= items
    got = {(r.week_start, r.item_name): r for r in trends.item_weekly_trend(spark, folder).collect()}
    assert set(got) == {(w, i) for w in weeks for i in names}
    for item in names:
        before = None
        for week in sorted(weeks):
            r, wins = got[week, item], [won for items, won in weeks[week] if item in items]
            assert (r.n_matches, r.matches, r.wins) == (len(weeks[week]), len(wins), sum(wins))
            assert r.share_change == (None if before is None else pytest.approx(r.share - before, abs=1e-12))
            before = r.share


def test_common_builds(spark, log):
    folder, rounds, _, held = log
    baskets = [(b, result == "win") for b, result in final_baskets(rounds, held).values()]
    least = len(baskets) / 50
    level = {frozenset([i]) for b, _ in baskets for i in b}
    count = lambda s: sum(s <= b for b, _ in baskets)
    expected, level = {}, {s for s in level if count(s) >= least}
    while level:
        expected |= {tuple(sorted(s)): (count(s), sum(w for b, w in baskets if s <= b)) for s in level if len(s) > 2}
        size = len(next(iter(level))) + 1
        larger = {a | b for a in level for b in level if len(a | b) == size}
        level = {s for s in larger if all(s - {i} in level for i in s) and count(s) >= least}
        if size > 4 and len(expected) > 3000:
            pytest.skip("too many sets for the direct search")
    got = {tuple(r["items"]): (r.matches, r.wins) for r in trends.common_builds(spark, folder).collect()}
    assert got == expected


def test_builds_are_counted_on_blocks_of_bits(spark):
    rows = [(["Axe", "Bow", "Cap"], True)] * 700 + [(["Axe", "Rare"], True), (["Cap", "Bow"], False), (["Rare"], False)]
    baskets = spark.createDataFrame(rows, "items array<string>, won boolean").coalesce(1)
    blocks = operators.basket_bits(baskets, ["Axe", "Bow", "Cap"])
    # Hundreds of baskets take one row of a few hundred bytes.
    assert [len(r.bits) for r in blocks.collect()] == [4 * 704 // 8]
    got = {tuple(r.held): (r.matches, r.wins) for r in operators.count_sets(blocks, 3, [(0, 1), (0, 2), (1, 2)]).collect()}
    assert got == {(0, 1): (700, 700), (0, 2): (700, 700), (1, 2): (701, 700)}
    assert operators.larger_sets(list(got)) == [(0, 1, 2)]
    assert operators.larger_sets([(0, 1), (0, 2)]) == []
