"""Loading scraped match documents into a store (documents invented for the test)."""

import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from roundlens.operators import ingest as ops
from roundlens.plans.ingest import load_documents, store_tables
from roundlens.sources.tables import read_match_documents


def write_doc(folder: Path, name: str, doc: dict) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(json.dumps(doc, indent=2), encoding="utf-8")


def items_of(store_items):
    return {r.item_name: r.item_count for r in store_items.collect()}


def test_two_loads_and_reruns(spark):
    base = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first, second, store = base / "first", base / "second", str(base / "store")
    write_doc(first, "m_10.json", {"matchIndex": 1, "rounds": [
        {"roundIndex": 1, "result": "loss", "gold": 5, "items": {"a": 1, "b": 2, "n": None}}]})
    write_doc(first, "m_9.json", {"runId": "2026-07-01_10-00-00", "pageNo": 3,
                                  "matchIndexOnPage": 2, "matchIndex": 1, "rounds": [
        {"roundIndex": 1, "result": "WIN", "gold": 7,
         "items": {"a": "3", "b": 0, "c": 1, "x": -1}}]})
    write_doc(second, "z.json", {"matchIndex": 1, "rounds": [
        {"roundIndex": 1, "result": "loss", "gold": 1, "items": {"a": 9, "d": 1}}]})

    load_documents(spark, f"{first}/*.json", store).collect()
    rounds, items = store_tables(spark, store)
    assert [(r.result, r.source_file.endswith("m_9.json")) for r in rounds.collect()] == [
        ("win", True)]
    assert items_of(items) == {"a": 3, "b": 2, "c": 1}

    counts = load_documents(spark, f"{first}/*.json", store).collect()[0]
    assert (counts.rounds_rows, counts.items_rows) == (1, 3)

    load_documents(spark, f"{second}/*.json", store).collect()
    rounds, items = store_tables(spark, store)
    assert rounds.count() == 1
    assert items_of(items) == {"a": 3, "b": 2, "c": 1, "d": 1}
    counts = load_documents(spark, f"{second}/*.json", store).collect()[0]
    assert (counts.rounds_rows, counts.items_rows) == (1, 4)


def test_count_text_rules(spark):
    files = spark.createDataFrame(
        [("f1", None, None, None, 7, None,
          [(1, " Win", 3, [("a", "3"), ("b", " 2"), ("c", "0"), ("d", "-1"), ("e", "?"),
                            ("f", None), ("g", "2.5")])])],
        "source_file string, received_at timestamp, run_id string, page_no int, "
        "match_index bigint, match_index_on_page int, rounds array<struct<round_index int, "
        "result string, gold int, items array<struct<name string, count string>>>>")
    kept = {r.item_name: r.item_count for r in ops.flatten_round_items(files).collect()}
    assert kept == {"a": 3, "b": 2}
    reasons = {r.item_name: r.reason for r in ops.quarantined_item_entries(files).collect()}
    assert reasons == {"c": "not_positive", "d": "not_positive", "e": "not_integer",
                       "f": "missing", "g": "not_integer"}
    assert [r.result for r in ops.flatten_rounds(files).collect()] == [" win"]


def test_greatest_file_wins_as_text(spark):
    flat = spark.createDataFrame(
        [("m_10.json", 1, 1, "loss", 1), ("m_9.json", 1, 1, "win", 2),
         ("m_9.json", None, 1, "win", 2)],
        "source_file string, match_id bigint, round_index int, result string, gold int")
    got = ops.dedup_batch_rounds(flat).collect()
    assert [(r.source_file, r.result) for r in got] == [("m_9.json", "win")]


def test_json_reader_keeps_case_variants(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    write_doc(folder, "m.json", {"matchIndex": "12", "rounds": [
        {"roundIndex": "1", "result": "Loss", "items": {"Oak Staff": 1, "oak staff": "2"}}]})
    files = read_match_documents(spark, f"{folder}/*.json")
    row = files.select("match_index", F.col("rounds")[0]["items"].alias("i")).collect()[0]
    assert row.match_index == 12
    assert sorted((e["name"], e["count"]) for e in row.i) == [("Oak Staff", "1"), ("oak staff", "2")]


def test_a_small_batch_reads_little_of_the_store(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rounds"
    rounds = spark.range(200_000).select((F.col("id") / 10).cast("long").alias("match_id"),
                                         (F.col("id") % 10).cast("int").alias("round_index"))
    ops.in_store_order(rounds).write.parquet(store)
    stored = spark.read.parquet(store)
    batch = spark.createDataFrame([(m, r) for m in range(7, 20_000, 2_000) for r in (9, 10)], "match_id long, round_index int")
    assert stored.where(ops.near_matches(batch)).count() == 100
    new = ops.unseen(batch, stored, ["match_id", "round_index"])
    assert sorted(map(tuple, new.collect())) == [(m, 10) for m in range(7, 20_000, 2_000)]
    scan = new._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in scan
    assert ops.unseen(batch.limit(0), stored, ["match_id", "round_index"]).count() == 0


def test_new_rows_are_not_stored_on_the_way(spark, monkeypatch):
    kept = []

    def materialize(df):
        kept.append(df.columns)
        return df.localCheckpoint()

    monkeypatch.setattr(ops, "materialize", materialize)
    batch = spark.createDataFrame([(1, 1, "win"), (1, 2, "loss"), (2, 1, "win"), (None, 3, "win")],
                                  "match_id long, round_index int, result string")
    stored = spark.createDataFrame([(1, 1), (3, 1)], "match_id long, round_index int")
    new = ops.unseen(batch.where("match_id is not null"), stored, ["match_id", "round_index"], batch)
    assert sorted(map(tuple, new.collect())) == [(1, 2, "loss"), (2, 1, "win")]
    assert kept == [["match_id"]]
