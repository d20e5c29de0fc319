"""The pipeline on made-up documents whose fate is known."""

import random

import corpus_pipeline
from roundlens.sources.tables import read_table


def test_stages(spark, tmp_path):
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfgl" for b in ("and", "ore", "ing")]
    prose = lambda n=None: ". ".join(" ".join(draw.choices(words, k=10)) for _ in range(n or draw.randint(2, 9)))
    junk = lambda: " ".join(draw.choices(["BUY!!", "$$$", "now###", "WIN", "click>>>"], k=draw.randint(20, 90)))
    secret = prose(3)
    rows = {i: prose() for i in range(300)} | {i: junk() for i in range(300, 450)}
    rows |= {500: rows[7], 501: rows[8] + " end", 502: secret, 503: prose(1) + " " + secret, 504: None}
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in rows.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(450)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, secret)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept, left = read_table(spark, str(tmp_path), "documents"), []
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
    good, single, clean, mixed = left
    assert good - {504} == set(range(300)) | {500, 501, 502, 503}
    assert single == good - {500, 501} and clean == single - {502, 503} and mixed <= clean
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in tokens.select("doc_id").collect()} == mixed
