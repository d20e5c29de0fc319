"""Token files: an exact round trip.  All texts are made up."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roundlens.llm import queries, token_files

TEXTS = ["Plain words, it's 12 o'clock.", "", None, " leads", "trails ", "two  spaces", "a \n b\n\nc\t d", "x\n", "last word ends\n", "other word ends\n\n",
         "one\ntwo three four  five", "naïve 漢字 🙂 emoji", "<|endoftext|> inside <|endoftext|>", "  ", "\n",
         "word " * 3000 + "end", "z" * 50_000, "tab\tspace \x1c odd\x85 ends"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(queries.tokenizer_definition())


def test_round_trip(spark, tmp_path, tokenizer):
    rows = [(i * 7 % 31, t, "extra") for i, t in enumerate(TEXTS)] + [(3, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, queries.tokenizer_definition())
    read = token_files.read_tokens(spark, path)
    encode = lambda t: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
    assert sorted(map(str, ((r.doc_id, r.ids) for r in read.collect()))) == sorted(
        str((i, encode(t))) for i, t, _ in rows)
    start, last = 0, -1
    digests = token_files.add_starts(token_files.ids_crc32(read), path).orderBy("start").collect()
    by_id = {i: encode(t) for i, t, _ in rows}
    for r in digests:
        assert r.start == start and (r.doc_id if r.doc_id is not None else -1) >= last
        start, last = start + r.n_tokens, r.doc_id if r.doc_id is not None else -1
        if r.doc_id != 3:
            assert r.ids_crc32 == zlib.crc32(np.array(by_id[r.doc_id], "<u4").tobytes())
    assert [r.ids for r in token_files.read_tokens(spark, path, F.col("doc_id") == 7).collect()] == [by_id[7]]


def test_other_columns_are_written(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one", "web", "en", "a", 5, "b"), (2, "two", "books", None, "c", 6, "d")],
                                 "doc_id long, text string, source string, lang string, IDS string, row int, doc_row string")
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, queries.tokenizer_definition())
    row, = token_files.read_tokens(spark, path, F.col("source") == "books").collect()
    assert (row.doc_id, row.lang, row.doc_IDS, row.doc_doc_row, row.doc_row) == (2, None, "c", 6, "d")
    assert row.n_tokens == len(row.ids) and row.row < 2 and "text" not in row


def test_words_one_by_one_match_whole_texts(spark, mid_dir, tokenizer):
    texts = [r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("text").collect()]
    odd = [a + x + b + y for x in ("\u3000", "\u2003", "\xa0", "\x85", "\u00e9", "\n", "") for y in ("", " ", "\u2029")
           for a in (" ", "w ", "\u4e00 ") for b in (" ", "v", " v", "\u00a9 ")]
    encode = token_files.WordEncoder(queries.tokenizer_definition(), 0)
    for texts in (texts, odd):
        whole = tokenizer.encode_batch(texts, add_special_tokens=False)
        ids, bounds = encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [[*e.ids, 0] for e in whole]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "none"), queries.tokenizer_definition())
    read = token_files.read_tokens(spark, str(tmp_path / "none"))
    assert token_files.add_starts(read, str(tmp_path / "none")).count() == 0
