"""Schemas of the stored tables, the raw batch and the reports."""

from pyspark.sql import types as T

ROUND_KEY = ["match_id", "round_index"]
ITEM_KEY = ["match_id", "round_index", "item_name"]

MATCH_ROUNDS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("round_index", T.IntegerType()),
    T.StructField("result", T.StringType()),
    T.StructField("gold", T.IntegerType()),
    T.StructField("scraped_at", T.TimestampType()),
])

ROUND_ITEMS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("round_index", T.IntegerType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_count", T.IntegerType()),
    T.StructField("scraped_at", T.TimestampType()),
])

# One scraped item entry: the name and the quantity as raw text.
ITEM_ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("count", T.StringType()),
])

ROUND_ELEMENT = T.StructType([
    T.StructField("round_index", T.IntegerType()),
    T.StructField("result", T.StringType()),
    T.StructField("gold", T.IntegerType()),
    T.StructField("items", T.ArrayType(ITEM_ENTRY)),
])

# A batch of raw match documents, one row per file.
MATCH_FILES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("match_index", T.LongType()),
    T.StructField("match_index_on_page", T.IntegerType()),
    T.StructField("rounds", T.ArrayType(ROUND_ELEMENT)),
])

# A scraped JSON document as written by the scraper.  Leaves are read as text
# and cast afterwards: a typed reader would turn a quoted number into NULL,
# and a map keeps item names that differ only by case apart.
RAW_DOCUMENT = T.StructType([
    T.StructField("runId", T.StringType()),
    T.StructField("pageNo", T.StringType()),
    T.StructField("matchIndex", T.StringType()),
    T.StructField("matchIndexOnPage", T.StringType()),
    T.StructField("sourceFile", T.StringType()),
    T.StructField("rounds", T.ArrayType(T.StructType([
        T.StructField("roundIndex", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("gold", T.StringType()),
        T.StructField("items", T.MapType(T.StringType(), T.StringType())),
    ]))),
])
