"""Allow and block lists for urls, held as Bloom filter cascades.

The first Bloom filter of a cascade encodes the listed keys, the second the
keys of the corpus that the first one wrongly reports, the third the listed
keys that the second one reports, and so on until no error is left.  For the
keys of that corpus the answer is then exact, and asking needs neither a join
nor a shuffle.  A cascade takes a few bits for each listed key, times the
logarithm of how many more keys the corpus has.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundlens.session import materialize

#: Filters travel with each task; longer lists are joined instead.
MAX_FILTER_BITS = 1 << 28


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after ``://``, A-Z lower-cased) and path of a url, as written.
    Both are empty for null and for text without ``://``.
    """
    text = F.coalesce(url, F.lit(""))
    part = lambda n: F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)([^?#]*)", n)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


@dataclass
class BloomFilter:
    seed: int
    bits: int
    hashes: int
    words: Column | None = None

    def positions(self, key: Column) -> list[Column]:
        digest = F.xxhash64(F.lit(self.seed), key)
        start = F.shiftrightunsigned(digest, 33)
        step = digest.bitwiseAND(F.lit(0x7FFFFFFF))
        return [(start + step * i) % self.bits for i in range(self.hashes)]

    def filled(self, keys: DataFrame) -> BloomFilter:
        """Encode column ``key``.  One row per 64 bits reaches the driver."""
        at = keys.select(F.explode(F.array(*self.positions(F.col("key")))).alias("at"))
        rows = (at.groupBy(F.floor(F.col("at") / 64).cast("int").alias("word"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"),
                                              (F.col("at") % 64).cast("int"))).alias("bits"))
                .collect())
        words = ["0"] * (self.bits // 64)
        for row in rows:
            words[row["word"]] = str(row["bits"])
        # Folded to one literal array when the plan is optimised.
        self.words = F.split(F.lit(",".join(words)), ",").cast("array<bigint>")
        return self

    def may_hold(self, key: Column) -> Column:
        held = F.lit(True)
        for at in self.positions(key):
            word = F.element_at(self.words, F.floor(at / 64).cast("int") + 1)
            bit = F.call_function("shiftrightunsigned", word, (at % 64).cast("int"))
            held = held & (bit.bitwiseAND(F.lit(1)) == 1)
        return held


@dataclass
class Cascade:
    levels: list[BloomFilter] = field(default_factory=list)

    def holds(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for the keys it was built over."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels), 0, -1):
            answer = F.when(self.levels[depth - 1].may_hold(key), answer).otherwise(
                F.lit(depth % 2 == 0))
        return answer


def build_cascade(listed: DataFrame, corpus: DataFrame, max_bits: int) -> Cascade | None:
    """A cascade that tells ``listed`` from all other keys of ``corpus``.

    Both have a column ``key``; ``listed`` has no repeats.  Returns None if
    the first filter would need more than ``max_bits``.
    """
    n_listed = listed.count()
    if not n_listed:
        return Cascade()
    n_corpus = corpus.agg(F.approx_count_distinct("key")).first()[0]
    cascade, inside, outside = Cascade(), listed, corpus
    n_inside, hashes = n_listed, max(1, math.ceil(math.log2(1 + n_corpus / n_listed)))
    while n_inside:
        bits = 64 * math.ceil((n_inside * hashes / math.log(2) + 1) / 64)
        if bits > max_bits:
            return None
        level = BloomFilter(len(cascade.levels), bits, hashes).filled(inside)
        cascade.levels.append(level)
        wrong = outside.where(level.may_hold(F.col("key")))
        if len(cascade.levels) == 1:
            wrong = wrong.distinct().join(listed, "key", "left_anti")
        inside, outside = materialize(wrong), inside
        n_inside, hashes = inside.count(), 1
    return cascade


def _suffixes_and_prefixes(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """All texts by which a rule could name this url: each domain the host
    belongs to, with each beginning of the path that has a rule's length.
    """
    parts = F.split(host, r"\.")
    count = F.size(parts)
    domains = F.transform(F.sequence(F.greatest(count - labels + 1, F.lit(1)), count),
                          lambda i: F.array_join(F.slice(parts, i, count - i + 1), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(domains, lambda domain: F.transform(
        fitting, lambda n: F.concat(domain, F.substring(path, F.lit(1), n)))))


def _longest(keys: Column) -> Column:
    return F.array_max(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url",
               otherwise: str = "allow", max_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` (which may be empty) and ``verdict``
    (``allow`` or ``block``).  A rule fits its host and all its subdomains where the
    url's path starts with the rule's; the longest rule wins, and ``block``
    wins over ``allow`` for the same rule.  Without a fitting rule the rule is
    null and the verdict ``otherwise``.  Null urls have an empty host and
    path.  Added columns replace columns of the same name.
    """
    rules = materialize(
        rules.groupBy(F.concat("host", "path").alias("key"))
        .agg(F.max("verdict").alias("verdict"), F.first(F.length("path")).alias("length"),
             F.first(F.size(F.split("host", r"\."))).alias("labels"))
        .where("key is not null"))
    shape = rules.agg(F.sort_array(F.collect_set("length")).alias("lengths"), F.max("labels").alias("labels")).first()
    host, path = host_and_path(F.col(f"`{url_column}`"))
    judged = pages.withColumns({"host": host, "path": path})
    if not shape["lengths"]:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    keys = _suffixes_and_prefixes(F.col("host"), F.col("path"), shape["labels"], shape["lengths"])

    corpus = judged.select(F.explode(keys).alias("key"))
    listed = build_cascade(rules.select("key"), corpus, max_bits)
    if listed is None:
        return _judge_by_join(judged, rules, keys, otherwise)
    blocked = build_cascade(rules.where("verdict = 'block'").select("key"), rules.select("key"), max_bits)
    rule = _longest(F.filter(keys, listed.holds))
    return judged.withColumn("rule", rule).withColumn(
        "verdict", F.when(F.col("rule").isNull(), F.lit(otherwise))
        .when(blocked.holds(F.col("rule")), F.lit("block")).otherwise(F.lit("allow")))


def _judge_by_join(judged: DataFrame, rules: DataFrame, keys: Column, otherwise: str) -> DataFrame:
    """The same for lists too long to travel with each task."""
    best = (judged.select("host", "path").distinct()
            .select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.explode(keys).alias("key"))
            .join(rules, "key").groupBy("_host", "_path")
            .agg(F.max(F.struct(F.length("key").alias("n"), "key", "verdict")).alias("_best")))
    return (judged.drop("rule", "verdict")
            .join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
            .withColumns({"rule": F.col("_best.key"),
                          "verdict": F.coalesce(F.col("_best.verdict"), F.lit(otherwise))})
            .drop("_host", "_path", "_best"))
