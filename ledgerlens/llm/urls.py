"""URL filter: ordered host and path rules, and exact membership in a block list without a join.

A listed url is found with a cascade of Bloom filters. The first level
holds the listed keys. The second holds those other keys of the corpus that
the first takes for listed, the third those listed keys that the second takes
for unlisted, and so on, until a level makes no mistake. As the levels are
built over every key that the corpus has, the answer is exact for each of
them. All work is done by built-in functions, and a level is one array of
64-bit words that reaches the rows as a scalar subquery.

A cascade covers at most MAX_LISTED listed keys, so its size has a bound.
A longer list is cut by the keys' hash into slices with a cascade each, and
rows are judged slice by slice.

Defined cases: a null url, or one without "://", has an empty host and path,
fits no rule and is not listed; repeated rows get equal results; an empty
table or an empty list gives no listed rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored, table, without

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
MAX_LISTED = 1 << 22
MISTAKES = 0.1  # of a level, as a share of the keys it holds

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(pages: DataFrame) -> DataFrame:
    """pages with host (A-Z in lower case) and path."""
    scheme = F.instr("url", "://")
    rest = F.when(scheme > 0, F.substring("url", scheme + 3, F.length("url"))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return without(pages, ["host", "path"]).withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def url_key() -> F.Column:
    """What a split url is listed by: all that follows the scheme, with the host in lower case."""
    after_host = F.instr("url", "://") + 3 + F.length("host")
    return F.when(F.instr("url", "://") > 0, F.concat("host", F.substring("url", after_host, F.length("url")))).otherwise("")


def _rule(rules: dict[str, str]) -> F.Column:
    """The longest rule that fits host and path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, _, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.when(on_host & F.col("path").startswith(f"/{path}"), rule).otherwise(found)
    return found


class _Level:
    """One Bloom filter: the words of its bits, and how to ask it for a key."""

    def __init__(self, keys: DataFrame, number: int, held: int, others: int):
        mistakes = min(0.5, max(held, 1) * MISTAKES / max(others, 1))
        self.probes = max(1, round(-math.log2(mistakes)))
        self.number, self.size = number, 64 * math.ceil(max(held, 1) * self.probes / math.log(2) / 64)
        places = keys.select(F.explode(F.array(*self._places())).alias("place"))
        words = places.groupBy((F.col("place") / 64).cast("int").alias("word"))
        words = words.agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
        every = keys.sparkSession.range(self.size // 64).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
        words = words.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        in_order = F.array_sort(F.collect_list(F.struct("word", "bits")))
        self.words = stored(words.agg(F.transform(in_order, lambda w: w["bits"]).alias("words")), "url-filter-level")

    def _places(self) -> list[F.Column]:
        first, step = (F.pmod(F.xxhash64("key", F.lit(2 * self.number + i)), F.lit(self.size)) for i in range(2))
        return [F.pmod(first + i * step, F.lit(self.size)) for i in range(self.probes)]

    def holds(self) -> F.Column:
        """Whether the filter holds the row's key, or takes it for one that it holds."""
        words = self.words.scalar()
        bits = (F.get(words, (p / 64).cast("int")).bitwiseAND(_bit(p)) != 0 for p in self._places())
        return reduce(lambda a, b: a & b, bits)


def _bit(place: F.Column) -> F.Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


def build_cascade(keys: DataFrame) -> list[_Level]:
    """The levels for keys, a table of all distinct keys with a boolean column listed."""
    count = keys.groupBy("listed").count().collect()
    sizes = {row["listed"]: row["count"] for row in count}
    inside, outside = keys.where("listed"), keys.where("not listed")
    held, others, levels = sizes.get(True, 0), sizes.get(False, 0), []
    while held:
        levels.append(_Level(inside, len(levels), held, others))
        mistaken = stored(outside.where(levels[-1].holds()), "url-filter-mistakes")
        inside, outside, held, others = mistaken, inside, mistaken.count(), held
    return levels


def is_listed(levels: list[_Level]) -> F.Column:
    """Exact for every key the cascade was built over: the first level without the key decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(level.holds(), answer).otherwise(level.number % 2 == 1)
    return answer


def judge_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str]) -> DataFrame:
    """pages with host, path, rule, listed and verdict (allow or block).

    listed has a column key, urls in the form that url_key gives them. The
    longest fitting rule decides; where none fits, listed urls are blocked.
    """
    rows = split_url(without(pages, ["key", "rule", "listed", "verdict"])).withColumn("key", url_key())
    known = rows.where("key != ''").select("key", F.lit(False).alias("listed"))
    known = known.unionByName(listed.select("key", F.lit(True).alias("listed")).where("key != ''"))
    keys = stored(known.groupBy("key").agg(F.max("listed").alias("listed")), "url-keys")
    slices = max(1, math.ceil(keys.where("listed").count() / MAX_LISTED))
    part = F.pmod(F.xxhash64("key"), F.lit(slices))
    judged = [rows.where(part == i).withColumn("listed", is_listed(build_cascade(keys.where(part == i)))) for i in range(slices)]
    rows = reduce(DataFrame.unionByName, judged).withColumn("listed", F.col("listed") & (F.col("key") != ""))
    rows = rows.withColumn("rule", _rule(rules)).drop("key")
    verdict = F.when(F.col("listed"), "block").otherwise("allow")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return rows.withColumn("verdict", verdict)


def repeat_crawls(pages: DataFrame) -> DataFrame:
    """Keys of urls that lead to an address (host and path) first crawled by another url.

    They differ in their query or fragment: sessions, tracking marks, page numbers.
    """
    rows = split_url(pages).select("page_id", F.concat("host", "path").alias("address"), url_key().alias("key"))
    first = rows.groupBy("address").agg(F.min_by("key", F.struct("page_id", "key")).alias("first"), F.count_distinct("key").alias("n"))
    return rows.join(first.where("n > 1 and address != ''"), "address").where("key != first").select("key").distinct()


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page: by the rules, else block urls that repeat an address already crawled."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, repeat_crawls(pages), RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "listed")
