"""URL filters: which URLs does a list of hosts and path beginnings allow or block?

A URL's canonical form is its host in lower case and its path. A listed entry fits its host, all
subdomains and every path that begins with its own; the longest entry that fits decides. So each URL
has a few possible entries: an ending of its host with a beginning of its path. A blocked Bloom filter
of the listed entries (each sets a few bits of a single 64-bit word) goes to every worker and passes on
the possible hits, and an exact join with the list removes those that aren't listed.

The filter has a fixed largest size. A longer list lets more false hits through, which cost time but
never change a result.
"""

from __future__ import annotations

import string

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import map_batches, read, stored

ENTRIES = "host string, path string, verdict string"
#: What the filter of web pages allows and blocks.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

MOST_WORDS = 1 << 20
BITS_PER_ENTRY = 16
BITS_SET = 4
#: Seed of Spark's ``xxhash64``, so that both sides hash alike.
HASH_SEED = 42
#: An entry hit by over one in so many hits is joined apart; there are fewer such entries than this.
COMMON = 1000

JUDGED_PAGES_SQL = (
    "WITH rules(host, path, verdict) AS (VALUES " + ", ".join(map(str, PAGE_RULES)) + r"""),
split AS (
  SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages),
fit AS (
  SELECT u.host, u.path, max_by(r, length(r.host || r.path)) AS best
  FROM (SELECT DISTINCT host, path FROM split) u JOIN rules r
    ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
  GROUP BY ALL)
SELECT page_id, host, path, best.host || best.path AS rule, coalesce(best.verdict, 'allow') AS verdict
FROM split LEFT JOIN fit USING (host, path)
"""
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; empty without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def listed(rules: DataFrame) -> DataFrame:
    """The list with one row for each host and path; where verdicts differ, ``block`` holds.

    A null path stands for every path. Rows without a host or with a verdict other than allow and block don't count.
    """
    entries = rules.where(F.col("host").isNotNull() & F.col("verdict").isin("allow", "block"))
    path = F.coalesce("path", F.lit("")).alias("path")
    return entries.groupBy(lower_ascii(F.col("host")).alias("host"), path).agg(F.max("verdict").alias("verdict"))


def bloom_filter(entries: DataFrame) -> np.ndarray:
    """Words of the filter: an entry's hash names its word and the bits that it sets there."""
    words = min(MOST_WORDS, entries.count() * BITS_PER_ENTRY // 64 + 1)
    hashed = entries.select(F.xxhash64(F.concat("host", "path")).alias("h"))
    mask = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(h, {6 * i}) & 63 as int))" for i in range(BITS_SET))
    filled = hashed.groupBy(F.expr(f"shiftrightunsigned(h, 32) % {words}").alias("word")).agg(F.expr(f"bit_or({mask})"))
    found = np.zeros(words, np.uint64)
    for word, bits in filled.collect():  # at most MOST_WORDS rows
        found[word] = bits % (1 << 64)
    return found


def possible(entry: bytes, words: np.ndarray) -> bool:
    h = xxhash.xxh64_intdigest(entry, HASH_SEED)
    word = int(words[(h >> 32) % len(words)])
    return all(word >> (h >> 6 * i & 63) & 1 for i in range(BITS_SET))


def candidates(host: bytes, path: bytes, lengths: list[int]) -> list[tuple[bytes, bytes]]:
    """The entries that would fit: every ending of the host after a dot, with path beginnings of listed lengths."""
    labels = host.split(b".")
    beginnings = [path[:n] for n in lengths if n <= len(path)]
    return [(b".".join(labels[i:]), p) for i in range(len(labels)) for p in beginnings]


def possible_hits(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path`` and ``hits``, the candidates that the filter lets through."""
    lengths = sorted(r[0] for r in entries.select(F.octet_length("path")).distinct().collect())
    words = urls.sparkSession.sparkContext.broadcast(bloom_filter(entries))  # at most 8 * MOST_WORDS bytes

    def rows(page_id, host, path):
        found = [[c for c in candidates(h.encode(), p.encode(), lengths) if possible(b"".join(c), words.value)] for h, p in zip(host, path)]
        hits = [[{"host": h.decode(), "path": p.decode("utf-8", "ignore")} for h, p in each] for each in found]
        return {"page_id": page_id, "host": host, "path": path, "hits": hits}

    split = urls.select(F.col("page_id").cast("long"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return map_batches(split, rows, "page_id long, host string, path string, hits array<struct<host:string,path:string>>")


def confirmed(hits: DataFrame, entries: DataFrame) -> DataFrame:
    """The hits that are listed, with their verdicts.

    Some entries, such as a top-level domain, are hit by a large part of all URLs. Those few are looked
    up in a broadcast table, so that the join by entry has no crowded key.
    """
    key = ["host", "path"]
    counts = stored(hits.groupBy(*key).count(), "entry-hits")
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = counts.where(F.col("count") * COMMON > total).join(entries, key, "left").select(*key, F.lit(True).alias("common"), "verdict")
    marked = hits.join(F.broadcast(common), key, "left")  # fewer than COMMON rows
    rest = marked.where("common IS NULL").drop("common", "verdict").join(entries, key)
    return marked.where("verdict IS NOT NULL").drop("common").unionByName(rest)


def judged(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Every row of ``urls`` (``page_id``, ``url``) with its ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. ``rule`` is the host and path of the longest entry that
    fits, of equally long ones that with the longer host; without one it is null and the verdict is
    ``allow``. A null URL or one without ``://`` has an empty host and path. Repeated rows are judged
    alike, and other columns are left out.
    """
    entries = stored(listed(rules), "url-entries")
    marked = stored(possible_hits(urls, entries).withColumn("row", F.monotonically_increasing_id()), "url-hits")
    hits = marked.select("row", F.explode("hits").alias("hit")).select("row", "hit.host", "hit.path")
    found = confirmed(hits, entries).select("row", "verdict", "host", F.concat("host", "path").alias("rule"))
    longest = F.struct(F.length("rule"), F.length("host"))
    best = found.groupBy("row").agg(F.max_by(F.struct("rule", "verdict"), longest).alias("best"))
    return marked.join(best, "row", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which web pages does the list of hosts and paths allow or block?"""
    return judged(read(spark, tables_dir, "pages"), spark.createDataFrame(PAGE_RULES, ENTRIES))
