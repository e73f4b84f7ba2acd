"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Every document gets a 64-bit fingerprint of its word shingles. Fingerprints are compared through the
binary Golay code [23, 12, 7]: a fingerprint is cut into three segments, and each segment is decoded to
the codewords within four bits of it (one, or six when the nearest is three bits away). Two segments
that differ in one bit always share such a codeword. Two errors over three segments leave, in cyclic
order, a segment with at most one error followed by one with none; the key made of the first one's
codeword and the second one's bits therefore finds every pair, and an exact bit count confirms it.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import map_batches, read, stored, text_of, whole_row

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101
#: First bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Buckets with more fingerprints than this are linked through shared one-bit neighbours, not pairwise.
CROWDED = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit b is set where over half of the shingles' XXH64 values have it set."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), np.dtype("<u8"))):
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``twin`` and ``bits`` (the fingerprint as a signed long) of every row; null text counts as empty.

    ``twin`` is the same for rows with one text, and tells apart rows that share a doc_id.
    """

    def rows(doc_id, twin, text):
        return {"doc_id": doc_id, "twin": twin, "bits": [fingerprint(t or b"", shingle_words) for t in text]}

    columns = docs.select(F.col("doc_id").cast("long"), twin(), F.col("text").cast("binary"))
    return map_batches(columns, rows, "doc_id long, twin string, bits long")


def row_id() -> Column:
    """The doc_id as text, empty for null, so that joins match nulls too."""
    return F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")).alias("id")


def twin() -> Column:
    return F.md5(text_of()).alias("twin")


@cache
def golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and high 11 bits of a word, and by syndrome the errors that lead to its codewords."""

    def remainder(x: int) -> int:
        for bit in range(22, 10, -1):
            if x >> bit & 1:
                x ^= GOLAY_POLYNOMIAL << (bit - 11)
        return x

    syndromes = np.array([remainder(x) for x in range(1 << 12)] + [remainder(x << 12) for x in range(1 << 11)])
    bits = [remainder(1 << b) for b in range(23)]
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = 0
            for b in places:
                syndrome ^= bits[b]
            errors[syndrome].append(sum(1 << b for b in places))
    return syndromes, np.array([e + [-1] * (6 - len(e)) for e in errors])


def codeword_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, and for each key the position of its fingerprint."""
    syndromes, errors = golay_errors()
    parts = [(bits.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    keys, owners = [], []
    for i, near in enumerate(parts):
        exact = parts[(i + 1) % len(parts)]
        error = errors[syndromes[near & 0xFFF] ^ syndromes[(1 << 12) + (near >> 12)]]
        codeword = (near[:, None] ^ error) >> 11
        key = (i << 34) | (codeword << 22) | exact[:, None]
        owner, column = np.nonzero(error >= 0)
        keys.append(key[owner, column])
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def keyed(prints: DataFrame) -> DataFrame:
    def rows(bits):
        values = np.array(bits, dtype=np.int64)
        keys, owners = codeword_keys(values)
        return {"key": keys, "bits": values[owners]}

    return map_batches(prints.select("bits"), rows, "key long, bits long")


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a < b`` that connect all distinct fingerprints within ``max_distance`` (0 to 2) bits.

    In a bucket of up to ``CROWDED`` fingerprints every pair is compared. Members of larger buckets are
    linked through the values one bit away from them: two fingerprints are within two bits exactly when
    they share such a value (or one is the other's), and at most 65 fingerprints share one.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("the code finds fingerprints that differ in at most 2 bits")
    keys = keyed(prints)
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(keys.join(shared, "key"), "fingerprint-buckets")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance

    def pairs(groups: DataFrame) -> DataFrame:
        each = groups.select("found", F.explode("found").alias("a"))
        return each.select("a", F.explode("found").alias("b")).where("a < b").where(near)

    small = buckets.where(F.col("members") <= CROWDED).groupBy("key").agg(F.collect_set("bits").alias("found"))
    flips = [F.lit(0)] + [F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)]
    around = (
        buckets.where(F.col("members") > CROWDED)
        .select("bits")
        .distinct()
        .select("bits", F.explode(F.array(*[f.cast("long") for f in flips])).alias("flip"))
        .groupBy(F.col("bits").bitwiseXOR(F.col("flip")).alias("value"))
        .agg(F.collect_set("bits").alias("found"))
        .where(F.size("found") > 1)
    )
    if max_distance == 2:  # all that share a value are linked: their smallest member connects them
        crowd = around.select(F.array_min("found").alias("a"), F.explode("found").alias("b")).where("a < b")
    else:
        crowd = pairs(around)
    return pairs(small).union(crowd).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for all nodes of ``a``-``b`` edges.

    Each round takes the smallest root among a node's neighbours and then follows roots one step, so
    that the number of rounds grows with the logarithm of a chain's length.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "roots")
    while True:
        seen = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("next"))
        lower = stored(roots.join(seen, "node").select("node", "root", F.least("root", "next").alias("next")), "roots")
        jump = lower.select(F.col("node").alias("next"), F.col("next").alias("beyond"))
        after = stored(lower.join(jump, "next").select("node", F.least("next", "beyond").alias("root"), F.col("root").alias("before")), "roots")
        roots = after.select("node", "root")
        if after.where("root <> before").isEmpty():
            return roots


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``twin``, ``bits``, ``component_id`` (the smallest doc_id reachable over links) and ``kept_twin`` of every row.

    Texts without words have fingerprint zero and link like any other. Repeated rows stay; a row whose
    doc_id is null belongs to its group but never names it. ``kept_twin`` marks the text that stands for the
    group: of the rows with its smallest doc_id (null if it has no other) the one with the least ``twin``.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "twin"))
    prints = stored(marked.groupBy("bits").agg(first.alias("first")), "distinct-fingerprints")
    roots = components(links(prints, max_distance))
    linked = prints.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("kept"))
    named = linked.join(smallest, "root").select("bits", F.col("kept.doc_id").alias("component_id"), F.col("kept.twin").alias("kept_twin"))
    return marked.join(stored(named, "fingerprint-groups"), "bits").select("doc_id", "twin", "bits", "component_id", "kept_twin")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of one another? Each with its fingerprint and group."""
    found = near_duplicate_groups(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group one row stays, with the group's smallest doc_id.

    Rows are told apart by doc_id and text, so a repeated or null doc_id takes no other text with it. Of
    rows equal in both one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    stands = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("twin") == F.col("kept_twin"))
    copies = groups.where(~stands).select(row_id(), "twin").distinct()
    named = docs.select(row_id(), twin(), whole_row(docs))
    return named.join(copies, ["id", "twin"], "left_anti").dropDuplicates(["id", "twin"]).select("row.*")
