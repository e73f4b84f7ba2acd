"""Documents that contain a benchmark item, found by SimHash over windows as long as the item.

A window is laid wherever enough of its shingles occur in items of its length, whichever items and in
whatever order. Each window gets a 64-bit SimHash of its shingles, and an index of the items' fingerprints
tells which items it may hold: it cuts them into five blocks, of which, within ``RADIUS`` differing bits,
some block has at most three errors; the index stores two and the search tries one. The exact similarity
of both sets of shingles, weighted by how often each occurs, then decides.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import let, read, stored, text_of, whole_row, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two sets as similar as 0.8 differ in 10 of 64 bits on average, in more than 19 once in some thousand times.
RADIUS = 19
#: First bit and width of the blocks: 19 errors in five blocks leave at most three in one of them.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Benchmark tables up to so many rows are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def text_key() -> Column:
    """Tells texts apart; equal texts hold the same items."""
    return F.md5(text_of()).alias("text_key")


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of the lower-cased text's shingles in order; a shorter text has one of all its words."""
    starts = lambda w: F.slice(w, 1, F.when(F.size(w) > size, F.size(w) - size + 1).otherwise(F.least(F.size(w), F.lit(1))))
    return let(words(F.lower(text)), lambda w: F.transform(starts(w), lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, size)])))


def simhash(hashes: Column) -> Column:
    """Bit b is set where over half of the hashes, repeats included, have it set."""
    bit = lambda x, b: F.call_function("shiftrightunsigned", x, b).bitwiseAND(F.lit(1))
    votes = lambda b: F.aggregate(hashes, F.lit(0).cast("long"), lambda total, x: total + bit(x, b))
    places = F.sequence(F.lit(0), F.lit(63))
    return F.aggregate(places, F.lit(0).cast("long"), lambda out, b: F.when(2 * votes(b) > F.size(hashes), out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(out))


def block_keys(bits: Column, flips: int) -> Column:
    """Every block of a fingerprint with up to ``flips`` of its bits flipped, as structs of block and value."""

    def keys(number: int, start: int, width: int) -> Column:
        part = F.shiftrightunsigned(bits, start).bitwiseAND(F.lit((1 << width) - 1))
        errors = [sum(1 << b for b in places) for n in range(flips + 1) for places in combinations(range(width), n)]
        return F.transform(F.array(*[F.lit(e).cast("long") for e in errors]), lambda e: F.struct(F.lit(number).alias("block"), part.bitwiseXOR(e).alias("value")))

    return F.flatten(F.array(*[keys(i, *block) for i, block in enumerate(BLOCKS)]))


def similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of hashes; a hash weighs as often as it occurs."""
    count = lambda values, x: F.size(F.filter(values, lambda y: y == x))
    common = F.aggregate(F.array_distinct(left), F.lit(0), lambda total, x: total + F.least(count(left, x), count(right, x)))
    return let(common, lambda c: c / (F.size(left) + F.size(right) - c))


def to_all(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``BROADCAST_ROWS`` rows, else as it is."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def windows_over(at: Column, length: Column, total: Column, least: float) -> Column:
    """Where a text's windows of ``length`` shingles start and how wide they are, given the sorted places
    ``at`` of shingles that items have, and the text's ``total`` shingles.

    Two sets of n and m shingles as similar as ``least`` share ``least / (1 + least) * (n + m)``. Moving a
    window past a shingle that no item has never makes it less similar, so windows start at one of the places.
    A text may also begin inside an item: such windows start with the text and end at one of the places.
    """
    needed = lambda width: F.greatest(F.ceil((length + width) * (least / (1 + least)) - 1e-9).cast("int"), F.lit(1))
    width = lambda start: F.least(length, total - start)
    full = F.filter(at, lambda start, i: F.get(at, i + needed(width(start)) - 1) < start + length)
    cut = F.filter(at, lambda end, i: (end + 1 < length) & (i + 1 >= needed(end + 1)))
    span = lambda start, wide: F.struct(start.alias("start"), wide.alias("width"))
    return F.array_distinct(F.concat(F.transform(full, lambda x: span(x, width(x))), F.transform(cut, lambda x: span(F.lit(0), x + 1))))


def item_windows(docs: DataFrame, items: DataFrame, size: int, least: float) -> DataFrame:
    """The windows to compare with ``items``, whose shingles have ``size`` words, once for each different text.

    Single shingles are joined first; only texts with enough of them are read again to cut the windows.
    """
    known = items.select("length", F.explode("item_hashes").alias("hash")).distinct()
    texts = docs.select(text_key(), text_of().alias("text"))
    each = texts.select("text_key", F.posexplode(shingles(F.col("text"), size)).alias("place", "hash"))
    places = each.join(to_all(known), "hash").groupBy("text_key", "length").agg(F.array_sort(F.collect_set("place")).alias("at"))
    fewest = F.ceil(F.col("length") * least - 1e-9).cast("int")  # so many shingles any window shares, however short
    enough = F.exists(F.sequence(F.lit(0), F.size("at") - fewest), lambda i: F.get("at", i + fewest - 1) < F.get("at", i) + F.col("length"))
    laid = stored(places.where(F.size("at") >= fewest).where(enough), "shared-places")
    cut = texts.join(to_all(laid), "text_key").select("text_key", "length", "at", shingles(F.col("text"), size).alias("all"))
    spans = windows_over(F.col("at"), F.col("length"), F.size("all"), least)
    each = cut.select("text_key", "length", "all", F.explode(spans).alias("span"))
    hashes = F.slice("all", F.col("span.start") + 1, F.col("span.width")).alias("hashes")
    return each.select("text_key", "length", "span.*", hashes).dropDuplicates(["text_key", "length", "start", "width"])


def leaks_of_size(docs: DataFrame, items: DataFrame, size: int, least: float) -> DataFrame:
    """``text_key``, ``item`` and the ``best`` window of texts that hold items whose shingles have ``size`` words."""
    window = ["text_key", "length", "start", "width"]
    windows = stored(item_windows(docs, items, size, least).withColumn("bits", simhash(F.col("hashes"))), "windows")
    index = items.select("item", "length", "item_bits", F.explode(block_keys(F.col("item_bits"), 2)).alias("key"))
    tried = windows.select(*window, "bits", F.explode(block_keys(F.col("bits"), 1)).alias("key"))
    close = F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS
    near = tried.join(to_all(index), ["length", "key"]).where(close).select(*window, "item").distinct()
    compared = windows.join(near, window).join(to_all(items.select("item", "item_hashes")), "item")
    alike = compared.withColumn("similarity", similarity(F.col("item_hashes"), F.col("hashes"))).where(F.col("similarity") >= least)
    best = F.max_by(F.struct(F.col("start").cast("long").alias("start_word"), "similarity"), F.struct("similarity", -F.col("start"), "width"))
    return alike.groupBy("text_key", "item").agg(best.alias("best"))


def leaking_texts(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``text_key``, ``item_id``, ``start_word`` and ``similarity`` of each text's best window for each item."""
    item_words = F.size(words(text_of()))
    sized = benchmark.where(item_words > 0).select("item_id", F.least(item_words, F.lit(SHINGLE_WORDS)).alias("size"), F.col("text").alias("item_text"))
    hashed = sized.select(F.xxhash64("item_id", "item_text").alias("item"), "item_id", "size", shingles(F.col("item_text")).alias("item_hashes"))
    fields = ("*", F.size("item_hashes").alias("length"), simhash(F.col("item_hashes")).alias("item_bits"))
    items = stored(hashed.dropDuplicates(["item"]).select(*fields), "benchmark-items")
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())  # at most SHINGLE_WORDS values
    found = [leaks_of_size(docs, items.where(F.col("size") == size), size, least) for size in sizes or [SHINGLE_WORDS]]
    return stored(reduce(DataFrame.union, found).join(to_all(items.select("item", "item_id")), "item").select("text_key", "item_id", "best.*"), "leaks")


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``start_word`` and ``similarity`` of each row's best window for each item.

    Items or documents with null or empty text match nothing. An item shorter than a shingle is found where
    all its words follow one another. Repeated rows each have their own results.
    """
    leaks = leaking_texts(docs, benchmark, least)
    return docs.select("doc_id", text_key()).join(to_all(leaks), "text_key").select("doc_id", "item_id", "start_word", "similarity")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, and where?"""
    return contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a benchmark item in their text, unchanged, whatever their other columns hold."""
    leaks = leaking_texts(docs, benchmark).select("text_key").distinct()
    return docs.select(text_key(), whole_row(docs)).join(to_all(leaks), "text_key", "left_anti").select("row.*")
