"""Mix sources to target weights, in words, with one hash threshold per source.

Each row has a place between 0 and 2^63 by a hash of its id and text. Per source, words are summed by
ranges of places; the range in which the running sum passes the source's budget is split again, until
it holds one place. Rows below that threshold are taken, without sorting any of them. A larger budget
gives a higher threshold, so what a smaller mix takes is part of every larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import WORD, read, stored, text_of, whole_row

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: A histogram splits a range of places into 2^9 parts; seven of them reach a single place.
STEP_BITS, PLACE_BITS = 9, 63
#: Sources are the mix's components, known by name; each needs a few numbers on Spark's driver.
MOST_SOURCES = 100_000


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most_copies: float = MOST_COPIES) -> dict[str | None, float]:
    """Words wanted from each source: all words shared by weight, none above ``most_copies`` times its size.

    Sources take the weights in turn, by code point, null last. What a full source can't take goes to
    the others by their weights.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: dict[str | None, float] = {}
    while True:
        rest = [s for s in order if s not in full]
        left, total = sum(sizes.values()) - sum(full.values()), sum(weight[s] for s in rest)
        wanted = {s: left * weight[s] / total for s in rest}
        over = {s: float(most_copies * sizes[s]) for s in rest if wanted[s] > most_copies * sizes[s]}
        if not over:
            return full | wanted
        full |= over


def sized(docs: DataFrame, carried: str = "doc_id") -> DataFrame:
    """``carried``, ``source``, ``size`` in words and ``place`` of every row; null text has size 0."""
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    return docs.select(carried, "source", F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"), place.alias("place"))


def thresholds(rows: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """For each source the place below which its rows hold its budget of words, to the nearest row."""
    spark = rows.sparkSession
    found: dict[str | None, int] = {}
    open_ranges = [(s, 0, float(b)) for s, b in budgets.items()]  # source, first place, words still wanted
    for shift in range(PLACE_BITS - STEP_BITS, -1, -STEP_BITS):
        if not open_ranges:
            break
        ranges = spark.createDataFrame(open_ranges, "source string, start long, wanted double")
        inside = rows.alias("r").join(F.broadcast(ranges.alias("t")), F.expr(f"r.source <=> t.source and shiftright(place, {shift + STEP_BITS}) = shiftright(start, {shift + STEP_BITS})"))
        bars = inside.groupBy("t.source", "start", "wanted", F.shiftright("place", shift).alias("bar")).agg(F.sum("size").alias("words"), F.min("place").alias("lowest"), F.max("place").alias("highest"))
        running = bars.withColumn("before", F.expr("sum(words) over (partition by source order by bar) - words"))
        edges = running.where("before + words >= wanted and words > 0").groupBy("source").agg(F.min_by(F.struct("bar", "before", "words", "lowest", "highest", "wanted"), "bar").alias("edge"))
        after = {r["source"]: r["edge"] for r in edges.collect()}  # one row for each source
        still = []
        for source, _, wanted in open_ranges:
            if (edge := after.get(source)) is None:
                found[source] = 1 << PLACE_BITS
            elif edge["lowest"] == edge["highest"]:
                nearer = wanted - edge["before"] > edge["words"] / 2
                found[source] = edge["lowest"] + nearer
            else:
                still.append((source, edge["bar"] << shift, wanted - edge["before"]))
        open_ranges = still
    return found


def plan(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``copies`` of each row, and the ``threshold`` for one copy more."""
    totals = rows.groupBy("source").agg(F.sum("size").alias("size")).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"a mix has at most {MOST_SOURCES} sources")
    sizes = {r["source"]: r["size"] for r in totals}
    wanted = targets(sizes, weights, most_copies) if sizes else {}
    copies = {s: min(int(t // sizes[s]), most_copies) if sizes[s] else 0 for s, t in wanted.items()}
    budgets = {s: t - copies[s] * sizes[s] for s, t in wanted.items() if copies[s] < most_copies}
    edge = thresholds(rows, {s: b for s, b in budgets.items() if b > 0})
    last = (1 << PLACE_BITS) - 1
    table = [(s, sizes[s], float(t), copies[s], min(edge.get(s, 0), last)) for s, t in wanted.items()]
    return rows.sparkSession.createDataFrame(table, "source string, source_size long, target double, copies int, threshold long")


def with_copies(rows: DataFrame, mix: DataFrame) -> DataFrame:
    """``rows`` with their source's figures and ``times``, how often the mix takes each of them."""
    joined = rows.alias("r").join(F.broadcast(mix.alias("m")), F.expr("r.source <=> m.source"))  # one row for each source
    return joined.select("r.*", "source_size", "target", F.expr("copies + int(place < threshold)").alias("times"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words does a mix by source weights take from each document?"""
    rows = stored(sized(read(spark, tables_dir, "documents")), "document-sizes")
    return with_copies(rows, plan(rows)).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each with ``times``, how often to repeat it."""
    mix = plan(stored(sized(docs), "document-sizes"), weights, most_copies)
    kept = docs.drop("times")
    taken = with_copies(sized(docs.select("doc_id", "source", "text", whole_row(kept)), "row"), mix).where("times > 0")
    return taken.select("row.*", "times")
