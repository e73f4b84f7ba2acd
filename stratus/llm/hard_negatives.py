"""Hard negatives: for each anchor and positive, the closest rows of other labels that aren't too close.

Vectors are indexed by an inverted multi-index: each half of a vector has its own codebook, and a pair
of codes names a cell. A half's inner product with an anchor is at most that of its code plus the
anchor's length times the code's radius, so the sum of two such bounds holds for a whole cell. A heap
over both sorted lists of half bounds visits the cells from the highest sum down, and a search is
certified once no cell left could change its window of results.

The visits are carried out as joins: rows that name a cell's blocks and carry a pack of searches meet
those blocks, which hold a bounded number of vectors each. The first visits find how good a result must
be, and the second ones go on from there to the certified end. All scores are exact whole numbers; the
codebooks are fitted on a bounded sample and decide only how many cells are visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.common import map_batches, stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Scaled components beyond this in size count as this much, so that scores fit 64-bit integers.
LARGEST = 1 << 18
EVERY = 100
TOP = 5
#: Negatives score between this many hundredths of the positive's score and all of it.
LEAST_PERCENT = 80

SAMPLE_ROWS = 20_000
MOST_CODES = 128
CELL_ROWS = 1024
BLOCK_ROWS = 2048
SEARCHES_AT_ONCE = 512
#: Rows that a search's first visits cover.
FIRST_ROWS = 2048
ANY = 1 << 62


class Index(NamedTuple):
    books: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    rows: np.ndarray  # by cell
    parts: np.ndarray  # blocks by cell
    blocks: DataFrame


def member_type(size: int) -> np.dtype:
    return np.dtype([("vec_id", "<i8"), ("label", "<i8"), ("vector", "<i8", (size,))])


def search_type(size: int) -> np.dtype:
    """A search: rows whose label is (``same``) or isn't the anchor's, scoring from ``least`` to ``most``."""
    return np.dtype([("anchor", "<i8"), ("positive", "<i8"), ("label", "<i8"), ("same", "?"), ("least", "<i8"), ("most", "<i8"), ("vector", "<i8", (size,))])


def matrix(vectors: list[bytes], size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<i8").reshape(-1, size)


def whole_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id``, ``label`` and ``vector`` (packed whole numbers) of the rows that take part, and the vectors' size."""
    number = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & number)
    size = F.size("embedding")
    common = usable.where(size > 0).groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    width = common["size"] if common else 1

    def rows(vec_id, label, embedding):
        scaled = np.floor(SCALE * np.array(embedding, np.float64).reshape(-1, width)).clip(-LARGEST, LARGEST)
        return {"vec_id": vec_id, "label": label, "vector": [v.tobytes() for v in scaled.astype("<i8")]}

    once = usable.where(size == width).groupBy(F.col("vec_id").cast("long")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
    once = once.select("vec_id", "row.label", "row.embedding")
    return stored(map_batches(once, rows, "vec_id long, label long, vector binary"), "vectors"), width


def codebook(points: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points``, moved to the mean of their nearest points a few times."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)]
    for _ in range(rounds):
        nearest = nearest_codes(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=codes)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_codes(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def build_index(vectors: DataFrame, size: int) -> Index:
    """Every vector in a block of its cell. A cell with many rows, such as one of equal vectors, has many blocks."""
    half = size // 2
    total = vectors.count()
    codes = min(MOST_CODES, max(1, round((total / CELL_ROWS) ** 0.5)))
    sample = matrix([bytes(r[0]) for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE_ROWS).collect()], size)
    books = tuple(codebook(part.astype(float), codes) for part in (sample[:, :half], sample[:, half:]))

    def coded(vec_id, label, vector):
        points = matrix(vector, size).astype(float)
        parts = points[:, :half], points[:, half:]
        found = [nearest_codes(p, b) for p, b in zip(parts, books)]
        away = [np.linalg.norm(p - b[c], axis=1) for p, b, c in zip(parts, books, found)]
        return {"a": found[0], "b": found[1], "away_a": away[0], "away_b": away[1], "vec_id": vec_id, "label": label, "vector": vector}

    placed = stored(map_batches(vectors, coded, "a int, b int, away_a double, away_b double, vec_id long, label long, vector binary"), "coded-vectors")
    cells = placed.groupBy("a", "b").agg(F.count("*").alias("rows"), F.max("away_a"), F.max("away_b"))
    cells = cells.withColumn("parts", F.ceil(F.col("rows") / BLOCK_ROWS))
    rows, parts = np.zeros((codes, codes), np.int64), np.zeros((codes, codes), np.int64)
    radii = np.zeros(codes), np.zeros(codes)
    for a, b, count, away_a, away_b, blocks in cells.collect():  # at most MOST_CODES squared
        rows[a, b], parts[a, b] = count, blocks
        radii[0][a], radii[1][b] = max(radii[0][a], away_a), max(radii[1][b], away_b)

    def packed(a, b, part, members):
        blocks = []
        for each in members:
            block = np.zeros(len(each), member_type(size))
            block["vec_id"], block["label"] = [m["vec_id"] for m in each], [m["label"] for m in each]
            block["vector"] = matrix([m["vector"] for m in each], size)
            blocks.append(np.sort(block, order="vec_id").tobytes())
        return {"a": a, "b": b, "part": part, "block": blocks}

    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part")
    spread = placed.join(F.broadcast(cells.select("a", "b", "parts")), ["a", "b"]).select("a", "b", part, F.struct("vec_id", "label", "vector").alias("member"))
    groups = spread.groupBy("a", "b", "part").agg(F.collect_list("member").alias("members"))
    blocks = stored(map_batches(groups, packed, "a int, b int, part int, block binary", 8), "vector-blocks")
    return Index(books, radii, rows, parts, blocks)


def cells_by_bound(index: Index, vector: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Cells from the highest bound on a member's score down, each with its bound."""
    half = index.books[0].shape[1]
    parts = vector[:half].astype(float), vector[half:].astype(float)
    bounds = [book @ part + np.linalg.norm(part) * radius for book, radius, part in zip(index.books, index.radii, parts)]
    first, second = (np.argsort(-b) for b in bounds)
    top, side = bounds[0][first].tolist(), bounds[1][second].tolist()
    heap = [(-(top[0] + side[0]), 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound + abs(bound) * 1e-9 + 1, int(first[i]), int(second[j])  # with room for rounding
        if j + 1 < len(side):
            heappush(heap, (-(top[i] + side[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(top):
            heappush(heap, (-(top[i + 1] + side[0]), i + 1, 0))


def visits(searches: DataFrame, index: Index, size: int, again: bool) -> DataFrame:
    """The blocks to visit, each with a pack of searches: the first ones, or (``again``) all that are left.

    The first visits end once they cover FIRST_ROWS rows; later ones go on from that cell. Both end
    where no cell's bound reaches a search's ``least``.
    """
    plan, kind = index._replace(blocks=None), search_type(size)

    def rows(search):
        packs: dict[tuple[int, int], list[int]] = {}
        asked = np.frombuffer(b"".join(search), kind)
        for number, (vector, least) in enumerate(zip(asked["vector"], asked["least"].tolist())):
            covered = 0
            for bound, a, b in cells_by_bound(plan, vector):
                if bound < least or not again and covered >= FIRST_ROWS:
                    break
                if plan.rows[a, b] and again == (covered >= FIRST_ROWS):
                    packs.setdefault((a, b), []).append(number)
                covered += plan.rows[a, b]
        found = [(a, b, part, asked[numbers].tobytes()) for (a, b), numbers in packs.items() for part in range(plan.parts[a, b])]
        return dict(zip(("a", "b", "part", "searches"), map(list, zip(*found)))) if found else {"a": [], "b": [], "part": [], "searches": []}

    return map_batches(searches.select("search"), rows, "a int, b int, part int, searches binary", SEARCHES_AT_ONCE)


def scored(requests: DataFrame, index: Index, size: int, top: int) -> DataFrame:
    """The ``top`` rows of each visited block for each of its searches."""

    def rows(searches, block):
        found = []
        for pack, members in zip(searches, block):
            s, m = np.frombuffer(pack, search_type(size)), np.frombuffer(members, member_type(size))
            score = (s["vector"].astype(float) @ m["vector"].astype(float).T).astype(np.int64)
            fits = ((s["label"][:, None] == m["label"]) == s["same"][:, None]) & (s["anchor"][:, None] != m["vec_id"])
            fits &= (score >= s["least"][:, None]) & (score <= s["most"][:, None])
            place = np.where(fits, score * len(m) - np.arange(len(m)), -ANY)  # members are in the order of their ids
            best = np.argpartition(-place, top - 1, axis=1)[:, :top] if len(m) > top else np.broadcast_to(np.arange(len(m)), (len(s), len(m)))
            of, at = np.nonzero(np.take_along_axis(fits, best, 1))
            member = best[of, at]
            found.append((s["anchor"][of], s["positive"][of], m["vec_id"][member], score[of, member]))
        return dict(zip(("anchor", "positive", "vec_id", "score"), map(np.concatenate, zip(*found))))

    joined = requests.join(index.blocks, ["a", "b", "part"]).select("searches", "block")
    return map_batches(joined, rows, "anchor long, positive long, vec_id long, score long", 16)


def ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def nearest(searches: DataFrame, index: Index, size: int, top: int) -> DataFrame:
    """The ``top`` rows of every search, by score and then by id: ``anchor``, ``positive``, ``vec_id``, ``score``, ``rank``.

    ``searches`` has the fields of :func:`search_type`.
    """

    def packed(anchor, positive, label, same, least, most, vector):
        asked = np.zeros(len(anchor), search_type(size))
        for name, values in zip(asked.dtype.names, (anchor, positive, label, same, least, most, matrix(vector, size))):
            asked[name] = values
        return {"search": [a.tobytes() for a in asked]}

    def pack(rows: DataFrame) -> DataFrame:
        return map_batches(rows.select(*search_type(size).names), packed, "search binary")

    first = stored(ranked(scored(visits(pack(searches), index, size, False), index, size, top), top), "first-results")
    full = first.where(F.col("rank") == top).select("anchor", "positive", F.col("score").alias("reached"))
    narrowed = searches.join(full, ["anchor", "positive"], "left").withColumn("least", F.greatest("least", "reached"))
    rest = scored(visits(pack(narrowed), index, size, True), index, size, top)
    return ranked(first.drop("rank").unionByName(rest), top)


def hard_negatives(embeddings: DataFrame, every: int = EVERY, positives: int = TOP, negatives: int = TOP) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``. A null id, label or vector, a
    component that is null or not finite, and a length other than the most frequent one keep a row out.
    Of rows that repeat a ``vec_id`` one takes part. Ties go to the smaller id.
    """
    vectors, size = whole_vectors(embeddings)
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    index = build_index(vectors, size)
    anchors = vectors.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "anchor")
    every_row = {"positive": F.lit(0).cast("long"), "same": F.lit(True), "least": F.lit(-ANY), "most": F.lit(ANY)}
    close = stored(nearest(anchors.withColumns(every_row), index, size, positives), "positives")
    least = F.expr(f"({LEAST_PERCENT} * score + 99) div 100")
    wanted = close.where("score >= 0").select(  # below zero, no score lies in the window
        "anchor", F.col("vec_id").alias("positive"), F.lit(False).alias("same"), least.alias("least"), F.col("score").alias("most")
    )
    found = nearest(anchors.join(wanted, "anchor"), index, size, negatives)
    scores = close.select("anchor", F.col("vec_id").alias("positive"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
