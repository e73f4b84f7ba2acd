"""Ranked lexical search: the best documents for each item, scored in whole numbers.

A term's weight falls with the number of documents that hold it; its part of a score grows with its
occurrences, less so in long documents. Only the items' terms matter to a score, so every document is
reduced to its bag: how often it holds each of these terms, and the length factor. Documents with equal
bags and factors form a class (grouping hashes both and compares them in full). Each class is scored
once, however many copies it has, and its members take their places in the order of their ids.

Items are held in memory, in slices of bounded size with one pass over the documents for each.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.common import map_batches, read, stored

TOP = 10
#: Bytes of item texts that are searched for in one pass.
SLICE_BYTES = 16 << 20
#: Scores of documents and items held at once.
SCORES_AT_ONCE = 1 << 21
#: Stands for a missing doc_id, which comes last.
NO_ID = (1 << 63) - 1

#: Term characters are digits, letters and everything beyond ASCII; A-Z count as a-z, other bytes separate terms.
FOLD = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))

RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
size AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM tf GROUP BY doc_id),
total AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM size),
weight AS (
  SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM tf, total GROUP BY term),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scored AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms)))) AS BIGINT) AS score
  FROM asked JOIN tf USING (term) JOIN weight USING (term) JOIN size USING (doc_id), total
  GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
"""


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def bags_of(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``terms`` (how many) and ``bag`` (pairs of term number and occurrences) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # bounded by SLICE_BYTES

    def bag(counts: Counter) -> bytes:
        numbers = shared.value
        return np.array(sorted((numbers[t], counts[t]) for t in counts.keys() & numbers.keys()), "<i4").tobytes()

    def rows(doc_id, text):
        found = [terms(t) for t in text]
        return {"doc_id": doc_id, "terms": [len(f) for f in found], "bag": [bag(Counter(f)) for f in found]}

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return map_batches(docs.select(ids, F.col("text").cast("binary")), rows, "doc_id long, terms long, bag binary", 1000)


def document_counts(bags: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term number occurs."""

    def rows(bag):
        counts = np.bincount(np.frombuffer(b"".join(bag), "<i4")[::2], minlength=size)
        return {"term": np.flatnonzero(counts), "docs": counts[counts > 0]}

    counts = np.zeros(size, np.int64)
    for term, docs in map_batches(bags.select("bag"), rows, "term int, docs long").groupBy("term").agg(F.sum("docs")).collect():
        counts[term] = docs
    return counts


def classes_of(bags: DataFrame, documents: int, all_terms: int, top: int) -> DataFrame:
    """One row for each distinct ``bag`` and length ``factor``, with the ``top`` smallest ids that have them.

    The limit comes before the grouping: Spark applies it within each task first, so no task receives
    all copies of a frequent document.
    """
    factor = F.expr(f"25 + (75 * terms * {documents}L) div {max(all_terms, 1)}L")
    marked = bags.where(F.octet_length("bag") > 0).select("doc_id", "bag", factor.alias("factor"))
    key = ["hash", "bag", "factor"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))
    first = marked.withColumn("hash", F.xxhash64("bag", "factor")).withColumn("place", place).where(F.col("place") <= top)
    return first.groupBy(*key).agg(F.array_sort(F.collect_list("doc_id")).alias("members")).drop("hash")


class Items:
    """Items by number, with the terms they share: which items hold term ``t`` and how often."""

    def __init__(self, texts: dict[int | None, set[bytes]]):
        self.ids = list(texts)
        bags = [Counter(chain.from_iterable(map(terms, t))) for t in texts.values()]
        self.vocabulary = {t: i for i, t in enumerate(sorted(set().union(*bags)))}
        held = np.array(sorted((self.vocabulary[t], i, n) for i, bag in enumerate(bags) for t, n in bag.items()), np.int64).reshape(-1, 3)
        self.items, self.times = held[:, 1], held[:, 2]
        self.starts = np.searchsorted(held[:, 0], np.arange(len(self.vocabulary) + 1))

    def scores(self, bags: list[bytes], factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score of every bag (rows) for every item (columns). Sums stay far below 2^53, so doubles hold them exactly."""
        pairs = np.frombuffer(b"".join(bags), "<i4").reshape(-1, 2).astype(np.int64)
        owner = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
        term, tf = pairs.T
        part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * factors[owner]))
        width = self.starts[term + 1] - self.starts[term]
        at = np.repeat(self.starts[term] - np.cumsum(width) + width, width) + np.arange(width.sum())
        cell = np.repeat(owner, width) * len(self.ids) + self.items[at]
        sums = np.bincount(cell, np.repeat(part, width) * self.times[at], len(bags) * len(self.ids))
        return sums.reshape(len(bags), len(self.ids))


def best_classes(classes: DataFrame, items: Items, weights: np.ndarray, top: int) -> DataFrame:
    """The best classes of each batch for each item: ``item_id``, ``score`` and ``members``."""
    shared = classes.sparkSession.sparkContext.broadcast((items, weights))

    def rows(bag, factor, members):
        asked, weight = shared.value
        order = sorted(range(len(bag)), key=lambda i: members[i][0])
        step = max(1, SCORES_AT_ONCE // len(asked.ids))
        best, owners = np.zeros((0, len(asked.ids))), np.zeros((0, len(asked.ids)), np.int64)
        for start in range(0, len(order), step):  # earlier rows have smaller ids and win ties
            some = np.array(order[start : start + step])
            found = asked.scores([bag[i] for i in some], np.array([factor[i] for i in some]), weight)
            best = np.concatenate([best, found])
            owners = np.concatenate([owners, np.broadcast_to(some[:, None], found.shape)])
            keep = np.argsort(-best, axis=0, kind="stable")[:top]
            best, owners = np.take_along_axis(best, keep, 0), np.take_along_axis(owners, keep, 0)
        _, column = places = np.nonzero(best > 0)
        return {"item_id": [asked.ids[c] for c in column], "score": best[places].astype(np.int64), "members": [members[i] for i in owners[places]]}

    return map_batches(classes, rows, "item_id long, score long, members array<long>")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score`` (above 0).

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns don't matter.
    Equal scores are ranked by doc_id, a null one last; rows that repeat a doc_id each take a place. Texts
    under one item_id form one item, repeated rows counting once. Null and empty texts have no terms: such
    documents match nothing, and such items have no rows.
    """
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    slices = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES + 1
    found = []
    for number in range(slices):
        texts: dict[int | None, set[bytes]] = {}
        for item_id, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == number).collect():
            texts.setdefault(item_id, set()).add(bytes(text or b""))
        some = Items(texts)
        if some.vocabulary:
            found.append(search_slice(docs, some, top))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    everything = found[0]
    for more in found[1:]:
        everything = everything.union(more)
    return everything


def search_slice(docs: DataFrame, items: Items, top: int) -> DataFrame:
    bags = stored(bags_of(docs, items.vocabulary), "bags")
    documents, all_terms = bags.agg(F.count_if(F.col("terms") > 0), F.coalesce(F.sum("terms"), F.lit(0))).first()
    held = document_counts(bags, len(items.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    classes = classes_of(bags, documents, all_terms, top)
    each = best_classes(classes, items, weights, top).select("item_id", "score", F.explode("members").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = each.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents match each benchmark item best?"""
    return search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
