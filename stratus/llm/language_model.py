"""How likely is a text? Smoothed word-pair probabilities from a log-frequency Bloom filter.

Training texts are counted as hashes of words and of word pairs. A count becomes a level, one more for
each doubling, and the filter holds an entry for each level that a word or pair reaches. Probing level
after level until one is missing gives the count back, to within a factor of two. The filter grows with the
training texts; it goes to every worker in slices by range of hashes, each of a bounded size, and what
the slices find is joined before probabilities are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import map_batches, read, stored

WORDS, PAIRS = 1, 2
#: Largest size of a slice of the filter, and bits and hash functions for each entry.
MOST_FILTER_BYTES = 256 << 20
ENTRY_BITS, PROBES = 8, 4
LEVELS = 48
#: How many observations the word probabilities weigh against a pair's own counts.
PRIOR_WEIGHT = 200.0
#: The most frequent words' exact counts go to every worker, the others are joined.
FREQUENT_WORDS = 1 << 17
#: Workers count so many words at a time.
WORDS_AT_ONCE = 1 << 21
#: They hash and score so many texts at a time.
TEXTS_AT_ONCE = 1000

#: The hash of a text's end.
END = np.uint64(xxhash.xxh64_intdigest(b""))

COUNTED = "kind int, part int, hashes binary, counts binary"
MERGED = "kind int, part int, hashes binary, counts binary, total long, distinct long, bits binary"


def hashed_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of all lower-cased words of some texts, the empty word at the end of each, and where texts end."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten().dictionary_encode()
    distinct = map(xxhash.xxh64_digest, words.dictionary.cast(pa.binary()).to_pylist())
    hashes = np.frombuffer(b"".join(distinct), ">u8").astype(np.uint64)[words.indices.to_numpy()]
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    owner, hashes = owner[hashes != END], hashes[hashes != END]  # blanks at either side leave empty words
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)) + 1)
    tokens = np.full(ends[-1], END)
    tokens[np.arange(len(hashes)) + owner] = hashes
    return tokens, ends


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one round of multiply and shift on either side)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pairs(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before it; a text's first token follows an end."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.concatenate(([0], ends[:-1]))] = END
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def parts_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of equal ranges of hashes each one falls in; it rises with the hash."""
    return ((hashes >> np.uint64(40)) * np.uint64(parts)) >> np.uint64(24)


def counted(texts: DataFrame, parts: int) -> DataFrame:
    """Partial counts of words and pairs, as sorted arrays by range of hashes."""
    target = pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])

    def batch(gathered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        tokens = np.concatenate([t for t, _ in gathered])
        before = np.cumsum([0] + [len(t) for t, _ in gathered])
        ends = np.concatenate([e + n for (_, e), n in zip(gathered, before)])
        rows = []
        for kind, values in ((WORDS, tokens), (PAIRS, pairs(tokens, ends))):
            hashes, counts = np.unique(values, return_counts=True)
            edges = np.searchsorted(parts_of(hashes, parts), np.arange(parts + 1))
            for part, (a, b) in enumerate(zip(edges, edges[1:])):
                if a < b:
                    rows.append((kind, part, hashes[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for some in batches:
            for start in range(0, some.num_rows, TEXTS_AT_ONCE):
                gathered.append(hashed_tokens(some.column(0).slice(start, TEXTS_AT_ONCE)))
                size += len(gathered[-1][0])
                if size >= WORDS_AT_ONCE:
                    yield batch(gathered)
                    gathered, size = [], 0
        if gathered:
            yield batch(gathered)

    return texts.select("text").mapInArrow(run, COUNTED)


def merged(counts: DataFrame) -> DataFrame:
    """By range of hashes the part of the filter, how many there are, the total of their counts, and the counts of words."""

    def merge(table: pa.Table) -> pa.Table:
        kind, part = table["kind"][0].as_py(), table["part"][0].as_py()
        hashes = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"]])
        seen = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]])
        order = np.argsort(hashes, kind="stable")
        hashes, seen = hashes[order], seen[order].astype(np.uint64)
        first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        hashes, seen = hashes[first], np.add.reduceat(seen, first)
        row = {"kind": kind, "part": part, "total": int(seen.sum()), "distinct": len(seen), "bits": filter_bits(hashes, level_of(seen))}
        row |= {"hashes": hashes.tobytes(), "counts": seen.tobytes()} if kind == WORDS else {"hashes": None, "counts": None}
        return pa.Table.from_pylist([row], schema=MERGED_ARROW)

    return counts.groupBy("kind", "part").applyInArrow(merge, MERGED)


MERGED_ARROW = pa.schema(
    [("kind", pa.int32()), ("part", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary()), ("total", pa.int64()), ("distinct", pa.int64()), ("bits", pa.binary())]
)


def level_of(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 from 2, 3 from 4, and so on."""
    return np.frexp(counts.astype(float))[1]


def count_at(levels: np.ndarray) -> np.ndarray:
    """The count that a level stands for: its least count times the mean of a doubling, 0 for level 0."""
    return np.where(levels > 2, 1.4 * 2.0 ** (levels - 1.0), levels)


def slices_of(sizes: dict[int, int], parts: int, most_bytes: int) -> list[tuple[int, int]]:
    """First and last part of the slices: as many parts as ``most_bytes`` holds, one at least."""
    found, first, size = [], 0, 0
    for part in range(parts):
        if part > first and size + sizes.get(part, 0) > most_bytes:
            found.append((first, part - 1))
            first, size = part, 0
        size += sizes.get(part, 0)
    return [*found, (first, parts - 1)]


def places(hashes: np.ndarray, level: int, probe: int, bits: np.ndarray) -> np.ndarray:
    """The bit that stands for each hash at a level and probe, in a filter of so many (below 2^32) bits."""
    salt = np.uint64((0x9E3779B97F4A7C15 * (PROBES * level + probe + 1)) % (1 << 64))
    return ((mixed(hashes ^ salt) >> np.uint64(32)) * bits) >> np.uint64(32)


def filter_bits(hashes: np.ndarray, levels: np.ndarray) -> bytes:
    """The part of the filter that holds these hashes."""
    bits = np.zeros(max(1, int(levels.sum()) * ENTRY_BITS // 8) * 8, np.uint8)
    for n in range(1, int(levels.max(initial=0)) + 1):
        there = hashes[levels >= n]
        for probe in range(PROBES):
            bits[places(there, n, probe, np.uint64(len(bits)))] = 1
    return np.packbits(bits, bitorder="little").tobytes()


class FrequencyFilter:
    """Levels of the words and pairs in some parts, from repeated membership probes; 0 for those in other parts."""

    def __init__(self, rows: list, parts: int):
        self.parts = parts
        self.start, self.size, blocks, at = {}, {}, [], 0
        for kind in (WORDS, PAIRS):
            found = {r["part"]: bytes(r["bits"]) for r in rows if r["kind"] == kind}
            self.start[kind], self.size[kind] = np.zeros(parts, np.uint64), np.full(parts, 8, np.uint64)
            for part in range(parts):
                block = found.get(part, b"\0")
                self.start[kind][part], self.size[kind][part] = at, 8 * len(block)
                blocks.append(block)
                at += len(block)
        self.bits = np.frombuffer(b"".join(blocks), np.uint8)

    def levels(self, hashes: np.ndarray, kind: int) -> np.ndarray:
        part = parts_of(hashes, self.parts).astype(np.int64)
        start, size = self.start[kind][part], self.size[kind][part]
        levels, open_ = np.zeros(len(hashes), np.uint8), np.arange(len(hashes))
        for level in range(1, LEVELS + 1):
            for probe in range(PROBES):
                place = places(hashes, level, probe, size)
                there = np.flatnonzero((self.bits[start + (place >> np.uint64(3))] >> (place & np.uint64(7)).astype(np.uint8)) & 1)
                hashes, start, size, open_ = hashes[there], start[there], size[there], open_[there]
            if not len(open_):
                break
            levels[open_] = level
        return levels


class Frequencies:
    """The whole filter, read slice by slice from its stored parts."""

    def __init__(self, stored_parts: DataFrame, parts: int, ranges: list[tuple[int, int]]):
        self.stored_parts, self.parts, self.ranges = stored_parts, parts, ranges

    def slices(self) -> Iterator[FrequencyFilter]:
        for first, last in self.ranges:
            blocks = self.stored_parts.where(F.col("part").between(first, last))
            yield FrequencyFilter(blocks.collect(), self.parts)  # bounded by the size of a slice

    def counts(self, hashes: np.ndarray, kind: int) -> np.ndarray:
        """Counts to within a factor of two."""
        return count_at(sum(s.levels(hashes, kind) for s in self.slices()))


class Model(NamedTuple):
    """Frequencies, the exact counts of frequent words by their hash, and the training totals."""

    frequencies: Frequencies
    frequent: np.ndarray
    frequent_counts: np.ndarray
    tokens: int
    distinct: int


def log_probabilities(alone: np.ndarray, together: np.ndarray, ends: np.ndarray, total: int) -> np.ndarray:
    """log10 of each token's probability after the one before it, in texts that end at ``ends``.

    ``alone`` has the levels of the tokens, ``together`` those of their pairs.
    """
    alone, together = count_at(alone), count_at(together)
    before = np.empty_like(alone)
    before[1:] = alone[:-1]
    before[np.concatenate(([0], ends[:-1]))] = alone[ends - 1]  # a text follows an end, the token that it ends with
    together = np.minimum(together, np.minimum(alone, before))
    return np.log10((together + PRIOR_WEIGHT * (alone + 1) / total) / (before + PRIOR_WEIGHT))


def frequent_logs(known: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes belong to frequent words, and log10 of their exact count plus one (else 0)."""
    if not len(frequent):
        return np.zeros(len(known), bool), np.zeros(len(known))
    at = np.minimum(np.searchsorted(frequent, known.view(np.int64)), len(frequent) - 1)
    there = frequent[at] == known.view(np.int64)
    return there, np.where(there, np.log10(counts[at] + 1), 0.0)


def word_counts(counts: DataFrame) -> DataFrame:
    """``hash`` and ``count`` of every training word."""

    def rows(hashes, counts):
        return {"hash": np.concatenate([np.frombuffer(h, np.int64) for h in hashes]), "count": np.concatenate([np.frombuffer(c, np.int64) for c in counts])}

    return map_batches(counts.where(F.col("kind") == WORDS).select("hashes", "counts"), rows, "hash long, count long", 1)


def train(texts: DataFrame, most_filter_bytes: int = MOST_FILTER_BYTES) -> tuple[Model, DataFrame]:
    """The model of all ``texts``, and the exact count of each of their words."""
    spark = texts.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = stored(merged(counted(texts, parts)), "ngram-counts")
    sizes = {r["part"]: r["size"] for r in counts.groupBy("part").agg(F.sum(F.length("bits")).alias("size")).collect()}  # one number for each part
    of_words = [F.coalesce(F.sum(n), F.lit(0)) for n in ("total", "distinct")]
    tokens, distinct = counts.where(F.col("kind") == WORDS).agg(*of_words).first()
    by_word = stored(word_counts(counts), "word-counts")
    top = by_word.orderBy(F.desc("count"), "hash").limit(FREQUENT_WORDS).toPandas().sort_values("hash")
    frequencies = Frequencies(counts.select("kind", "part", "bits"), parts, slices_of(sizes, parts, most_filter_bytes))
    return Model(frequencies, top["hash"].to_numpy(np.int64), top["count"].to_numpy(float), tokens, distinct), by_word


def sliced_scores(numbered: DataFrame, model: Model) -> DataFrame:
    """``row`` and ``score`` of every row, with one pass over the texts for each slice of the filter."""
    context, total = numbered.sparkSession.sparkContext, model.tokens + model.distinct + 1
    found = []
    for some in model.frequencies.slices():
        shared = context.broadcast(some)

        def levels(row, text, shared=shared):
            tokens, ends = hashed_tokens(pa.array(text, pa.string()))
            cut = lambda found: [x.tobytes() for x in np.split(found, ends[:-1])]
            return {"row": row, "alone": cut(shared.value.levels(tokens, WORDS)), "together": cut(shared.value.levels(pairs(tokens, ends), PAIRS))}

        found.append(stored(map_batches(numbered.select("row", "text"), levels, "row long, alone binary, together binary", TEXTS_AT_ONCE), "levels"))
        shared.unpersist()

    def score(row, alone, together):
        # each hash is in one slice and has level 0 in the others
        whole = lambda slices: np.sum([np.frombuffer(x, np.uint8) for x in slices], axis=0, dtype=np.uint8)
        return {"row": row, "score": [float(log_probabilities(whole(a), whole(t), np.array([len(a[0])]), total).sum()) for a, t in zip(alone, together)]}

    every = reduce(DataFrame.unionByName, found).groupBy("row").agg(F.collect_list("alone").alias("alone"), F.collect_list("together").alias("together"))
    return map_batches(every, score, "row long, score double", TEXTS_AT_ONCE)


SCORED = "doc_id long, row long, n_tokens long, n_known long, known_log double, score double, rare array<long>"


def scored(docs: DataFrame, model: Model, by_word: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row; null text counts as empty.

    ``base_score`` is the log10 probability by exact word counts plus one, ``score`` the model's.
    """
    context, total = docs.sparkSession.sparkContext, model.tokens + model.distinct + 1
    sliced = len(model.frequencies.ranges) > 1
    shared = context.broadcast((None if sliced else next(model.frequencies.slices()), model.frequent, model.frequent_counts))

    def score(texts: pa.Array) -> dict:
        frequencies, *frequent_words = shared.value
        tokens, ends = hashed_tokens(texts)
        starts = np.concatenate(([0], ends[:-1]))
        known, which = np.unique(tokens, return_inverse=True)
        there, logs = frequent_logs(known, *frequent_words)
        frequent, signed = there[which], tokens.view(np.int64)
        scores = [None] * len(ends)
        if frequencies:
            levels = frequencies.levels(known, WORDS)[which], frequencies.levels(pairs(tokens, ends), PAIRS)
            scores = np.add.reduceat(log_probabilities(*levels, ends, total), starts)
        return {
            "n_tokens": ends - starts,
            "n_known": np.add.reduceat(frequent.astype(np.int64), starts),
            "known_log": np.add.reduceat(logs[which], starts),
            "score": scores,
            "rare": [signed[a:b][~frequent[a:b]] for a, b in zip(starts, ends)],
        }

    def rows(doc_id, row, text):
        return {"doc_id": doc_id, "row": row, **score(pa.array(text, pa.string()))}

    numbered = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text")
    if sliced:
        numbered = stored(numbered, "numbered-texts")  # all passes see the same numbers
    found = stored(map_batches(numbered, rows, SCORED, TEXTS_AT_ONCE), "scores")
    if sliced:
        found = found.drop("score").join(sliced_scores(numbered, model), "row")
    rare = found.select("row", F.explode("rare").alias("hash")).join(by_word, "hash")
    added = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("more_log"))
    base = F.col("known_log") + F.coalesce("more_log", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total)))
    return found.drop("rare").join(added, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows that never train the model; a null id has no checksum and is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document by a model of six sevenths of them?"""
    docs = read(spark, tables_dir, "documents")
    model, by_word = train(docs.where(~held_out()))
    return scored(docs, model, by_word).withColumn("held_out", held_out())
