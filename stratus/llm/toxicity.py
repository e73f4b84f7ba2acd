"""Toxicity scores from a word classifier that treats identity groups alike.

A logistic model over the words of a text learns from labelled documents. For each training text that
names an identity group, a counterfactual text names another group of the same list instead; the
training penalises any difference between both scores, so a mention of a group says nothing by itself.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import labelled_sample, map_batches, read

#: At most so many labelled documents are read to fit the model, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: The model uses the words that tell both classes apart best, at most so many.
MOST_WORDS = 4096
#: Least log-likelihood ratio between the classes for a word to be used, and least number of documents.
LEAST_EVIDENCE, LEAST_DOCUMENTS = 16.0, 3
#: Weights of the penalties on score differences between counterfactuals and on the size of weights.
FAIRNESS, SHRINKAGE = 10.0, 1e-4
WORD = re.compile(r"\w+")
#: Words that name groups of people; those of one line stand in for each other in counterfactual texts.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("woman", "man"),
    ("women", "men"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"),
    ("frauen", "männer"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("femmes", "hommes"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("mujeres", "hombres"),
)

Model = tuple[dict[str, float], float]


def words_of(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows that never train the model; a null id has no checksum and is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def telling_words(sample: DataFrame) -> list[str]:
    """The words whose presence tells the classes apart best, by log-likelihood ratio."""
    seen = map_batches(sample.select("text", "label"), lambda text, label: by_word(text, label), "word string, toxic long, documents long")
    totals = sample.agg(F.sum((F.col("label") == 1).cast("double")).alias("toxic"), F.count("*").cast("double").alias("documents"))
    words = seen.groupBy("word").agg(F.sum("toxic").alias("k"), F.sum("documents").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS)
    fit = lambda k, n: f"({k} * ln(greatest({k} / ({n}), 1e-12)) + (({n}) - ({k})) * ln(greatest(1 - {k} / ({n}), 1e-12)))"
    both = f"2 * ({fit('k', 'n')} + {fit('(toxic - k)', 'greatest(documents - n, 1e-9)')} - {fit('toxic', 'documents')})"
    rated = words.join(F.broadcast(totals)).select("word", F.expr(both).alias("evidence"))  # totals has one row
    return [r["word"] for r in rated.where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "word").limit(MOST_WORDS).collect()]


def by_word(text: list[str], label: list[int]) -> dict:
    toxic, documents = {}, {}
    for t, y in zip(text, label):
        for word in words_of(t):
            documents[word] = documents.get(word, 0) + 1
            toxic[word] = toxic.get(word, 0) + (y == 1)
    return {"word": list(documents), "toxic": list(toxic.values()), "documents": list(documents.values())}


def swapped(words: set[str]) -> set[str]:
    """The words with each identity term replaced by the next of its list that isn't there."""
    out = set(words)
    for group in IDENTITY_TERMS:
        there = [t for t in group if t in words]
        absent = [t for t in group if t not in words]
        for old, new in zip(there, absent):
            out.remove(old)
            out.add(new)
    return out


def fit(texts: list[set[str]], labels: list[int], vocabulary: list[str], steps: int = 400) -> Model:
    """Weights and bias of a logistic model over the presence of words, with equal scores for counterfactuals."""
    place = {w: i for i, w in enumerate(vocabulary)}
    size = len(vocabulary)

    def sparse(rows: list[set[str]]):
        pairs = [(i, place[w]) for i, words in enumerate(rows) for w in words if w in place]
        return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)

    (row, word), twins = sparse(texts), [swapped(t) for t in texts]
    apart = [i for i, (a, b) in enumerate(zip(texts, twins)) if a != b]
    (row_a, word_a), (row_b, word_b) = sparse([texts[i] for i in apart]), sparse([twins[i] for i in apart])
    y = np.array(labels, float)
    weights, bias = np.zeros(size), np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    speed, scale = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(np.bincount(row, weights[word], len(y)) + bias))) - y
        gradient = np.append(np.bincount(word, error[row], size) / len(y) + SHRINKAGE * weights, error.mean())
        if apart:
            gap = np.bincount(row_a, weights[word_a], len(apart)) - np.bincount(row_b, weights[word_b], len(apart))
            gradient[:-1] += FAIRNESS * (np.bincount(word_a, gap[row_a], size) - np.bincount(word_b, gap[row_b], size)) / len(apart)
        speed = 0.9 * speed + 0.1 * gradient
        scale = 0.999 * scale + 0.001 * gradient**2
        change = 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return dict(zip(vocabulary, weights.tolist())), float(bias)


def learn(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Fit the model; without labelled documents of both classes every text scores their share, or 0."""
    sample = labelled_sample(docs, labels, "toxic", training_rows)
    vocabulary = telling_words(sample) + [t for group in IDENTITY_TERMS for t in group]
    vocabulary = list(dict.fromkeys(vocabulary))
    kept = set(vocabulary)
    known = map_batches(sample.select("doc_id", "text", "label"), lambda doc_id, text, label: {"doc_id": doc_id, "label": label, "words": [sorted(words_of(t) & kept) for t in text]}, "doc_id long, label int, words array<string>")
    rows = sorted((r["doc_id"], r["label"], r["words"]) for r in known.collect())  # bounded by training_rows
    if not rows:
        return {}, -np.inf
    return fit([set(words) for _, _, words in rows], [int(label == 1) for _, label, _ in rows], vocabulary)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null text counts as empty."""
    weights, bias = model

    def score(text: str | None) -> float:
        total = bias + sum(weights[w] for w in words_of(text or "") & weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), lambda doc_id, text: {"doc_id": doc_id, "score": [score(t) for t in text]}, "doc_id long, score double")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document toxic, by a model that learns from four fifths of the labels?"""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = learn(docs, labels.where(~held_out()))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
