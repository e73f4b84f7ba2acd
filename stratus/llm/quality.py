"""Which documents are worth training on? Fixed limits and a decision list learned from labels.

The learner reads statistics of labelled documents and covers the low-quality ones rule by rule: each
rule is a conjunction of thresholds, grown while it gets purer, pruned on held-back rows, and kept only
if it stays precise there. The rules become one ordered Spark ``CASE`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import labelled_sample, let, read, text_of, whole_row, words

#: At most so many labelled documents are read to learn the rules, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Shares that rules may use, each as a SQL expression over the counted columns.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "n_words": "double(n_words)",
}


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of three words that occurs more than once in the array.

    Each window becomes one long: 48 bits of its hash above 16 bits of its place. Sorted, equal windows
    are neighbours. Texts of over 65,536 words carry whole hashes and places instead.
    """
    hashed = lambda word, i: F.xxhash64(word, F.get(found, i + 1), F.get(found, i + 2))
    windows = F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0)))

    def repeated(windows: Column, same) -> Column:
        beside = lambda window, i: F.coalesce(same(window, F.get(windows, i)), F.lit(False))
        return F.filter(windows, lambda window, i: beside(window, i + 1) | beside(window, i - 1))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x.cast("int"))

    packed = F.transform(windows, lambda word, i: hashed(word, i).bitwiseAND(F.lit(-65536)).bitwiseOR(i.cast("long")))
    alike = let(F.sort_array(packed), lambda w: repeated(w, lambda a, b: a.bitwiseXOR(b).between(0, 65535)))
    short = let(F.sort_array(F.transform(alike, lambda w: w.bitwiseAND(F.lit(65535)))), covered)
    whole = F.transform(windows, lambda word, i: F.struct(hashed(word, i).alias("hash"), i.cast("long").alias("at")))
    same = let(F.sort_array(whole), lambda w: repeated(w, lambda a, b: a["hash"] == b["hash"]))
    long = let(F.sort_array(F.transform(same, lambda w: w["at"])), covered)
    return F.when(F.size(found) <= 65536, short).otherwise(long).cast("long")


def statistics(docs: DataFrame, carried: str = "doc_id") -> DataFrame:
    """The column ``carried`` and counts over the whole text of every row; null text counts as empty.

    The counts come out of a generator, so that a filter on them doesn't compute them a second time.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    split = docs.select(carried, text_of().alias("text")).select(carried, "text", words(F.col("text")).alias("words"), lines.alias("lines"))
    counts = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )
    return split.select(carried, F.inline(F.array(counts)))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.feature] > self.threshold) == self.above


Rule = tuple[Condition, ...]


def matches(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(table) for c in rule))


def grow(table: dict[str, np.ndarray], low: np.ndarray, most_conditions: int) -> Rule:
    """Add the condition with the highest information gain until only low-quality rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(low), bool)
    while len(rule) < most_conditions and (inside & ~low).any():
        share = np.log2(low[inside].mean())
        best, gain = None, 1e-9
        for feature, values in table.items():
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0, 1, 65))):
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    covered = inside & condition.holds(table)
                    hits = (covered & low).sum()
                    if hits and (worth := hits * (np.log2(hits / covered.sum()) - share)) > gain:
                        best, gain = condition, worth
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(table)
    return rule


def prune(rule: Rule, table: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    """The leading conditions that separate held-back rows best; the shortest of equals."""

    def worth(length: int) -> float:
        covered = matches(rule[:length], table)
        return (2 * (covered & low).sum() - covered.sum()) / max(covered.sum(), 1)

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (round(worth(n), 6), -n))]


def learn(rows: list, most_rules: int = 16, most_conditions: int = 4, precision: float = 0.97, support: int = 5) -> list[Rule]:
    """Rules that cover low-quality rows; ``rows`` have every feature and ``label`` (0 is low).

    Every third row is held back for pruning. A rule joins the list if it reaches ``precision`` on them
    and covers ``support`` rows; either way its rows are done with. Without both classes there are no rules.
    """
    table = {f: np.array([r[f] for r in rows], float) for f in FEATURES}
    low = np.array([r["label"] == 0 for r in rows], bool)
    back = np.arange(len(rows)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(rows), bool)
    part = lambda which: ({f: v[which] for f, v in table.items()}, low[which])
    for _ in range(most_rules):
        if not (low & left & ~back).any() or not (~low & left & ~back).any():
            break
        rule = grow(*part(left & ~back), most_conditions)
        if not rule:
            break
        rule = prune(rule, *part(left & back))
        covered = matches(rule, table) & left
        held = covered & back
        if covered.sum() >= support and (held & low).sum() >= precision * max(held.sum(), 1):
            rules.append(rule)
        left &= ~covered
    return rules


def learn_from(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn from up to ``training_rows`` labelled documents; rows without a label or id are left out."""
    sample = labelled_sample(docs, labels, "quality", training_rows)
    measured = statistics(sample.select("text", F.struct("doc_id", "label").alias("row")), "row").select("row.*", "*")
    shares = [F.expr(sql).alias(name) for name, sql in FEATURES.items()]
    return learn(sorted(measured.select(F.xxhash64("doc_id").alias("order"), "label", *shares).collect()))


def first_rule(rules: list[Rule]) -> Column:
    """The first rule that holds for a row, as text; null if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        sql = " AND ".join(c.sql() for c in rule)
        verdict = F.when(F.expr(sql), sql).otherwise(verdict)
    return verdict


def judged(docs: DataFrame, rules: list[Rule], carried: str = "doc_id") -> DataFrame:
    """The statistics of every row, ``base_failed``, the ``rule`` that rejects it (or null) and ``kept``."""
    short_or_repetitive = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    marked = statistics(docs, carried).withColumn("base_failed", short_or_repetitive).withColumn("rule", first_rule(rules))
    return marked.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents do the quality rules keep, and which rule rejects the others?"""
    docs = read(spark, tables_dir, "documents")
    found = judged(docs, learn_from(docs, read(spark, tables_dir, "labels")))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the fixed limits and the learned rules keep, unchanged."""
    rules = learn_from(docs, labels)
    return judged(docs.select("text", whole_row(docs)), rules, "row").where("kept").select("row.*")
