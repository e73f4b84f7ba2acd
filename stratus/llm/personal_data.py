"""Personal data in texts: values with a known form, and the words that give them away.

E-mail and IP addresses, card and phone numbers are found by their form. Words near such a value can
reveal it too, such as a name that only stands beside one address. How much a word reveals is estimated
from the corpus: with ``p`` the shares of documents, knowing the word yields
``log2(p(value, word) / (p(value) * p(word)))`` of the ``-log2 p(value)`` bits that identify the value. The share
``p(value, word) / p(word)`` is taken at the lower end of its confidence interval, so rare words and values
are judged by as much as is known of them; copies of the same surroundings count once. A word
that yields nearly all of them is removed, one that yields most of them is generalised, wherever it stands.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import map_batches, read, stored, whole_row

KINDS = ("email", "ip", "card", "phone", "removed", "generalised")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"\w{3,}")

#: Words up to so many characters before and after a value count as near it.
NEAR_CHARS = 80
#: How many standard errors the share of a word's documents that hold the value is taken below its estimate.
STANDARD_ERRORS = 1.0
#: Shares of a value's information from which a word is generalised or removed.
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.9
#: What replaces each kind in a cleaned text.
REPLACEMENTS = dict(zip(KINDS, ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "", "[TERM]")))

FOUND = """doc_id long, row long, spans array<struct<kind: int, start: int, end: int>>,
    near array<struct<value: long, surroundings: long, term: string, start: int, end: int>>"""


def emails(text: str):
    """E-mail addresses from left to right: the longest local part before each ``@`` that a domain follows."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        free = at + 1
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def small(part: str) -> bool:
    digits = part.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of all values with a known form, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    if re.search("[0-9]", text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(map(small, m[0].split(".")))]
        found += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and passes_luhn(d)]
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def signed_hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "surrogatepass")), "big", signed=True)


def stretches(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches of text that spans cover, from left to right, without overlaps."""
    starts, ends = [], []
    for start, end in sorted((s, e) for _, s, e in spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def near_terms(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Words near each value, with hashes of the value and of all words around it."""
    out = []
    starts, ends = stretches(spans)
    in_value = lambda m: (i := bisect_right(ends, m.start())) < len(ends) and starts[i] < m.end()
    for kind, start, end in spans:
        value = text[start:end].lower() if kind < 2 else re.sub("[^0-9]", "", text[start:end])
        first, last = max(0, start - NEAR_CHARS), min(len(text), end + NEAR_CHARS)
        around = [m for m in TERM.finditer(text, first, last) if not in_value(m)]
        around = [m for m in around if (m.start() > first or not first) and (m.end() < last or last == len(text))]
        surroundings = signed_hash(" ".join(m[0].lower() for m in around))
        out += [{"value": signed_hash(value), "surroundings": surroundings, "term": m[0].lower(), "start": m.start(), "end": m.end()} for m in around]
    return out


def search(docs: DataFrame) -> DataFrame:
    """Known forms and the words near them in every row; ``row`` numbers the rows."""

    def rows(doc_id, row, text):
        spans = [known_forms(t or "") for t in text]
        return {
            "doc_id": doc_id,
            "row": row,
            "spans": [[{"kind": k, "start": s, "end": e} for k, s, e in found] for found in spans],
            "near": [near_terms(t or "", found) for t, found in zip(text, spans)],
        }

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text"), rows, FOUND)


def document_counts(docs: DataFrame) -> DataFrame:
    """In how many documents each word occurs: ``term`` and ``documents``."""

    def rows(text):
        seen = Counter()
        for t in text:
            seen.update(set(TERM.findall((t or "").lower())))
        return {"term": list(seen), "documents": list(seen.values())}

    return map_batches(docs.select("text"), rows, "term string, documents long", 2000).groupBy("term").agg(F.sum("documents").alias("documents"))


def least_share(share: Column, seen: Column) -> Column:
    """The lower end of Wilson's confidence interval for a share of so many observations."""
    z = STANDARD_ERRORS**2
    return (share + z / (2 * seen) - F.sqrt(z * share * (1 - share) / seen + z**2 / (4 * seen * seen))) / (1 + z / seen)


def revealing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``value``, ``term`` and the ``kind`` (removed or generalised) of each word that gives a value away."""
    near = found.select("row", F.explode("near").alias("n")).select("row", "n.*")
    total = found.count()
    together = near.groupBy("value", "term").agg(F.count_distinct("surroundings").alias("surroundings"), F.count_distinct("row").alias("both"))
    together = stored(together, "terms-near-values")
    values = near.groupBy("value").agg(F.count_distinct("row").alias("with_value"))
    terms = document_counts(docs).join(together.select("term").distinct(), "term", "left_semi")
    known = together.join(values, "value").join(terms, "term")
    bits = F.log2(F.lit(total) / F.col("with_value"))
    seen = F.col("surroundings") + F.greatest(F.col("documents") - F.col("both"), F.lit(0))
    share = F.when(bits > 0, 1 + F.log2(least_share(F.least(F.col("both") / F.col("documents"), F.lit(1.0)), seen)) / bits)
    kind = F.when(share >= REMOVE_FROM, KINDS.index("removed")).when(share >= GENERALISE_FROM, KINDS.index("generalised"))
    return known.select("value", "term", kind.alias("kind")).where("kind is not null")


def hashed_terms(revealing: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all revealing words, each with its strongest kind."""

    def rows(term, kind):
        return {"hash": [signed_hash(t) for t in term], "kind": kind}

    strongest = revealing.groupBy("term").agg(F.min("kind").alias("kind"))
    found = map_batches(strongest, rows, "hash long, kind int").toPandas().sort_values("hash")  # 12 bytes for each word
    return found["hash"].to_numpy(np.int64), found["kind"].to_numpy(np.int32)


def kinds_of(words: list[str], hashes: np.ndarray, kinds: np.ndarray) -> dict[str, int]:
    """Those of the words that reveal a value, with their kind."""
    if not len(hashes) or not words:
        return {}
    asked = np.fromiter((signed_hash(w.lower()) for w in words), np.int64, len(words))
    at = np.minimum(np.searchsorted(hashes, asked), len(hashes) - 1)
    return {words[i]: int(kinds[at[i]]) for i in np.flatnonzero(hashes[at] == asked)}


def revealing_spans(text: str, spans: list[tuple[int, int, int]], known: dict[str, int]) -> list[tuple[int, int, int]]:
    """Kind, start and end of each revealing word outside values, by kind and start."""
    starts, ends = stretches(spans)
    in_value = lambda m: (i := bisect_right(ends, m.start())) < len(ends) and starts[i] < m.end()
    return sorted((known[m[0]], *m.span()) for m in TERM.finditer(text) if m[0] in known and not in_value(m))


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, end exclusive) of every row, by kind and start.

    Null text counts as empty. A word that gives a value away is listed wherever it occurs, also in
    texts without the value; one that does so for several values has the stronger kind.
    """
    found = stored(search(docs), "known-forms")
    shared = docs.sparkSession.sparkContext.broadcast(hashed_terms(revealing_terms(found, docs)))

    def rows(doc_id, text):
        known = kinds_of(list({w for t in text for w in TERM.findall(t or "")}), *shared.value)
        out = []
        for t in text:
            spans = known_forms(t or "")
            spans += revealing_spans(t or "", spans, known) if known else []
            out.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
        return {"doc_id": doc_id, "spans": out}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), rows, "doc_id long, spans array<struct<kind: int, start: int, end: int>>", 2000)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where do documents hold personal data, or words that give it away?"""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] < 4)
    counts = [count_of(k) for k in range(4)]
    return personal_spans(read(spark, tables_dir, "documents")).select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def count_of(kind: int):
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def clean(text: str, spans: list[dict]) -> str:
    """The text with each span replaced; of overlapping spans the first one's replacement stands for all."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], s["kind"])):
        if span["start"] >= at:
            out += [text[at : span["start"]], REPLACEMENTS[KINDS[span["kind"]]]]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def without_personal_data(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with personal data replaced in ``text``; ``n_chars``, if there, follows the text.

    Rows are told apart by all their columns, so null or repeated ids do no harm.
    """
    named = docs.select(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"), "text", whole_row(docs))
    spans = personal_spans(named).where(F.size("spans") > 0).dropDuplicates(["doc_id"])

    def rows(text, spans, **others):
        return {"text": [t if t is None or not s else clean(t, s) for t, s in zip(text, spans)], **others}

    schema = f"text string, row {named.schema['row'].dataType.simpleString()}"
    changed = map_batches(named.join(spans, "doc_id", "left").select("text", "spans", "row"), rows, schema)
    new = {"text": F.col("text"), "n_chars": F.when(F.col("row.n_chars").isNotNull(), F.char_length("text")).cast("long") if "n_chars" in docs.columns else None}
    return changed.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])
