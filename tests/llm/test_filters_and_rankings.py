"""URL filter, hard negatives and lexical search, against SQL and brute force. All rows here are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from stratus.llm import hard_negatives, lexical_search, url_filter


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sql_gives_the_same_rows(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert assert_same(url_filter.judged_pages(spark, tables), url_filter.JUDGED_PAGES_SQL, tables)
    assert assert_same(lexical_search.ranked_documents(spark, tables), lexical_search.RANKED_DOCUMENTS_SQL, tables)


# ---- URL filter


def brute_verdict(url, rules):
    host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups(default="")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fit = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fit, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


@pytest.mark.parametrize("words", [1, url_filter.MOST_WORDS])
def test_urls_are_judged_as_by_brute_force(spark, monkeypatch, words):
    monkeypatch.setattr(url_filter, "MOST_WORDS", words)  # with a single word the filter lets nearly everything through
    rng = random.Random(3)
    part = lambda: rng.choice(["a", "b", "www", "x-y", "é"])
    rules = {(".".join(part() for _ in range(rng.randrange(1, 4))), "/" * rng.randrange(2) and "/" + part() * rng.randrange(3)): rng.choice(["allow", "block"]) for _ in range(60)}
    rules = [(*k, v) for k, v in rules.items()]
    hosts = [".".join(part() for _ in range(rng.randrange(1, 6))) for _ in range(200)]
    urls = [f"http://{h.upper() if rng.random() < 0.2 else h}/{part()}{part()}/{rng.choice(['', '?q=/a', '#/b'])}" for h in hosts]
    urls += [None, "", "a.b/c", "://", "http://a", "http://a?b://c/d", "http://.a/", "http://a./b", "mail://b\n.a/b", "http://b.a/" + "a/" * 50_000] + ["https://a.b/a"] * 500
    pages = spark.createDataFrame([(i if i % 50 else None, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    noise = [(None, "/", "block"), ("a", "/a", "unknown")]
    found = url_filter.judged(pages, spark.createDataFrame(rules + noise, url_filter.ENTRIES)).collect()
    expected = [(i if i % 50 else None, *brute_verdict(u, rules)) for i, u in enumerate(urls)]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_empty_url_tables(spark):
    pages, rules = spark.createDataFrame([(1, "http://a/")], "page_id long, url string"), spark.createDataFrame([], url_filter.ENTRIES)
    assert [tuple(r) for r in url_filter.judged(pages, rules).collect()] == [(1, "a", "/", None, "allow")]
    assert url_filter.judged(pages.limit(0), rules).count() == 0


# ---- hard negatives


def brute_negatives(rows, every):
    usable = {}
    for vec_id, label, vector in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0, str(r[2]))):
        if label is not None and vector and len(vector) == 4 and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(vec_id, (label, np.floor(256 * np.array(vector)).astype(int)))
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-int(v @ vector), i) for i, (_, v) in usable.items() if i != anchor)
        for positive, i in [s for s in scores if usable[s[1]][0] == label][:5]:
            window = [(n, j) for n, j in scores if usable[j][0] != label and 80 * -positive <= 100 * -n <= 100 * -positive]
            found |= {(anchor, i, rank, j, -positive, -n) for rank, (n, j) in enumerate(window[:5], 1)}
    return found


@pytest.mark.parametrize("first_rows,cell_rows,block_rows", [(2048, 1024, 2048), (30, 10, 7)])
def test_negatives_are_those_of_brute_force(spark, monkeypatch, first_rows, cell_rows, block_rows):
    for name, value in {"FIRST_ROWS": first_rows, "CELL_ROWS": cell_rows, "BLOCK_ROWS": block_rows}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(6)]
    rows = [(i, rng.randrange(3), [c + rng.gauss(0, 0.2) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(i, i % 2, [1.0, 0.5, 0.25, 0.0]) for i in range(400, 600)]  # a crowd of equal vectors: ties go by id
    odd = [None, [], [1.0, None, 0.0, 0.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [1.0, 1.0], [0.0, 0.0, 0.0, 0.0]]
    rows += [(600 + 10 * i, 1, v) for i, v in enumerate(odd)] + [(700, None, [1.0, 0.0, 0.0, 0.0])] + rows[:20]
    table = spark.createDataFrame([(i, v, label, 0) for i, label, v in rows], "vec_id long, embedding array<double>, label int, score int")
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, every=10).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_negatives(rows, 10)


def test_no_vectors_have_no_negatives(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([(0, None, 1)], "vec_id long, embedding array<float>, label int")).count() == 0


def test_cells_come_in_the_order_of_bounds_that_hold():
    rng = np.random.default_rng(1)
    points = rng.normal(0, 300, (500, 6)).astype(int)
    parts = points[:, :3].astype(float), points[:, 3:].astype(float)
    books = tuple(hard_negatives.codebook(p, 5) for p in parts)
    codes = [hard_negatives.nearest_codes(p, b) for p, b in zip(parts, books)]
    radii = tuple(np.array([np.linalg.norm(p[c == i] - b[i], axis=1).max(initial=0) for i in range(5)]) for p, b, c in zip(parts, books, codes))
    index = hard_negatives.Index(books, radii, None, None, None)
    for anchor in points[:20]:
        cells = list(hard_negatives.cells_by_bound(index, anchor))
        assert len({c[1:] for c in cells}) == 25 and [c[0] for c in cells] == sorted((c[0] for c in cells), reverse=True)
        for bound, a, b in cells:
            assert (points[(codes[0] == a) & (codes[1] == b)] @ anchor).max(initial=-(1 << 60)) <= bound


# ---- lexical search


def brute_ranking(docs, items):
    words = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    bags = [(i, Counter(words(t))) for i, t in docs]
    bags = [(i, b, b.total()) for i, b in bags if b]
    count, total, held = len(bags), sum(n for *_, n in bags), Counter(t for _, b, _ in bags for t in b)
    found = set()
    for item, text in items:
        asked = words(text)
        scores = []
        for doc, bag, n in bags:
            m = 100 - 75 + 75 * n * count // total
            parts = (math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in asked if bag[t])
            scores.append((-sum(parts), doc))
        found |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:10], 1)}
    return found


@pytest.mark.parametrize("slice_bytes", [lexical_search.SLICE_BYTES, 300])
def test_ranking_is_that_of_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 100)
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice(["Alpha", "beta", "été", "É", "x1", "7", "naïve", "ГОД", "rare" + str(rng.randrange(40))]) + rng.choice([" ", "-", "_", "\n", "\x00", ", "]) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 30))) for i in range(150)]
    docs += [(200 + i, docs[5][1].upper() if i % 2 else docs[5][1]) for i in range(40)]  # copies, some differing in case
    docs += [(300, None), (301, ""), (302, " -- "), (303, "alpha " * 40_000)]
    items = [(i, text(rng.randrange(1, 25))) for i in range(20)] + [(50, None), (51, ""), (52, docs[5][1]), (53, "unknown words")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string").withColumn("doc_id", F.lit("clash"))
    found = [tuple(r) for r in lexical_search.search(table, asked).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_ranking(docs, items)


def test_search_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in lexical_search.search(docs, items).orderBy("rank").collect()] == [(1, 4), (2, 4), (3, None)]
    assert lexical_search.search(docs.limit(0), items).count() == 0 and lexical_search.search(docs, items.limit(0)).count() == 0
