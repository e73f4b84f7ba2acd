"""Near duplicates, benchmark items, licenses and personal data, against brute force over small rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from stratus.llm import decontamination, licenses, near_duplicates, personal_data

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def brute_components(values, distance):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            low = min(root[b] for b in values if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= distance)
            if low < root[a]:
                root[a], changed = low, True
    return root


@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_what_brute_force_connects(spark, distance):
    rng = random.Random(distance)
    values = {0, (1 << 64) - 1}
    for _ in range(8):
        centre = rng.getrandbits(64)
        values |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.getrandbits(1) << 5) for _ in range(8)}
    crowd = rng.getrandbits(64)  # one bucket with more members than are compared pairwise
    values |= {crowd ^ (1 << a) ^ (1 << b) for a in range(42, 56) for b in range(a, 62)}
    values = sorted(map(signed, values))
    edges = near_duplicates.links(spark.createDataFrame([(v,) for v in values], "bits long"), distance)
    found = {r["node"]: r["root"] for r in near_duplicates.components(edges).collect()}
    assert {v: found.get(v, v) for v in values} == brute_components(values, distance)


def test_groups_of_odd_rows(spark):
    long = "word " * 30_000
    rows = [(3, "a b c d"), (1, "A  b\tc d"), (2, None), (5, ""), (9, long), (9, long), (None, long), (7, "x y")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS).withColumn("bits", F.lit("clash"))
    groups = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect())
    assert groups == [(0, 9), (1, 1), (2, 2), (3, 1), (5, 2), (7, 7), (9, 9), (9, 9)]
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [1, 2, 7, 9]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_a_shared_or_missing_id_takes_no_other_text_with_it(spark):
    one, two, three = (" ".join(f"{p}{i}" for i in range(40)) for p in "abc")
    rows = [(1, one), (5, one.upper()), (5, two), (5, two), (None, three), (None, three), (None, one), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("twin", F.lit("clash")).withColumn("id", F.lit(1))
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(1, one), (5, two), (0, three), (0, "alone here")])
    assert near_duplicates.keep_one_of_each_group(docs.limit(0)).count() == 0


def weighted_jaccard(a, b):
    common = sum(min(a.count(x), b.count(x)) for x in set(a))
    return common / (len(a) + len(b) - common)


@pytest.mark.parametrize("broadcast_rows", [decontamination.BROADCAST_ROWS, 0])
def test_benchmark_items_are_found_as_by_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(5)
    word = lambda: rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi".split()) + str(rng.randrange(9))
    items = [(i, " ".join(word() for _ in range(rng.randrange(12, 60)))) for i in range(12)] + [(90, None), (91, ""), (92, "one two"), (93, "lone")]
    docs = []
    for i in range(60):
        words = [word() for _ in range(rng.randrange(0, 80))]
        if i % 3:
            copy = rng.choice(items[:12])[1].split()
            for _ in range(i % 4):
                copy[rng.choice((0, -1, rng.randrange(len(copy))))] = word()
            if i % 5 == 0:  # the passage's halves swapped
                copy = copy[len(copy) // 2 :] + copy[: len(copy) // 2]
            at = rng.randrange(len(words) + 1)
            words[at:at] = copy
        docs.append((i, " ".join(words).upper() if i % 2 else "\n".join(words), "en", "s", 0))
    docs += [(None, items[0][1], "en", "s", 0), (70, None, "en", "s", 0), (71, "one TWO", "en", "s", 0), (72, "a lone word, then one two three", "en", "s", 0)]
    docs += [(73, items[1][1] + " end", "en", "s", 0)] * 2
    split = lambda t: (t or "").lower().split()
    shingles = lambda w, size: [tuple(w[k : k + size]) for k in range(len(w) - size + 1)]
    expected = set()
    for doc_id, text, *_ in docs:
        for item_id, item in items:
            size = min(5, len(split(item)))
            wanted, inside = (shingles(split(t), size) if size else [] for t in (item, text))
            windows = [inside[max(s, 0) : s + len(wanted)] for s in range(-len(wanted) + 1, len(inside))]
            if wanted and any(w and weighted_jaccard(w, wanted) >= 0.8 for w in windows):
                expected.add((doc_id, item_id))
    table, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(table, benchmark).collect()}
    assert len(expected) > 20 and found == expected
    clean = decontamination.without_leaks(table, benchmark)
    assert clean.columns == table.columns
    leaking = {d for d, _ in expected}
    assert sorted(r["doc_id"] or -1 for r in clean.collect()) == sorted(d or -1 for d, *_ in docs if d not in leaking)


def test_a_rearranged_benchmark_item_is_found_through_the_index(spark, monkeypatch):
    words = [f"w{i}" for i in range(80)]
    text = " ".join(["before"] * 9 + words[40:] + words[:40] + ["after"] * 9)
    docs = spark.createDataFrame([(1, text), (2, "word " * 50_000 + text), (3, " ".join(words[::-1]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words)), (7, " ".join(words))], "item_id long, text string")
    found = sorted(decontamination.contaminated(docs, benchmark).collect())
    assert [(r["doc_id"], r["item_id"], r["start_word"]) for r in found] == [(1, 7, 9), (2, 7, 50_009)]
    assert all(r["similarity"] == 72 / 80 for r in found)
    for some, other in ((docs.limit(0), benchmark), (docs, benchmark.limit(0))):
        assert decontamination.contaminated(some, other).count() == 0
        assert decontamination.without_leaks(some, other).count() == some.count()
    # with keys that never meet, nothing tells which item a window may hold
    monkeypatch.setattr(decontamination, "block_keys", lambda bits, flips: F.array(F.struct(F.lit(flips).alias("block"), bits.alias("value"))))
    assert decontamination.contaminated(docs, benchmark).count() == 0


def test_license_notices():
    # made up for the test: notices within other text, one with a version that no notice has
    text = "intro\nReleased under the MIT License.\nmore words\nLicensed under CC BY-SA 4.0. And on.\nThis work is licensed under the GNU General Public License, version 9."
    assert [n["license"] for n in licenses.notices_in(text)] == ["MIT", "CC-BY-SA-4.0"]
    assert licenses.notices_in("My driving licence expires soon, said the officer to the crowd.") == []
    assert licenses.notices_in("") == []


def test_license_notices_anywhere_in_a_line():
    # made up for the test: notices after other words, two on one line, and one that wraps before its telling words
    text = "Copyright 2020 Foo. Licensed under CC BY 4.0. Code: Released under the MIT License. Data: To the extent possible\n# under law, the author has waived all\n# copyright and related or neighboring rights to this work."
    found = licenses.notices_in(text)
    assert [n["license"] for n in found] == ["CC-BY-4.0", "MIT", "CC0-1.0"]
    assert [text[n["start"] : n["end"]][:12] for n in found] == ["Licensed und", "Released und", "To the exten"]


def test_licenses_with_equal_openings_are_told_apart():
    for license, text in licenses.NOTICES:
        assert [n["license"] for n in licenses.notices_in(f"Some words. {text} More words.")] == [license], text
    assert [n["license"] for n in licenses.notices_in("   GNU LESSER GENERAL PUBLIC LICENSE\n\t\t  Version 3, 29 June 2007\n")] == ["LGPL-3.0"]
    grant = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions\n * are met"
    clauses = """:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
 *    in the documentation and/or other materials provided with the distribution."""
    third = """
 * 3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from
 *    this software without specific prior written permission."""
    end = '\n * THIS SOFTWARE IS PROVIDED BY THE AUTHOR AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING'
    found = [[n["license"] for n in licenses.notices_in(text)] for text in (grant, grant + clauses + end, grant + clauses + third + end)]
    assert found == [["BSD-2-Clause OR BSD-3-Clause"], ["BSD-2-Clause"], ["BSD-3-Clause"]]


#: Made up for the test: values with a known form and near misses.
PERSONAL = [
    "a@b.co, x.y+z@mail.example.org; @no.com a@b a@@b.c é@ü.de q@r.s@t.uv",
    "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.002.003.0255 9.9.9",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 5500005555555559 12",
    "+1 (736) 555-2678. +49 30 1234567 call +1 2 +999999999999999999",
    "",
]


@pytest.mark.parametrize("text", PERSONAL)
def test_known_forms_match_plain_patterns(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    expected = [(k, *m.span()) for k, (pattern, holds) in enumerate(rules) for m in re.finditer(pattern, text) if holds(m)]
    assert personal_data.known_forms(text) == expected


def test_words_inside_values_are_not_near_them():
    # made up for the test: an address within reach of a phone number, and one far from both
    text = "Ask anna.lee@mail.example.org or call +1 736 555 2678 today" + " filler" * 30 + " bob@example.org"
    found = personal_data.near_terms(text, personal_data.known_forms(text))
    by_value = {}
    for term in found:
        assert text[term["start"] : term["end"]].lower() == term["term"]
        by_value.setdefault(term["value"], set()).add(term["term"])
    assert sorted(map(sorted, by_value.values())) == [["ask", "call", "filler", "today"]] * 2 + [["filler"]]


def test_words_that_give_a_value_away_are_removed(spark):
    # made up for the test: a name that only stands beside one address
    rows = [(i, f"Report {i} about item{i} by Zebulon zeb@example.org sent on day{i} to all", "en", "s", 0) for i in range(5)]
    rows += [(i, f"Report {i} about the weather sent to all", "en", "s", 0) for i in range(5, 60)] + [(60, None, "en", "s", None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("spans", F.lit(1))
    cleaned = {r["doc_id"]: r for r in personal_data.without_personal_data(docs).collect()}
    assert cleaned[3]["text"] == "Report 3 about item3 by  [EMAIL] sent on day3 to all"
    assert cleaned[3]["spans"] == 1 and cleaned[60]["text"] is None and len(cleaned) == 61
    assert cleaned[9]["text"] == rows[9][1]
    assert personal_data.without_personal_data(docs.limit(0)).columns == docs.columns


def test_words_that_give_a_value_away_are_removed_everywhere(spark):
    # made up for the test: a name beside its address, again far from it, and in a text without the address
    rows = [(i, f"Note {i} by Zebulon zeb@example.org on day{i}." + " filler" * 30 + " Zebulon said") for i in range(8)]
    rows += [(8, "Yesterday ZEBULON called")] + [(i, f"Note {i} on the weather, filler") for i in range(9, 1500)]
    cleaned = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned[2] == "Note 2 by  [EMAIL] on [TERM]." + " filler" * 30 + "  said"
    assert cleaned[8] == "Yesterday  called" and cleaned[9] == rows[9][1]


def test_a_name_beside_an_address_that_occurs_once_is_judged(spark):
    # made up for the test: one document with a name and its address
    rows = [(0, "Zebulon zeb@example.org wrote a note")] + [(i, "They wrote a note on the weather") for i in range(1, 3000)]
    spans = {r["doc_id"]: r["spans"] for r in personal_data.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], s["start"]) for s in spans[0]] == [(0, 8), (4, 0)] and not spans[1]
