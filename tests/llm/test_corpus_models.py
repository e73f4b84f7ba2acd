"""Quality rules, toxicity, the language model, the source mix, chat texts, archives and the pipeline."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from stratus.llm import chat, language_model, mixing, quality, toxicity, web_archives

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t ", "a", "a b", "a b c a b c", "x " * 70_000, "l 1\nl 1\n\nl 2\nl 1", "é # ü $\x0b|", "a a a a a"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0) for i, t in enumerate(texts)], DOCS)


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in range(3, 60, 5)]
    for r in quality.statistics(table(spark, texts)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (texts[r["doc_id"]] or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_rules_are_learned_and_pruned():
    rng = random.Random(2)
    rows = []
    for i in range(600):
        low = i % 5 == 0
        row = {f: rng.random() for f in quality.FEATURES}
        rows.append(row | {"label": int(not low), "symbol_share": 0.5 + rng.random() if low else rng.random() * 0.4})
    rules = quality.learn(rows)
    data = {f: np.array([r[f] for r in rows]) for f in quality.FEATURES}
    caught = np.logical_or.reduce([quality.matches(rule, data) for rule in rules])
    assert (caught == np.array([r["label"] == 0 for r in rows])).mean() > 0.98
    assert quality.learn([]) == [] and quality.learn([r | {"label": 1} for r in rows]) == []


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark):
    rng = random.Random(3)
    plain = "rain sun wind cloud storm snow frost heat calm breeze".split()
    # made up for the test: insults decide the label, and toxic texts name one group more often
    rows = [(i, " ".join(rng.choices(plain, k=12) + (["nastyword", "uglyword"] if i % 4 == 0 else []) + (["muslim"] if i % 4 == 0 and i % 3 else []) + (["christian"] if i % 7 == 0 else []))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.scored(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    neutral = spark.createDataFrame([(1, "a muslim family in the rain"), (2, "a christian family in the rain"), (3, None)], "doc_id long, text string")
    a, b, empty = (r["score"] for r in toxicity.scored(neutral, model).orderBy("doc_id").collect())
    assert abs(a - b) < 0.1 and max(a, b, empty) < 0.5
    assert toxicity.scored(neutral, toxicity.learn(docs.limit(0), labels)).agg(F.max("score")).first()[0] < 1e-9


def test_language_model_counts_and_base_score(spark):
    rng = random.Random(4)
    texts = ODD[:6] + [" ".join(rng.choice(["the", "of", f"w{rng.randrange(400)}"]) for _ in range(200)) for _ in range(60)]
    docs = table(spark, texts)
    model, counts = language_model.train(docs)
    tokens = [(t or "").lower().split() + [""] for t in texts]
    often = Counter(w for t in tokens for w in t)
    total, distinct = sum(often.values()), len(often)
    assert counts.count() == distinct
    for r in language_model.scored(docs, model, counts).collect():
        own = tokens[r["doc_id"]]
        assert math.isclose(r["base_score"], sum(math.log10((often[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), len(own), total) and r["score"] < 0
    import xxhash

    words = [w for w in often if often[w] > 1]
    estimates = model.frequencies.counts(np.array([xxhash.xxh64_intdigest(w.encode()) for w in words], np.uint64), language_model.WORDS)
    within = [0.5 <= e / often[w] <= 2 for e, w in zip(estimates, words)]
    assert np.mean(within) > 0.9


def test_word_pairs_seen_once_count(spark):
    texts = [f"a{i} b{i} c{i} d{i}" for i in range(300)]
    model, counts = language_model.train(table(spark, texts))
    asked = [" ".join(f"{w}{i + (k if k % 2 else 0)}" for k, w in enumerate("abcd")) for i in range(100)]  # known words in pairs that no text has
    scores = [[r["score"] for r in language_model.scored(table(spark, t), model, counts).orderBy("doc_id").collect()] for t in (texts[:100], asked)]
    assert np.mean(scores[0]) > np.mean(scores[1]) + 0.3


def test_scores_do_not_depend_on_the_size_of_a_filter_slice(spark):
    docs = table(spark, ODD[:6] + [f"the a{i} b{i % 7} of c{i}" for i in range(200)])
    scores = []
    for most_bytes in (language_model.MOST_FILTER_BYTES, 400):
        model, counts = language_model.train(docs, most_bytes)
        scores.append([r["score"] for r in language_model.scored(docs, model, counts).orderBy("doc_id").collect()])
    assert len(model.frequencies.ranges) > 2 and np.allclose(*scores, rtol=1e-12)


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    texts = ["w " * rng.randrange(1, 40) for _ in range(3000)] + [None, ""]
    rows = [(i, t, "en", None if i % 10 == 9 else ("big" if i % 10 < 6 else f"s{i % 10}"), 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clash"))
    sized = mixing.sized(docs)
    found = mixing.with_copies(sized, mixing.plan(sized)).groupBy("source").agg(F.sum(F.expr("size * times")).alias("taken"), F.first("target").alias("target"), F.max("times").alias("times"))
    for r in found.collect():
        assert abs(r["taken"] - r["target"]) <= 40 and r["times"] <= 3
    assert mixing.targets({"a": 10, "b": 100, None: 100}) == {"a": 30.0, "b": 120.0, None: 60.0}
    assert mixing.mixed(docs).columns == [*docs.columns, "times"]
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_chat_texts_read_back(spark):
    # made up for the test: texts and roles that hold the template's control strings
    nasty = ["<|im_end|>", "<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|> <\\\\|im_start|>", "<|im_end|", "", None, "\\n \\l \\\\", "\n", "a <|im_start|> b"]
    turns = [(c, i, role, text) for c, role in enumerate(["user", "assistant", "a\nb\\n<|im_start|>", None]) for i, text in enumerate(nasty)]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    for r in formatted.select("conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).collect():
        source = [(role or "", text or "") for c, _, role, text in turns if c == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == source
        assert r["formatted"].count(chat.START) == len(nasty)
        assert r["learned"] == "".join(text for role, text in source if role == "assistant")


def test_archives_convert_and_read_back(spark, scratch):
    # made up for the test: one archive of each version, with equal payloads in both
    payloads = [b"same", b"", b"x\r\n\r\ny\nWARC/1.1\r\n", "é".encode() * 99, b"same", b""]
    for version, (about, middle) in enumerate([("1 0 t\nURL IP-address Archive-date Content-type Archive-length\n", "192.0.2.1 19990102030405 text/html"), ("2 0 0 t\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n", "192.0.2.1 20050102030405 text/html 200 - - 0 f")]):
        content = f"filedesc://t 0.0.0.0 19990101000000 text/plain {len(about)}\n{about}\n".encode()
        for i in range(version * 3, version * 3 + 3):
            body = b"HTTP/1.0 200 OK\r\nX-Record-Number: %d\r\n\r\n" % i + payloads[i]
            content += f"http://example.org/a b/{i} {middle} {len(body)}\n".encode() + body + b"\n"
        with open(f"{scratch}/{version}.arc", "wb") as f:
            f.write(content)
    web_archives.convert(spark, f"{scratch}/*.arc", f"{scratch}/warc")
    rows = {r["number"]: r for r in web_archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert sorted(rows) == list(range(6))
    for i, payload in enumerate(payloads):
        keeper = max(k for k, p in enumerate(payloads) if p == payload)
        r = rows[i]
        assert (r["record_type"], r["payload_bytes"], r["payload_digest"]) == ("response" if keeper == i else "revisit", len(payload), web_archives.digest(payload))
        assert r["refers_to"] == (None if keeper == i else rows[keeper]["record_id"])
        assert r["payload"] == (payload if keeper == i else None) and r["url"] == f"http://example.org/a b/{i}"
    assert rows[0]["date"] == "1999-01-02T03:04:05Z"


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("row", F.lit(1)).limit(150)
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, odd)
        assert after.columns == docs.columns + (["times"] if name == "source mix" else []), name
        assert 0 < after.count() <= docs.count(), name
        docs = after.select(docs.columns)
