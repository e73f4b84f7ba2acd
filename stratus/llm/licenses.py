"""License notices in texts, found by how much a known notice helps to compress a passage.

A notice may differ from a passage in few words only, so one of slightly more of its words must stand in
the passage. Wherever such an anchor occurs, the notice is laid so that the anchor falls on its own place,
and both are compared word by word; no word that tells licenses apart, such as a version, may differ.
The passage is then compressed by itself and with the notice as a raw dictionary: of overlapping notices
the longest wins, and of equally long ones the one that saves the most bytes.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from difflib import SequenceMatcher
from functools import cache

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import map_batches, read
from stratus.llm.license_texts import notices

#: Notices by license identifier.
NOTICES = notices()
WORD = re.compile(r"\w+(?:[.+-]+\w+)*")
#: Least share of the compressed size that a notice saves, and of the words of notice and passage that are the same.
LEAST_SAVING, LEAST_WORDING = 0.3, 0.9
#: Words that tell licenses apart: the elements of their names, and versions. A number that only the passage has can be a clause's.
VERSION = re.compile(r"\w*\d[\w.+-]*")
TELLING = re.compile(r"mit|apache|gnu|library|lesser|affero|mozilla|eclipse|by(-\w+)+|attribution[\w-]*|\w*commercial|\w*derivatives|sharealike")


@cache
def compressor(index: int | None = None) -> zstandard.ZstdCompressor:
    """A compressor that has the notice as dictionary, or none."""
    if index is None:
        return zstandard.ZstdCompressor(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(" ".join(notice_words(index)).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


@cache
def notice_words(index: int) -> tuple[str, ...]:
    return tuple(w.lower() for w in WORD.findall(NOTICES[index][1]))


@cache
def anchors() -> dict[str, list[tuple[int, int]]]:
    """Notices and places by word: of each notice the longest words, one more than may be missing."""
    found = defaultdict(list)
    for index in range(len(NOTICES)):
        words = notice_words(index)
        missing = len(words) - math.ceil(LEAST_WORDING * len(words))
        for at in sorted(range(len(words)), key=lambda i: (-len(words[i]), i))[: missing + 1]:
            found[words[at]].append((index, at))
    return dict(found)


@cache
def notice_counts(index: int) -> Counter:
    return Counter(notice_words(index))


def aligned(words: list[str], index: int) -> tuple[int, int, float] | None:
    """Where the notice starts and ends in ``words``, and the share of words that are the same; None if it isn't there."""
    notice = notice_words(index)
    if (notice_counts(index) & Counter(words)).total() < LEAST_WORDING * len(notice):
        return None
    same = SequenceMatcher(None, notice, words, autojunk=False)
    blocks = same.get_matching_blocks()[:-1]
    start, end = blocks[0].b, blocks[-1].b + blocks[-1].size
    for kind, a, b, c, d in same.get_opcodes():
        if kind != "equal" and (any(map(VERSION.fullmatch, notice[a:b])) or any(map(TELLING.fullmatch, (*notice[a:b], *words[max(c, start) : min(d, end)])))):
            return None
    share = sum(block.size for block in blocks) / max(len(notice), end - start)
    return (start, end, share) if share >= LEAST_WORDING else None


def notices_in(text: str) -> list[dict]:
    """The confirmed notices of a text by place; of overlapping ones the longest, then the one that saves the most bytes."""
    words = [w.lower() for w in WORD.findall(text)]
    if anchors().keys().isdisjoint(words):
        return []
    laid = dict.fromkeys((index, at - place) for at, word in enumerate(words) for index, place in anchors().get(word, ()))
    passages = {}
    for index, first in laid:
        size = len(notice_words(index))
        more = int(size / LEAST_WORDING) - size  # so many words may have been added
        start = max(0, first - more)
        if place := aligned(words[start : max(0, first + size + more)], index):
            passages[index, start + place[0], start + place[1]] = place[2]
    if not passages:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    rated = []
    for (index, start, end), same in passages.items():
        passage = " ".join(words[start:end]).encode("utf-8", "replace")  # as in the dictionary, without case and line breaks
        alone, with_notice = len(compressor().compress(passage)), len(compressor(index).compress(passage))
        if 1 - with_notice / alone >= LEAST_SAVING:
            rated.append((start - end, with_notice - alone, -same, start, index, end, 1 - with_notice / alone))
    found, taken = [], bytearray(len(words))
    for _, _, same, start, index, end, saved in sorted(rated):
        if not any(taken[start:end]):
            taken[start:end] = b"\1" * (end - start)
            found.append({"license": NOTICES[index][0], "start": spans[start][0], "end": spans[end - 1][1], "saving": saved, "wording": -same})
    return sorted(found, key=lambda n: n["start"])


def licensed(docs: DataFrame) -> DataFrame:
    """Every notice in every row: ``doc_id``, ``license``, its place, ``saving`` and ``wording``. Null text has none."""

    def rows(doc_id, text):
        every = [(i, notice) for i, t in zip(doc_id, text) for notice in notices_in(t or "")]
        return {"doc_id": [i for i, _ in every], **{k: [n[k] for _, n in every] for k in ("license", "start", "end", "saving", "wording")}}

    schema = "doc_id long, license string, start long, end long, saving double, wording double"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), rows, schema)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents carry which license notices?"""
    return licensed(read(spark, tables_dir, "documents"))
