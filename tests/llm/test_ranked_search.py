"""Ranked search against a score of every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ghgspark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score int, rank int"  # the last two clash with results


def terms(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return TERM.findall(lower)


def plain_ranking(docs: list[tuple[int | None, str | None]], query: str | None, k: int) -> list[tuple[int | None, int]]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(c.total() for _, c in counts)
    scores = []
    for i, own in counts:
        length, score = 50 + 50 * own.total() * len(counts) // total, 0
        for term in set(terms(query)):
            df = sum(term in c for _, c in counts)
            weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df + 1)))
            score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 20 * length))
        if score:
            scores.append((-score, i is None, i, score))
    return [(i, score) for _, _, i, score in sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k]]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "日本", "a1b"]
    spread = [1 / (i + 1) for i in range(len(vocabulary))]
    made_up = [" ".join(draw.choices(vocabulary, spread, k=draw.randint(1, 60))) for _ in range(300)]
    return [None, "", "--", *made_up, *made_up[:9], "w5, W5_w7;été " + "w1 " * 9000]


@pytest.mark.parametrize(("block", "stride", "at_once"), [(1 << 13, 256, 1000), (40, 2, 2)])
def test_ranking_equals_a_score_of_every_document(spark, monkeypatch, texts, block, stride, at_once):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "FIRST_STRIDE", stride)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    docs = [(i if i != 7 else None, t) for i, t in enumerate(texts)]
    queries = {1: "w3 w40 W3-w41", 2: "w0 w1 w2 w3 w4 w5 w6 w7", 3: "nowhere", 4: None, 5: "été Été 日本!", 6: "w59"}
    tables = spark.createDataFrame([(*d, 1, 1) for d in docs], SCHEMA), spark.createDataFrame([*queries.items()], "item_id long, text string")
    found = ranked_search.search(*tables, k=20).orderBy("item_id", "rank").collect()
    for item, text in queries.items():
        own = [r for r in found if r.item_id == item]
        assert [(r.doc_id, r.score) for r in own] == plain_ranking(docs, text, 20)
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs, queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
