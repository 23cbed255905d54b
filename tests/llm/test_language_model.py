"""The language model against its rules worked out text by text, and on contexts that are rare in a large corpus."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ghgspark.llm import suffix_lm


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def expected_score(training: list[str], text: str) -> float:
    """log10 probability of a text, with every context in one dictionary."""
    start = "\0" * suffix_lm.DEPTH
    follow: dict[str, Counter[str]] = defaultdict(Counter)
    for known in training:
        padded = start + known + "\0"
        for i in range(len(start), len(padded)):
            for depth in range(suffix_lm.DEPTH + 1):
                follow[padded[i - depth : i]][padded[i]] += 1

    def chance(context: str, c: str) -> float:
        shorter = chance(context[1:], c) if context else 1 / suffix_lm.CHARACTERS
        seen = follow.get(context, Counter())
        return (seen[c] + len(seen) * shorter) / (seen.total() + len(seen)) if seen else shorter

    def is_state(context: str) -> bool:
        seen = follow.get(context, Counter())
        if not context or seen.total() < suffix_lm.LEAST_SEEN:
            return not context
        factor = len(seen) / (seen.total() + len(seen))
        unseen = 1 - sum(chance(context[1:], c) for c in seen)
        gain = sum(chance(context, c) * math.log(chance(context, c) / chance(context[1:], c)) for c in seen)
        return gain + unseen * factor * math.log(factor) >= suffix_lm.DIVERGENCE

    padded, total = start + text + "\0", 0.0
    for i in range(len(start), len(padded)):
        context = next(padded[i - d : i] for d in range(suffix_lm.DEPTH, -1, -1) if is_state(padded[i - d : i]))
        total += math.log10(chance(context, padded[i]))
    return total


@pytest.mark.parametrize("in_memory", [suffix_lm.GRAM_SHARE, 0.02, 2.0])
def test_scores_follow_the_rules_wherever_they_are_looked_up(spark, monkeypatch, in_memory):
    monkeypatch.setattr(suffix_lm, "GRAM_SHARE", in_memory)
    training = ["the cat sat on the mat", "the cat ran", "кот и кит", "a mat for the cat", "猫が好き"]
    asked = [*training, "the kit sat", "кит и кот", "", "ωψ"]
    scored = suffix_lm.score_texts(texts(spark, asked), texts(spark, training)).collect()
    assert {r.doc_id: r.score for r in scored} == pytest.approx({i: expected_score(training, t) for i, t in enumerate(asked)})


def test_wording_that_is_rare_in_a_large_corpus_is_learned(spark):
    common = "the cat sat on the mat " * 5000
    training = texts(spark, [common] * 20 + ["wxyz"] * 10)
    known, turned = suffix_lm.score_texts(texts(spark, ["wxyz", "zyxw"]), training).orderBy("doc_id").collect()
    assert known.score > turned.score + 5


@pytest.mark.parametrize("at_most", [suffix_lm.GRAMS_IN_MEMORY, 20])
def test_training_texts_can_be_told_by_a_condition(spark, monkeypatch, at_most):
    monkeypatch.setattr(suffix_lm, "GRAMS_IN_MEMORY", at_most)
    asked = ["the cat sat on the mat", "the cat ran", "a mat for the cat", "the kit sat", None]
    scored = suffix_lm.score_texts(texts(spark, asked), F.when(F.col("doc_id") < 3, True)).collect()
    assert {r.doc_id: r.score for r in scored} == pytest.approx({i: expected_score(asked[:3], t or "") for i, t in enumerate(asked)})
    assert {r.train_tokens for r in scored} == {17}


def test_counting_characters_needs_little_memory():
    """A task counts 6 million characters of a made-up text in 110 MB, besides Arrow's tables, and keeps no Arrow memory."""

    class Texts:
        def select(self, *_):
            return self

        def mapInArrow(self, count, _):
            batch = pa.record_batch([["some words " * 9000] * 60, [1] * 60, [1] * 60], ["text", "trains", "scored"])
            before = pa.total_allocated_bytes()
            tracemalloc.start()
            self.n = sum(sum(b["n"].to_pylist()) for b in count([batch]))
            self.peak, self.kept = tracemalloc.get_traced_memory()[1], pa.total_allocated_bytes() - before
            tracemalloc.stop()
            raise StopIteration

    texts = Texts()
    with pytest.raises(StopIteration):
        suffix_lm.count_grams(texts, "")
    assert texts.n == 60 * 11 * 9000 and texts.peak < 110e6 and texts.kept < 1e6, (texts.n, texts.peak, texts.kept)
