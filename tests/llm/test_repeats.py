"""Removal of repeated passages against a count of every string, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ghgspark.llm import repeats

LENGTH = 40
SCHEMA = "doc_id long, text string, kept int, row int"  # the last two clash with results


def left_over(texts: list[str | None], length: int) -> list[bytes]:
    """Each text without every byte that a repeated string covers."""
    encoded = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in encoded for i in range(len(t) - length + 1))
    result = []
    for text in encoded:
        gone: set[int] = set()
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        result.append(bytes(b for i, b in enumerate(text) if i not in gone))
    return result


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)

    def words(least: int, most: int) -> str:
        return "".join(draw.choice("abcdé \n") for _ in range(draw.randint(least, most)))

    passages = [words(45, 45), words(60, 60), words(90, 90), words(LENGTH, LENGTH)]
    texts = [None, "", "x", "a" * 300, "ab" * 60, "日本" * 30]
    for _ in range(120):
        parts = [words(0, 80) for _ in range(3)]
        parts.insert(draw.randint(0, 3), draw.choice(passages))
        texts.append("".join(parts))
    return texts + texts[10:14] * 2 + ["".join(words(5000, 5000) + p for p in passages)]


@pytest.mark.parametrize("group_bytes", [repeats.GROUP_BYTES, 3000])
def test_every_place_of_a_repeated_passage_goes(spark, monkeypatch, group_bytes):
    """With small groups allowed, frequent passages are compared by hash; the result is the same."""
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    texts = made_up_texts()
    ids = [i if i % 9 else None for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in zip(ids, texts, strict=True)], SCHEMA)
    found = repeats.remove_repeats(docs, LENGTH).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == Counter(zip(ids, left_over(texts, LENGTH), strict=True))
    for row in found:
        assert row.n_bytes == len(row.kept) + sum(s.end - s.start for s in row.removed)
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:], strict=False))


def test_repeated_rows_repeat_each_other(spark):
    rows = [(1, "one long row " * 5), (1, "one long row " * 5), (2, "another row that is as long as the others")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(len(r.kept) for r in repeats.remove_repeats(docs, LENGTH).collect()) == [0, 0, 41]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_expansion_equals_a_count_of_strings():
    draw = np.random.default_rng(3)
    for length in (1, 5, 9, 20):
        for _ in range(40):
            letters = draw.integers(97, 97 + draw.integers(1, 4), draw.integers(1, 300)).astype(np.uint8)
            text = letters.tobytes() + repeats.SEPARATOR
            seen = Counter(text[i : i + length] for i in range(len(text) - length))
            found = repeats.starts_repeated(np.frombuffer(text, np.uint8), length)
            expected = [seen[text[i : i + length]] > 1 for i in range(len(text) - length)]
            assert found[: len(expected)].tolist() == expected
