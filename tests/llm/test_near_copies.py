"""Near copies among repeated and missing ids and very small sets, and passages that many texts share.

All texts are made up.
"""

from __future__ import annotations

import random

import numpy as np

from ghgspark.llm import jaccard_join

SCHEMA = "doc_id long, text string, size int, component_id int"  # the last two clash with inner and result columns


def groups(spark, rows: list[tuple[int | None, str | None]], *args) -> set[tuple]:
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    found = jaccard_join.link_documents(docs, *args).collect()
    assert len(found) == len(rows)
    return {(r.doc_id, r.component_id) for r in found}


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(10_000)}" for _ in range(n)]


def test_one_shared_word_can_be_enough(spark):
    assert groups(spark, [(1, "a"), (2, "a b"), (3, "b c d"), (4, "c d")], 1, 50) == {(1, 1), (2, 1), (3, 3), (4, 3)}


def test_texts_of_one_id_are_one_document(spark):
    one, other, third = words(1, 60), words(2, 60), words(3, 60)
    near = [" ".join(["x", *text[1:]]) for text in (one, other)]
    rows = [(5, " ".join(one)), (5, " ".join(other)), (5, " ".join(one)), (7, near[0]), (8, near[1]), (2, " ".join(other)), (9, " ".join(third))]
    assert groups(spark, rows) == {(5, 2), (7, 2), (8, 2), (2, 2), (9, 9)}


def test_rows_without_id_link_with_nothing(spark):
    text = " ".join(words(4, 40))
    assert groups(spark, [(None, text), (3, text), (4, text), (None, None), (6, "")]) == {(None, None), (3, 3), (4, 3), (6, 6)}


def test_a_shared_passage_doesnt_bring_texts_together(spark, monkeypatch):
    """Of 60 texts with one passage, only real near copies are compared."""
    compared = []
    linked = jaccard_join.linked_pairs
    monkeypatch.setattr(jaccard_join, "linked_pairs", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    monkeypatch.setattr(jaccard_join, "possible_pairs", lambda pairs, *_: pairs)
    passage = words(0, 60)
    texts = {i: words(i, 150) + passage + words(1000 + i, 150) for i in range(1, 61)}
    texts |= {100 + i: [*texts[i][:-1], "x"] for i in range(1, 6)}
    found = groups(spark, [(i, " ".join(t)) for i, t in texts.items()])
    assert found == {(i, i - 100 if i > 100 else i) for i in texts}
    assert sum(compared) < 20


def test_similar_texts_below_the_threshold_are_not_compared_pair_by_pair(spark, monkeypatch):
    """60 texts that share most of their words, but never enough for a link; two of them have a near copy."""
    compared = []
    linked = jaccard_join.linked_pairs
    monkeypatch.setattr(jaccard_join, "linked_pairs", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    monkeypatch.setattr(jaccard_join, "possible_pairs", lambda pairs, *_: pairs)
    texts = {i: [f"own{i}x{j}" if j % 7 == i % 7 else f"w{j}" for j in range(140)] for i in range(1, 61)}
    texts |= {100 + i: [*texts[i][:-1], "x"] for i in (3, 4)}
    found = groups(spark, [(i, " ".join(t)) for i, t in texts.items()], 1, 90)
    assert found == {(i, i - 100 if i > 100 else i) for i in texts}
    assert sum(compared) < 400, compared


def test_signatures_never_differ_in_more_bits_than_sets_in_shingles():
    draw = np.random.default_rng(1)
    for n in (0, 1, 5, 300, 3000):
        one, other = (np.unique(draw.integers(0, 2**63, 3000 + n).astype(np.uint64)) for _ in range(2))
        other = np.unique(np.concatenate([one[n:], other[: n // 2]]))
        bits = sum(int(x).bit_count() for x in (jaccard_join.signature(one) ^ jaccard_join.signature(other)).view(np.uint64))
        assert bits <= len(np.setxor1d(one, other)) and (bits > 0) == (n > 0)


def test_global_order_is_the_same_for_all_sets():
    draw = np.random.default_rng(0)
    shingles = np.unique(draw.integers(0, 1 << 63, 500, dtype=np.uint64) * np.uint64(2))
    frequency = draw.integers(0, 9, jaccard_join.FREQUENCY_SLOTS).astype(np.uint8)
    whole = jaccard_join.global_order(shingles, frequency)
    place = {s: i for i, s in enumerate(whole.tolist())}
    some = jaccard_join.global_order(shingles[::3], frequency)
    assert sorted(some.tolist(), key=place.__getitem__) == some.tolist()


def test_keys_that_the_same_documents_share_are_kept_once(spark, tmp_path):
    lists = {1: [10, 20], 2: [10, 20], 3: [10, 20, 30], 4: [10, 30], 5: [10, 15, 30], 6: [10, 20, 30], 7: [30]}
    indexed = spark.createDataFrame([(i, 5, key) for key, ids in lists.items() for i in ids], "id long, size long, key long")
    kept = jaccard_join.distinct_keys(indexed, str(tmp_path)).collect()
    assert sorted((r.key, r.id) for r in kept) == [(key, i) for key in (1, 3, 4, 5) for i in lists[key]]


def test_signatures_tell_large_sets_apart():
    """Of two sets of 3,000 shingles that share two thirds, signatures alone show that four fifths aren't reached."""
    draw = np.random.default_rng(2)
    for size in (300, 1500, 3000):
        shingles = np.unique(draw.integers(0, 2**63, size * 3 // 2).astype(np.uint64) * np.uint64(2))
        one, other = draw.permutation(shingles)[:size], draw.permutation(shingles)[:size]
        bits = sum(int(x).bit_count() for x in (jaccard_join.signature(one) ^ jaccard_join.signature(other)).view(np.uint64))
        assert bits * 180 > 2 * size * 20
