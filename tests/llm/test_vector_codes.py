"""Vector codes against a plain search of every codebook entry."""

from __future__ import annotations

import math

import numpy as np

from ghgspark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error int"  # the last one clashes with a result


def plain_codes(rows: dict[int, list[int]], parts: int, entries: int, rounds: int):
    """Codes and errors by id, and the codebooks, with loops over all entries."""
    width = len(next(iter(rows.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in rows.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own: dict[int, list[list[int]]] = {}
            for vector in cut.values():
                own.setdefault(nearest(vector[p], book)[1], []).append(vector[p])
            for entry, members in own.items():
                book[entry] = [sum(column) // len(members) for column in zip(*members, strict=True)]
            books[p] = book
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(e for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_a_plain_search(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 0.1, (420, 8)).round(3).astype(np.float32).tolist()
    vectors[300:320] = [vectors[3]] * 20
    odd = [None, [0.1] * 7 + [None], [math.nan] * 8, [0.1] * 7 + [math.inf]]
    rows = [(i * 3, v, i % 4 or None, 1) for i, v in enumerate(vectors)] + [(5 + 3 * i, v, 1, 1) for i, v in enumerate(odd)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    whole = {3 * i: [math.floor(1024 * x) for x in v] for i, v in enumerate(vectors)}
    expected, plain_books = plain_codes(whole, vector_codes.PARTS, vector_codes.ENTRIES, vector_codes.ROUNDS)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == expected
    assert books.tolist() == plain_books


def test_few_short_and_no_vectors(spark):
    rows = [(1, [0.5, -0.5], None, 1), (1, [0.5, -0.5], None, 1), (None, [0.25], 3, 1), (2, [], 3, 1)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (4, 3, 1)
    found = coded.collect()
    assert len(found) == 4 and all(r.error == 0 for r in found)  # each vector has an entry of its own
    assert len({bytes(r.codes) for r in found if r.vec_id == 1}) == 1
    none, _ = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0


def test_masks_leave_every_entry_within_the_radius():
    draw = np.random.default_rng(2)
    entries, rows = draw.integers(-9, 9, (130, 3)), draw.integers(-12, 12, (200, 3))
    radius = draw.integers(0, 9, 200)
    near = (np.abs(rows[:, None] - entries) <= radius[:, None, None]).all(axis=2)
    assert (vector_codes.Codebook.of(entries).candidates(rows, radius) == near).all()
