"""Compress vectors to one byte per part, by the nearest entry of each part's codebook.

Vectors become integers and are cut into equal parts.  The nearest entry is
found exactly with bit masks.  For each component the codebook's coordinates are
sorted, and every prefix of that order has a mask of the entries in it.  The
distance to a first entry is the initial radius: in each component it selects a
range of coordinates, two prefix masks give the entries of the range, and the
masks of all components, joined by AND, leave the entries that can be nearer.
Only these are measured.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgspark.session import new_work_dir

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
ROWS_AT_ONCE = 1024


@dataclass
class Codebook:
    """The entries of one part with their sorted coordinates and prefix masks, one row per component."""

    entries: np.ndarray
    coordinates: np.ndarray
    masks: np.ndarray  # component, length of the prefix, word of 64 entries

    @classmethod
    def of(cls, entries: np.ndarray) -> Codebook:
        count, width = entries.shape
        order = np.argsort(entries.T, axis=1, kind="stable")
        own_bit = np.zeros((count, -(-count // 64)), np.uint64)
        own_bit[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        masks = np.zeros((width, count + 1, own_bit.shape[1]), np.uint64)
        np.bitwise_or.accumulate(own_bit[order], axis=1, out=masks[:, 1:])
        return cls(entries, np.take_along_axis(entries.T, order, axis=1), masks)

    def candidates(self, rows: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Which entries (columns) lie within ``radius`` of each row in every component."""
        left = np.full((len(rows), self.masks.shape[2]), np.iinfo(np.uint64).max, np.uint64)
        for component, (coordinates, masks) in enumerate(zip(self.coordinates, self.masks, strict=True)):
            low = np.searchsorted(coordinates, rows[:, component] - radius, "left")
            high = np.searchsorted(coordinates, rows[:, component] + radius, "right")
            left &= masks[high] ^ masks[low]
        bits = np.unpackbits(left.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return bits[:, : len(self.entries)].astype(bool)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the entry nearest to each row, ties to the lower index."""
        middle = np.searchsorted(self.coordinates[0], rows[:, 0]).clip(max=len(self.entries) - 1)
        first = self.entries[np.argsort(self.entries[:, 0], kind="stable")[middle]]
        radius = np.ceil(np.sqrt(((rows - first) ** 2).sum(axis=1).astype(float))).astype(int) + 1
        row, entry = np.nonzero(self.candidates(rows, radius))
        distance = ((rows[row] - self.entries[entry]) ** 2).sum(axis=1)
        order = np.lexsort((entry, distance, row))
        best = order[np.searchsorted(row[order], np.arange(len(rows)))]
        return entry[best], distance[best]


def nearest_entries(vectors: np.ndarray, codebooks: list[Codebook]) -> tuple[np.ndarray, np.ndarray]:
    """Codes (one column per part) and squared distances of the vectors, a bounded number of rows at once."""
    parts = np.split(vectors, len(codebooks), axis=1)
    codes, errors = (np.zeros((len(vectors), len(codebooks)), int) for _ in range(2))
    for at in range(0, len(vectors), ROWS_AT_ONCE):
        some = slice(at, at + ROWS_AT_ONCE)
        for i, (part, codebook) in enumerate(zip(parts, codebooks, strict=True)):
            codes[some, i], errors[some, i] = codebook.nearest(part[some])
    return codes, errors


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def integer_vectors(embeddings: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, each component ``x`` as ``floor(scale * x)``.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors than the longest end in zeros, and so do all if their length
    can't be cut into ``parts``.  Distances are exact up to components of a million.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = embeddings.where(vector.isNotNull() & finite)
    longest = kept.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    width = max(1, -(-longest // parts)) * parts
    whole = F.transform(vector, lambda x: F.floor(x * scale))
    zeros = F.array_repeat(F.lit(0).cast("long"), width - F.size("embedding"))
    return kept.select("vec_id", "label", F.concat(whole, zeros).alias("vector"))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Entries by part, from the vectors with the smallest ids and ``rounds`` of assigning and averaging.

    All vectors take part in every round.  Means are rounded down; an entry that
    no vector is nearest to stays.  With fewer vectors there are fewer entries.
    """
    seeds = vectors.where("vec_id IS NOT NULL").orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()
    if not seeds.num_rows:
        return np.zeros((parts, 0, 1), int)
    books = np.stack(np.split(np.array(seeds["vector"].to_pylist()), parts, axis=1))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook.of(book) for book in books]
        counts, sums = np.zeros(books.shape[:2], int), np.zeros(books.shape, int)
        for batch in batches:
            rows = as_matrix(batch)
            codes, _ = nearest_entries(rows, codebooks)
            for part, own in enumerate(np.split(rows, parts, axis=1)):
                np.add.at(counts[part], codes[:, part], 1)
                np.add.at(sums[part], codes[:, part], own)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry]]
        places = pa.array(list(sums[part, entry]), pa.list_(pa.int64()))
        yield pa.record_batch([*map(pa.array, columns), places], ["part", "entry", "n", "sums"])

    for _ in range(rounds):
        added = vectors.select("vector").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
        means = (
            added.select("part", "entry", "n", F.posexplode("sums").alias("place", "value"))
            .groupBy("part", "entry", "place")
            .agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
            .toPandas()  # one row per component of the codebooks
        )
        books = books.copy()
        books[means["part"], means["entry"], means["place"]] = means["value"].to_numpy() // means["n"].to_numpy()
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``codes`` (one byte per part) and ``error``, the squared distance to what they stand for."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook.of(book) for book in books]
        for batch in batches:
            codes, errors = nearest_entries(as_matrix(batch), codebooks)
            packed = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            columns = [batch["vec_id"], batch["label"], packed, pa.array(errors.sum(axis=1))]
            yield pa.record_batch(columns, ["vec_id", "label", "codes", "error"])

    return vectors.mapInArrow(encode, "vec_id long, label long, codes binary, error long")


def compress_vectors(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors, as in :func:`encode_vectors`, and the codebooks that read them."""
    path = new_work_dir(embeddings.sparkSession, "integer-vectors")
    integer_vectors(embeddings).withColumn("label", F.col("label").cast("long")).write.mode("overwrite").parquet(path)
    vectors = embeddings.sparkSession.read.parquet(path)
    books = fit_codebooks(vectors)
    return encode_vectors(vectors, books), books
