"""Rank all documents for many queries by weighted terms, reading only impact-sorted lists.

A term's list holds the documents with it and what it adds to their score, the
largest first.  Lists are read side by side from the top.  What a document has
been given so far is its lower bound; the next value of each list that it hasn't
been met in can still be added, which is its upper bound.  Reading ends when the
bounds of every document that can reach the first ``k`` have met, so their order
and scores are final.  Lists are built for blocks of documents, which any task
can search; the best of all blocks are ranked at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghgspark.session import new_work_dir

RESULTS = 50
# Queries searched in one pass over the documents; their terms are sent to all tasks.
QUERIES_AT_ONCE = 1_000
BLOCK_DOCUMENTS = 1 << 13
TEXTS_AT_ONCE = 500
FIRST_STRIDE = 256
# ASCII letters in lower case, digits and all other characters stay; the rest of ASCII divides terms.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class ImpactLists:
    """The lists of one block of documents, end to end: document numbers and impacts, by term and falling impact."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_documents: int):
        order = np.lexsort((-impacts, terms))
        self.documents, self.impacts, self.n_documents = documents[order], impacts[order], n_documents
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.stops = np.append(self.starts[1:], len(order))

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the first ``k`` and score ``least`` or more, with their final scores."""
        at = np.searchsorted(self.terms, terms).clip(max=max(0, len(self.terms) - 1))
        at = at[self.terms[at] == terms] if len(self.terms) else at[:0]
        low = np.zeros(self.n_documents, np.int64)
        met = np.zeros((len(at), self.n_documents), bool)
        ahead = np.ones(len(at), np.int64)  # the next value of each list
        begin, stride = self.starts[at], FIRST_STRIDE
        while True:
            for i in np.flatnonzero(ahead):
                end = min(begin[i] + stride, self.stops[at[i]])
                own = self.documents[begin[i] : end]
                low[own] += self.impacts[begin[i] : end]
                met[i, own] = True
                begin[i], ahead[i] = end, self.impacts[end] if end < self.stops[at[i]] else 0
            stride *= 2
            if self.n_documents > k:
                least = max(least, int(np.partition(low, -k)[-k]))
            able = np.flatnonzero(low + ahead.sum() >= least)
            missing = ahead @ ~met[:, able]
            able, missing = able[low[able] + missing >= least], missing[low[able] + missing >= least]
            if not missing.any():
                return able, low[able]


def search(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents of every query.

    ``queries`` has ``item_id`` and ``text``; rows with one id are one query.  Each
    row of ``docs`` is ranked; equal scores by ascending ``doc_id``, null last.
    Documents that score 0 are left out, and so are queries without any other.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "ranked-search")
    queries = queries.select("item_id", "text")
    parts = math.ceil(queries.count() / QUERIES_AT_ONCE)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for part in range(parts):
        wanted: dict[int | None, set[bytes]] = {}
        for row in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            wanted.setdefault(row.item_id, set()).update(terms_of(row.text))
        search_block(docs, wanted, k, f"{work}/{part}").write.parquet(f"{work}/{part}/found")
        found = found.union(spark.read.parquet(f"{work}/{part}/found"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_block(docs: DataFrame, wanted: dict[int | None, set[bytes]], k: int, path: str) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score``: at least the ``k`` best documents of each query."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    items = {item: np.array(sorted(map(numbers.__getitem__, terms)), int) for item, terms in wanted.items()}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                terms = [terms_of(t.as_py()) for t in some["text"]]
                known = [[numbers[t] for t in own if t in numbers] for own in terms]
                of = np.repeat(np.arange(len(known)), [len(own) for own in known])
                both = of * (len(numbers) + 1) + np.concatenate([np.array(own, int) for own in known])
                pairs, times = np.unique(both, return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(known) + 1) * (len(numbers) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(c)) for c in (pairs % (len(numbers) + 1), times.astype(int))]
                n = pa.array([len(own) for own in terms], pa.int64())
                yield pa.record_batch([some["doc_id"], n, *lists], ["doc_id", "n", "terms", "times"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<long>, times array<long>")
    counted.where("n > 0").write.parquet(f"{path}/counts")
    counted = spark.read.parquet(f"{path}/counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(numbers), int)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the queries' terms
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = dict.fromkeys(items, 1)
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                waiting.append(batch.slice(at, BLOCK_DOCUMENTS))
                if sum(b.num_rows for b in waiting) >= BLOCK_DOCUMENTS:
                    yield from searched(pa.Table.from_batches(waiting), least)
                    waiting = []
        if waiting:
            yield from searched(pa.Table.from_batches(waiting), least)

    def searched(block: pa.Table, least: dict[int | None, int]) -> Iterator[pa.RecordBatch]:
        block = block.combine_chunks()
        ids = block["doc_id"].combine_chunks()
        last_if_null = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        terms, times = (block[c].combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
        of = np.repeat(np.arange(len(ids)), block["terms"].combine_chunks().value_lengths().to_numpy())
        length = 100 - 50 + 50 * block["n"].to_numpy() * n_docs // n_terms
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[of]))
        useful = impacts > 0
        lists = ImpactLists(terms[useful], of[useful], impacts[useful], len(ids))
        for item, own in items.items():
            documents, scores = lists.best(own, k, least[item])
            first = np.lexsort((last_if_null[documents], -scores))[:k]
            if len(first) == k:
                least[item] = int(scores[first[-1]])
            columns = [pa.array([item] * len(first), pa.int64()), ids.take(pa.array(documents[first])), pa.array(scores[first])]
            yield pa.record_batch(columns, ["item_id", "doc_id", "score"])

    return counted.select("doc_id", "n", "terms", "times").mapInArrow(look_up, "item_id long, doc_id long, score long")
