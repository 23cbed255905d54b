"""Approximate nearest neighbours by inner product.

A hierarchical k-means tree sorts all vectors.  Its upper part, fitted on a
bounded sample, ends in regions.  Each region is split again from its own
vectors, in the task that holds them, so leaves stay small however large the
table is.  A query takes regions, and the leaves in them, best bin first from
a priority queue.  How many it visits is calibrated: the true neighbours of
some sample queries, found by scanning all vectors, tell how wide the search
must be for the wanted recall.  A query travels once to each block of a
region's vectors, not once per leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 200
RECALL = 0.94
BRANCHES = 12
LEAF_ROWS = 150
BLOCK_ROWS = 10_000  # a region's wanted size; larger ones are searched in several blocks
LEAST_SAMPLED = 20  # sample rows that make a region
QUERIES_AT_ONCE = 100


@dataclass
class MeansTree:
    """Nodes in arrays; the children of a node follow each other, a leaf has none."""

    centres: list[np.ndarray] = field(default_factory=list)
    spread: list[float] = field(default_factory=list)  # typical distance of a node's vectors from its centre
    children: list[range] = field(default_factory=list)

    def add(self, rows: np.ndarray) -> int:
        centre = rows.mean(axis=0)
        self.centres.append(centre)
        self.spread.append(float(np.sqrt(((rows - centre) ** 2).sum(axis=1).mean())))
        self.children.append(range(0))
        return len(self.centres) - 1

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """Leaf that each row reaches by its nearest centre at every level."""
        node = np.zeros(len(rows), int)
        todo = [0]
        while todo:
            parent = todo.pop()
            if self.children[parent]:
                own = np.flatnonzero(node == parent)
                if len(own):
                    centres = np.array([self.centres[c] for c in self.children[parent]])
                    node[own] = self.children[parent].start + nearest(rows[own], centres)
                    todo += self.children[parent]
        return node

    def visits(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """For each query, the leaves in the order of the largest inner product that they promise."""
        lengths = np.sqrt((queries**2).sum(axis=1))
        promised = queries @ np.array(self.centres).T + lengths[:, None] * np.array(self.spread)
        return map(self.best_first, promised.tolist())

    def best_first(self, promised: list[float]) -> Iterator[int]:
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (-promised[child], child))


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def fit_tree(sample: np.ndarray, leaf_rows: int) -> MeansTree:
    """Split the sample by k-means, and each part again, down to ``leaf_rows`` rows or equal ones."""
    tree, random = MeansTree(), np.random.default_rng(0)
    todo = [(tree.add(sample), sample)]
    while todo:
        node, rows = todo.pop()
        distinct = np.unique(rows, axis=0)
        if len(rows) <= leaf_rows or len(distinct) == 1:
            continue
        centres = random.permutation(distinct)[:BRANCHES]
        for _ in range(10):
            part = nearest(rows, centres)
            centres = np.array([rows[part == i].mean(axis=0) for i in np.unique(part)])
        part = nearest(rows, centres)
        parts = [rows[part == i] for i in np.unique(part)]
        if len(parts) > 1:
            added = [tree.add(p) for p in parts]
            tree.children[node] = range(added[0], added[-1] + 1)
            todo += zip(added, parts, strict=True)
    return tree


def best(own: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray, seen: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows with the largest inner product for each query, ties to the smaller id, itself left out.

    ``seen`` tells which rows (columns) each query looks at.
    """
    scores = np.where(seen & (own[:, None] != ids), q @ v.T, -np.inf)
    # Equal vectors can differ by rounding here: all near the k-th are scored again, one by one.
    limit = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
    slack = 1e-12 * np.sqrt((q**2).sum(axis=1) * (v**2).sum(axis=1).max())
    i, j = np.nonzero((scores >= (limit - slack)[:, None]) & (scores > -np.inf))
    score = (q[i] * v[j]).sum(axis=1)
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    kept = np.arange(len(i)) - np.searchsorted(i, i) < k
    return pd.DataFrame({"query_id": own[i], "vec_id": ids[j], "score": score, "row": j})[kept]


class Block:
    """Some vectors of a region, split into leaves."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("vec_id", kind="stable")
        self.ids, self.vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(float)
        self.tree = fit_tree(self.vectors, LEAF_ROWS)
        self.leaf = self.tree.leaf_of(self.vectors)
        self.size = np.bincount(self.leaf, minlength=len(self.tree.centres)).tolist()

    def search(self, own: np.ndarray, queries: np.ndarray, width: int, k: int) -> Iterator[pd.DataFrame]:
        """The ``k`` best rows of the ``width`` best leaves, or of more if these hold too few; ``step`` counts leaves."""
        for at in range(0, len(own), QUERIES_AT_ONCE):
            some = slice(at, at + QUERIES_AT_ONCE)
            steps = np.full((len(own[some]), len(self.size)), len(self.size))
            for row, leaves in zip(steps, self.tree.visits(queries[some]), strict=True):
                held = 0
                for step, leaf in enumerate(leaves):
                    if step >= width and held > k:
                        break
                    row[leaf], held = step, held + self.size[leaf]
            seen = steps[:, self.leaf] < len(self.size)
            found = best(own[some], queries[some], self.ids, self.vectors, seen, k)
            position = {q: i for i, q in enumerate(own[some].tolist())}
            of_query = found["query_id"].map(position).to_numpy(int)
            yield found.assign(step=steps[of_query, self.leaf[found.pop("row").to_numpy(int)]])


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the vectors that can be compared.

    Left out: null or zero vectors, null or non-finite components, and vectors
    whose length isn't the commonest one.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select("vec_id", vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size")
    common = sizes.first()
    return rows.where(F.size("vector") == (common.size if common else 0))


def calibrate(stored: DataFrame, trial: pd.DataFrame, tree: MeansTree, k: int, recall: float) -> tuple[int, int]:
    """Regions to visit, and leaves in each block, so that ``trial`` finds the share ``recall`` of its true neighbours."""
    own, queries = trial["vec_id"].to_numpy(), np.stack(trial["vector"]).astype(float)

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows)
        found = pd.concat(block.search(own, queries, len(block.size), k))
        return found.assign(region=rows["region"].iloc[0])

    found = stored.groupBy("region", "row_block").applyInPandas(
        scan, "query_id long, vec_id long, score double, step long, region long"
    )
    true = nearest_first(found, k).toPandas()
    if true.empty:
        return 1, 1
    order = {
        q: {region: i for i, region in enumerate(regions)}
        for q, regions in zip(own.tolist(), tree.visits(queries), strict=True)
    }
    regions = np.array([order[q][region] for q, region in zip(true["query_id"], true["region"], strict=True)])
    each = recall**0.5
    widest = int(np.quantile(regions, each, method="higher"))
    leaves = true["step"].to_numpy()[regions <= widest]
    return widest + 1, int(np.quantile(leaves, each, method="higher")) + 1


def nearest_first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    embeddings: DataFrame, is_query: str, k: int = NEIGHBOURS, recall: float = RECALL
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest vectors found.

    ``is_query`` is an SQL condition on ``vec_id``.  Equal ids are one vector's.
    A query finds ``k`` vectors wherever there are as many others.
    """
    rows = usable_vectors(embeddings)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    if sample.empty:
        return rows.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score").limit(0)
    sampled = len(sample) / rows.count()
    tree = fit_tree(np.stack(sample["vector"]), max(LEAST_SAMPLED, int(BLOCK_ROWS * sampled)))

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(region=tree.leaf_of(np.stack(batch["vector"])))

    placed = rows.mapInPandas(place, "vec_id long, vector array<double>, region long")
    # One row per region; the sample bounds their number.
    sizes = {r.region: r["count"] for r in placed.groupBy("region").count().collect()}
    blocks = rows.sparkSession.createDataFrame(
        [(region, -(-n // BLOCK_ROWS)) for region, n in sizes.items()], "region long, row_blocks long"
    )
    stored = placed.join(F.broadcast(blocks), "region").select(
        "vec_id", "vector", "region", F.pmod(F.xxhash64("vec_id"), "row_blocks").alias("row_block")
    )
    wide, deep = calibrate(stored, sample.head(CALIBRATION_QUERIES).drop_duplicates("vec_id"), tree, k, recall)

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for regions in tree.visits(np.array(batch["vector"].to_pylist(), float)) if batch.num_rows else ():
                chosen.append([])
                held = 0
                for step, region in enumerate(regions):
                    if step >= wide and held > k:
                        break
                    chosen[-1].append(region)
                    held += sizes.get(region, 0)
            yield batch.append_column("regions", pa.array(chosen, pa.list_(pa.int64())))

    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    queries = queries.mapInArrow(visit, "query_id long, vector array<double>, regions array<long>")
    queries = queries.select("query_id", "vector", F.explode("regions").alias("region"))
    # Blocks of a region's vectors and of its queries; each pair of blocks is one group.
    query_blocks = queries.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("query_blocks"))
    blocks = blocks.join(query_blocks, "region")
    each_query_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_blocks") - 1))
    each_row_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("row_blocks") - 1))
    left = queries.join(blocks, "region").select(
        "query_id", "vector", "region", F.pmod(F.xxhash64("query_id"), "query_blocks").alias("query_block"), each_row_block.alias("row_block")
    )
    right = stored.join(query_blocks, "region").select(
        "vec_id", "vector", "region", each_query_block.alias("query_block"), "row_block"
    )

    def search(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if some.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = Block(rows).search(some["query_id"].to_numpy(), np.stack(some["vector"]).astype(float), deep, k)
        return pd.concat(found)[["query_id", "vec_id", "score"]]

    keys = ["region", "query_block", "row_block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    return nearest_first(found, k).select("query_id", "rank", "vec_id", "score")
