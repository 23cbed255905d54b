"""Connected components of links between documents, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, path: str) -> DataFrame:
    """``id`` and ``component``, the smallest id that links reach, for every linked id.

    ``links`` has the long columns ``a`` and ``b``.  Links point from the larger
    to the smaller id.  Each step ties an id and all that it points to to the
    least of these, and moves every pointer one further down, until each id
    points to one that points nowhere.  Steps are tables under ``path``.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    last, step = None, 0
    while True:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        ends = F.explode(F.array("a", "b")).alias("a")
        tied = edges.join(least, "a").select(ends, F.col("least").alias("b")).where("a <> b")
        further = least.select(F.col("a").alias("b"), F.col("least").alias("further"))
        moved = tied.join(further, "b", "left").select("a", F.coalesce("further", "b").alias("b")).distinct()
        moved.write.mode("overwrite").parquet(f"{path}/{step}")
        edges = spark.read.schema("a long, b long").parquet(f"{path}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last, step = state, step + 1
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
