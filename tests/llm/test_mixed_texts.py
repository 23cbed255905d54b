"""Texts repeated as often as a mix takes them.  All texts are made up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ghgspark.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def test_texts_are_repeated_as_the_mix_takes_them(spark):
    """Also with ids that repeat or are missing, empty texts and no source."""
    rows = [(i if i % 10 else None, "w " * (i % 23), "abc"[i % 3] if i % 7 else None) for i in range(400)]
    rows += [(i, f"again {i} " * 4, "a") for i in range(0, 400, 9)] + rows[5:9]
    docs = spark.createDataFrame(rows, SCHEMA)
    most = {}
    for r in mixing.mix_sources(docs).collect():
        if r.taken:
            most[r.doc_id] = max(most.get(r.doc_id, 0), int(r.taken / r.size + 0.5))
    expected = Counter({row: n * most.get(row[0], 0) for row, n in Counter(rows).items()})
    assert Counter(map(tuple, mixing.repeat_texts(docs).collect())) == +expected


def test_texts_stay_where_they_are(spark):
    """Texts are joined with small tables only, which are sent to them."""
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.expr("string(id % 3)").alias("source"))
    plan = mixing.repeat_texts(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
