"""Mix text sources to target weights in a low-discrepancy order.

The shuffled documents of a source, laid out twice in a row, are taken up to
exactly its target.  The order of the mix is a row of slots of ``BLOCK_WORDS``
words.  Slot t asks for the source in whose share of [0, 1) the golden-ratio
point frac(t * phi) lies, so every stretch of slots is close to the target
weights.  The slots of a source are ranked; the slot of rank r holds the r-th
block of what is taken of the source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgspark.session import new_work_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 512
GOLDEN = (math.sqrt(5) - 1) / 2
# Pieces that a long running sum is split into, so that no source and no row of slots is summed by one task.
PIECES = 1024
CELLS = 1 << 12


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shuffled_order() -> Column:
    """Place of a document in the shuffle of its source."""
    return F.xxhash64("doc_id", "text")


def source_key(source: Column) -> Column:
    """A key that is never null, so that the null source joins like any other."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def running_sum(rows: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same ``key``, by ``piece`` and then ``order``.

    Sums run within pieces; each piece starts from the total of the key's pieces before it.
    """
    totals = rows.groupBy("key", "piece").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy("key").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("key", "piece", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("key", "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_before", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(offsets, ["key", "piece"]).select(
        *rows.columns, (F.col("_offset") + F.col("_before")).alias(name)
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    Sources by code point, null last, take the weights in turn and share
    ``share`` times the total size.  A target stops at ``MOST_REPEATS`` times
    its source's size; the excess goes to the others by weight.  In order of
    cap per weight, the sources that stop come first, so running sums give the
    level (target per weight) of the others in one pass.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    cap = (MOST_REPEATS * F.col("source_size")).cast("double")
    weighed = sizes.select("source", "source_size", weight.alias("weight"), cap.alias("cap"))
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", left / open_weight)
    # Levels computed as if one more source had stopped are lower, so the right one is the greatest that fits.
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), "cap")).alias("target"))


def source_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``key`` and ``block``: the source (by its key) and the block of it that each slot takes."""
    everything = Window.partitionBy(F.lit(0))
    high = F.sum("target").over(everything.orderBy("key")) / F.sum("target").over(everything)
    shares = targets.where("target > 0").select(source_key(F.col("source")).alias("key"), "target")
    shares = shares.withColumn("high", high)
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(everything.orderBy("key")), F.lit(0.0)))
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))
    shares = shares.select("key", "low", "high", F.explode(cells).alias("cell"))
    points = targets.sparkSession.range(slots).select(
        F.col("id").alias("slot"),
        ((F.col("id") + 0.5) * GOLDEN % 1).alias("point"),
        F.floor(F.col("id") * PIECES / slots).alias("piece"),
        F.lit(1).cast("long").alias("one"),
    )
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    asked = points.join(shares, "cell").where("point >= low and point < high").select("slot", "key", "piece", "one")
    return running_sum(asked, ["slot"], "one", "block").select("slot", "key", "block")


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``, ``slot`` and ``order``, one row per input row.

    ``size`` counts words.  ``taken`` is how many words of the document the mix
    takes, repeats counted, at most ``MOST_REPEATS`` times its size; those of a
    source add up to its target, to the nearest word.  ``slot`` is where in the
    mix the document first begins, null if it isn't taken; blocks for which a
    source has no slot left come at the end.  Documents of a source are shuffled
    by ``order``, a hash of id and text, so reruns agree.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "document-sizes")
    docs.select(
        "doc_id",
        "source",
        source_key(F.col("source")).alias("key"),
        word_count(F.col("text")).alias("size"),
        shuffled_order().alias("order"),
    ).write.mode("overwrite").parquet(path)
    sized = spark.read.parquet(path)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    slots = math.ceil((targets.agg(F.sum("target")).first()[0] or 0.0) / block_words)
    schedule = source_schedule(targets, slots)

    known = targets.withColumn("key", source_key(F.col("source"))).drop("source")
    placed = running_sum(sized.withColumn("piece", F.pmod("order", F.lit(PIECES))), ["order", "doc_id"], "size", "start")
    left = F.round("target") - F.col("start")
    copies = [F.greatest(F.lit(0), F.least("size", left - copy * F.col("source_size"))) for copy in range(MOST_REPEATS)]
    taken = placed.join(known, "key").withColumn("taken", sum(copies[1:], copies[0]).cast("long"))
    # Documents that aren't taken get blocks that don't exist, many of them, so that they don't meet in one task.
    block = F.when(F.col("taken") > 0, F.floor(F.col("start") / block_words)).otherwise(-1 - F.col("piece"))
    slot = F.when(F.col("taken") > 0, F.coalesce("slot", F.lit(slots).cast("long")))
    return taken.withColumn("block", block).join(schedule, ["key", "block"], "left").select(
        "doc_id", "source", "size", "source_size", "target", "taken", slot.alias("slot"), "order"
    )


def repeat_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as many times as the mix takes it, to the nearest whole number.

    Rows that share a ``doc_id``, or have none, are all taken as often as the one
    taken most.  A source is taken in the order of its shuffle, so how often a row
    is taken follows from where it stands, and texts needn't be joined with the
    mix; only ids for which that is not so, such as repeated ones, are looked up.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "mix")
    times = F.when(F.col("taken") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    mixed = mix_sources(docs).select("doc_id", source_key(F.col("source")).alias("key"), "size", "order", times.alias("times"))
    mixed.write.mode("overwrite").parquet(f"{path}/times")
    mixed = spark.read.parquet(f"{path}/times")

    place = F.struct(F.pmod("order", F.lit(PIECES)).alias("piece"), F.col("order").alias("order"))
    lasts = [F.max(F.when(F.col("times") > copy, place)).alias(f"last_{copy}") for copy in range(MOST_REPEATS)]
    ends = F.broadcast(mixed.groupBy("key").agg(*lasts))  # one row per source
    reached = [F.coalesce((place <= F.col(f"last_{copy}")).cast("int"), F.lit(0)) for copy in range(MOST_REPEATS)]
    expected = F.when(F.col("size") > 0, sum(reached[1:], reached[0])).otherwise(0)

    by_id = mixed.join(ends, "key").groupBy("doc_id").agg(
        F.max("times").alias("most"), F.min(expected).alias("low"), F.max(expected).alias("high")
    )
    by_id.where("low <> most OR high <> most").select(F.col("doc_id").alias("_id"), "most").write.mode("overwrite").parquet(f"{path}/others")
    others = spark.read.parquet(f"{path}/others")  # its size is known, so that few ids are broadcast and texts stay where they are
    placed = docs.withColumns({"key": source_key(F.col("source")), "size": word_count(F.col("text")), "order": shuffled_order()})
    placed = placed.join(ends, "key").select(*docs.columns, expected.alias("_expected"))
    counted = placed.join(others, F.col("doc_id").eqNullSafe(F.col("_id")), "left").withColumn("_times", F.coalesce("most", "_expected"))
    repeated = F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_time")
    return counted.where("_times > 0").select(*docs.columns, repeated).drop("_time")
