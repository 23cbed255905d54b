"""Score texts with a probabilistic suffix tree and with word frequencies.

Words are runs without ASCII white space, A-Z in lower case.  The suffix tree
predicts the characters of the words joined by single spaces.  A context of up
to ``DEPTH`` characters is a state if it was seen ``LEAST_SEEN`` times and its
next-character distribution diverges from that of its longest proper suffix.
Distributions are smoothed with the suffix's, and the longest state that ends
the preceding text scores each character.  The tree grows with the corpus and
stays a distributed table; tasks hold only the most frequent scores in memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgspark.session import new_work_dir

DEPTH = 5
# Code points plus one; 0 is the start or end of a text.
BITS = 21
CHARACTERS = 0x110000 + 1
# How often a context must occur to be a state, whatever the size of the corpus.
LEAST_SEEN = 2
# Divergence from the suffix's distribution, in nats, that earns a context a state.
DIVERGENCE = 0.003
# Scores of characters in contexts with at least this share of all characters are looked up in memory, the others joined.
GRAM_SHARE = 1e-9
# At most so many are looked up, the most frequent ones.
GRAMS_IN_MEMORY = 3_000_000
SLOT_BITS = 22
# Words with at least this share of all words are looked up in memory: 1 / share words at most.
COMMON_SHARE = 1e-6
WORDS_AT_ONCE = 400_000
CHARACTERS_AT_ONCE = 1 << 21


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()  # on bytes, both touch ASCII only


def to_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each character of the text, and its end, with the ``DEPTH`` characters before it.

    The first number holds the three nearest characters, the nearest one lowest;
    the second the two before them and, highest, the character itself.
    """
    codes = np.frombuffer(b" ".join(words).decode().encode("utf-32-le"), "<u4")
    symbols = np.zeros(DEPTH + len(codes) + 1, np.int64)
    symbols[DEPTH:-1] = codes
    symbols[DEPTH:-1] += 1
    one, two, three, four, five = (symbols[DEPTH - back : -back] for back in range(1, DEPTH + 1))
    return one | two << BITS | three << 2 * BITS, four | five << BITS | symbols[DEPTH:] << 2 * BITS


@dataclass
class FrequentScores:
    """Scores of the most frequent grams, one per slot of a hash table; each gram has two slots that it may be in."""

    near: np.ndarray
    far: np.ndarray
    log10: np.ndarray

    @staticmethod
    def slots(near: np.ndarray, far: np.ndarray) -> Iterator[np.ndarray]:
        mixed = near.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + far.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        yield (mixed >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93)
        yield (mixed >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    @classmethod
    def of(cls, scores: DataFrame) -> FrequentScores:
        """Where grams share a slot, the most frequent one gets it; the others get their second slot if it is free."""
        level = F.floor(4 * F.log2("asked"))
        levels = scores.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
        fitting = [row.level for row, n in zip(levels, accumulate(row["count"] for row in levels), strict=True) if n <= GRAMS_IN_MEMORY]
        table = scores.where(level >= min(fitting, default=1000)).select("near", "far", "asked", "log10").toArrow()
        order = np.argsort(table["asked"].to_numpy(), kind="stable")
        near, far, log10 = (table[c].to_numpy()[order] for c in ["near", "far", "log10"])
        held = cls(*(np.full(1 << SLOT_BITS, -1, np.int64) for _ in range(2)), np.zeros(1 << SLOT_BITS))
        first, second = cls.slots(near, far)
        held.near[first], held.far[first], held.log10[first] = near, far, log10
        left = (held.near[first] != near) | (held.far[first] != far)
        left &= held.near[second] == -1
        held.near[second[left]], held.far[second[left]], held.log10[second[left]] = near[left], far[left], log10[left]
        return held

    def look_up(self, near: np.ndarray, far: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Sum of the scores found, and the grams that have none here."""
        total = 0.0
        for i in range(2):
            at = next(islice(self.slots(near, far), i, None))
            found = (self.near[at] == near) & (self.far[at] == far)
            total += float(self.log10[at[found]].sum())
            near, far = near[~found], far[~found]
        return total, near, far


def count_words(docs: DataFrame, path: str) -> DataFrame:
    """``word`` and ``n`` over all texts, written under ``path``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
                if len(counts) > WORDS_AT_ONCE:
                    yield as_batch(counts)
                    counts.clear()
        yield as_batch(counts)

    def as_batch(counts: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.record_batch([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted.write.mode("overwrite").parquet(path)
    return docs.sparkSession.read.parquet(path)


def count_grams(texts: DataFrame, path: str) -> DataFrame:
    """``near``, ``far``, ``n`` in training and ``asked`` in scored texts of every gram, written under ``path``.

    ``texts`` has the columns ``text``, ``trains`` and ``scored``, which are 1 or 0.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            columns = (np.concatenate(column) for column in zip(*waiting, strict=True))
            table = pa.table(dict(zip(["near", "far", "n", "asked"], columns, strict=True)))
            table = table.group_by(["near", "far"], use_threads=False).aggregate([("n", "sum"), ("asked", "sum")])
            table = table.rename_columns(["near", "far", "n", "asked"])
            yield from table.cast(pa.schema([(name, pa.int64()) for name in table.column_names])).to_batches()

        for batch in batches:
            for text, *uses in zip(batch["text"], batch["trains"].to_pylist(), batch["scored"].to_pylist(), strict=True):
                near, far = to_grams(words_of(text.as_py()))
                waiting.append((near, far, *(np.full(len(near), use, np.uint8) for use in uses)))
                size += len(near)
                if size > CHARACTERS_AT_ONCE:
                    yield from counted()
                    waiting, size = [], 0
        if waiting:
            yield from counted()
        waiting.clear()
        pa.default_memory_pool().release_unused()  # the worker goes on to score texts, with a large table in memory

    grams = texts.select("text", "trains", "scored").mapInArrow(count, "near long, far long, n long, asked long")
    grams.groupBy("near", "far").agg(F.sum("n").alias("n"), F.sum("asked").alias("asked")).write.mode("overwrite").parquet(path)
    return texts.sparkSession.read.parquet(path)


def shorten(depth: int) -> list[Column]:
    """``near`` and ``far`` of grams with only the ``depth`` nearest characters before the last one."""
    near, far = (1 << BITS * min(depth, 3)) - 1, (1 << BITS * max(depth - 3, 0)) - 1
    last = (1 << BITS) - 1 << 2 * BITS
    return [F.col("near").bitwiseAND(F.lit(near)).alias("near"), F.col("far").bitwiseAND(F.lit(last | far)).alias("far")]


def score_grams(grams: DataFrame, path: str) -> DataFrame:
    """``near``, ``far``, ``asked`` and ``log10``, the score of the last character; written under ``path``.

    Depth by depth, ``chance`` is the smoothed probability after the context and
    ``best`` that after its longest suffix that is a state.
    """

    def at_depth(depth: int) -> DataFrame:
        return grams.groupBy(*shorten(depth)).agg(F.sum("n").alias("n"), F.sum("asked").alias("asked"))

    n, kinds = at_depth(0).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    chance = (F.col("n") + kinds / CHARACTERS) / (n + kinds) if n else F.lit(1 / CHARACTERS)
    scored = at_depth(0).select("near", "far", "asked", chance.alias("chance"), chance.alias("best"))
    context = Window.partitionBy("near", F.col("far").bitwiseAND(F.lit((1 << 2 * BITS) - 1)))
    seen = F.col("n") > 0
    for depth in range(1, DEPTH + 1):
        near, far = shorten(depth - 1)
        suffixes = scored.select(F.col("near").alias("_near"), F.col("far").alias("_far"), F.col("chance").alias("shorter"), "best")
        rows = at_depth(depth).withColumns({"_near": near, "_far": far}).join(suffixes, ["_near", "_far"])
        # The suffix weighs more where more characters can follow.
        rows = rows.withColumns({"total": F.sum("n").over(context), "weight": F.count_if(seen).over(context)})
        smoothed = F.try_divide(F.col("n") + F.col("weight") * F.col("shorter"), F.col("total") + F.col("weight"))
        rows = rows.withColumn("chance", F.coalesce(smoothed, "shorter"))
        # All characters not seen after the context have the suffix's probabilities times the same factor.
        factor = F.try_divide("weight", F.col("total") + F.col("weight"))
        unseen = F.greatest(1 - F.sum(F.when(seen, F.col("shorter"))).over(context), F.lit(0.0))
        of_seen = F.sum(F.when(seen, F.col("chance") * F.log(F.col("chance") / F.col("shorter")))).over(context)
        is_state = (F.col("total") >= LEAST_SEEN) & (of_seen + unseen * factor * F.log(factor) >= DIVERGENCE)
        best = F.when(is_state, F.col("chance")).otherwise(F.col("best"))
        scored = rows.select("near", "far", "asked", "chance", best.alias("best"))
    scored.where("asked > 0").select("near", "far", "asked", F.log10("best").alias("log10")).write.mode("overwrite").parquet(path)
    return grams.sparkSession.read.parquet(path)


def score_texts(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Score the texts of ``docs`` by models of the texts of ``training``; one row per input row.

    Where ``training`` is a condition, the rows of ``docs`` that meet it are the
    training texts; their characters are then counted once for both uses.

    ``n_tokens`` counts a text's words and its end, ``n_known`` those that
    occur in training, ``train_tokens`` all training tokens.  ``base_score`` is
    the log10 probability by add-one word frequencies, ``score`` that of the
    suffix tree.  A null text counts as empty.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "language-model")
    yes, no = F.lit(1).alias("scored"), F.lit(0).alias("scored")
    if isinstance(training, Column):
        texts = docs.select("text", F.coalesce(training, F.lit(False)).cast("int").alias("trains"), yes)
        training = docs.where(training)
    else:
        texts = docs.select("text", no.alias("trains"), yes).union(training.select("text", yes.alias("trains"), no))
    words = count_words(training, f"{work}/words")
    grams = score_grams(count_grams(texts, f"{work}/grams"), f"{work}/gram-scores")
    characters = grams.agg(F.sum("asked")).first()[0] or 0
    frequent = FrequentScores.of(grams.where(F.col("asked") >= GRAM_SHARE * characters))
    ends = training.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = n_words + ends, distinct + (ends > 0)
    is_common = F.col("n") >= COMMON_SHARE * n_words
    common = words.where(is_common).toPandas()
    log_counts = dict(zip((w.encode() for w in common["word"]), np.log10(common["n"] + 1.0).tolist(), strict=True))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = batch.slice(at, 200)
                texts = [words_of(t.as_py()) for t in some["text"]]
                rare = [[w for w in words if w not in log_counts] for words in texts]
                known = [len(a) - len(b) for a, b in zip(texts, rare, strict=True)]
                scores, rare_grams = [], []
                for words in texts:
                    near, far = to_grams(words)
                    found, *other = frequent.look_up(near, far)
                    scores.append(found)
                    rare_grams.append(other)
                ends_at = pa.array(np.cumsum([0] + [len(near) for near, _ in rare_grams]), pa.int32())
                near, far = (np.concatenate(column) for column in zip(*rare_grams, strict=True))
                sums = [sum(map(log_counts.get, words, repeat(0.0))) for words in texts]
                yield pa.record_batch(
                    [
                        some["doc_id"],
                        pa.array([len(t) + 1 for t in texts], pa.int64()),
                        pa.array(known, pa.int64()),
                        pa.array(sums, pa.float64()),
                        pa.array(scores, pa.float64()),
                        pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                        pa.ListArray.from_arrays(ends_at, pa.StructArray.from_arrays([near, far], ["near", "far"])),
                    ],
                    ["doc_id", "n_tokens", "known", "log_counts", "found_score", "rare", "rare_grams"],
                )

    scored = docs.select("doc_id", "text").mapInArrow(
        score,
        "doc_id long, n_tokens long, known long, log_counts double, found_score double, rare array<string>, "
        "rare_grams array<struct<near:long,far:long>>",
    )
    scored.withColumn("row", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{work}/scored")
    scored = spark.read.parquet(f"{work}/scored")
    found = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(words.where(~is_common), "word")
        .groupBy("row")
        .agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("found_log"))
    )
    joined = (
        scored.select("row", F.inline("rare_grams"))
        .join(grams.select("near", "far", "log10"), ["near", "far"])
        .groupBy("row")
        .agg(F.sum("log10").alias("joined_score"))
    )
    log_sum = F.col("log_counts") + F.coalesce("found_log", F.lit(0.0)) + float(np.log10(ends + 1))
    return scored.drop("rare", "rare_grams").join(found, "row", "left").join(joined, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("found", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_sum - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("found_score") + F.coalesce("joined_score", F.lit(0.0))).alias("score"),
    )
