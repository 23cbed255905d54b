"""Link documents whose word shingles overlap: an exact, size-aware Jaccard self-join.

Equal sets are joined first, by a digest, and one document stands for them.
All sets are then read in one global order, frequent shingles last, so that
documents with a passage in common but little else don't meet.  Any order that
is the same for all sets is exact; this one follows rounded counts in a table of
fixed size.  Two sets above the threshold have their first common shingles near
the front of both:
  * a small set is indexed under every pair (subset of size two) of its front;
  * a large set is indexed under every single shingle of a slightly shorter
    front, as in an inverted list.
Where pairs would cost more than scanning lists, sets count as large.

Sets that share an index key are compared exactly, but not all with all.  In
each key they are first compared with one of them; those that it links are one
group from then on.  Only what is still in different groups at the end is
compared pair by pair, so large groups of near copies cost one comparison each.
Short signatures first rule out the pairs that differ in too many shingles, so
that few whole sets travel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgspark.llm.components import components
from ghgspark.session import new_work_dir

SHINGLE_WORDS = 5
PERCENT = 80
# Slots of the table of frequencies, one byte each.
FREQUENCY_SLOTS = 1 << 23
# Shingles in fewer documents than this all count as rare.
LEAST_FREQUENT = 4
# The lowest hashes come first among rare shingles: this many times as many as fronts need are counted in full.
FRONT_ROOM = 1.5
# Of the others only those are counted that occur in so many texts of one batch.
OFTEN_IN_BATCH = 3
MEMBERS_AT_ONCE = 500
REMEMBERED_WORDS = 300_000
# 64-bit words of a set's signature, which bounds in how many shingles two sets differ.
# Sets of thousands of shingles need so many; with fewer, nearly all their pairs pass.
SIGNATURE_WORDS = 32


class WordHashes(dict):
    """64-bit hash by word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def shingles(self, text: str | None, size: int) -> np.ndarray:
        """Sorted distinct shingle hashes; a text with fewer words than ``size`` has one shingle of all."""
        words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
        if not words:
            return np.empty(0, np.uint64)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(size, len(words))
        mixed = np.full(len(words) + 1 - size, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ hashes[i : len(words) + 1 - size + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One bit per slot: whether an odd number of the shingles falls there.

    Shingles that two sets share cancel out, so the sets differ in at least as
    many shingles as their signatures do in bits.
    """
    slots = (shingles >> np.uint64(32)) % np.uint64(64 * SIGNATURE_WORDS)
    odd = np.bincount(slots.astype(np.int64), minlength=64 * SIGNATURE_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def front_limit(percent: int) -> np.uint64:
    """All shingles below this hash are counted."""
    return np.uint64(min(1.0, FRONT_ROOM * (100 - percent) / 100 + 0.01) * (2**64 - 2048))


def global_order(shingles: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The sorted ``shingles`` by frequency and then by hash."""
    return shingles[np.argsort(frequency[shingles % np.uint64(FREQUENCY_SLOTS)], kind="stable")]


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set must share with any set that it is linked to."""
    return -(-size * percent // 100)


def index_keys(front: np.ndarray, size: int, percent: int, boundary: int) -> np.ndarray:
    """Index keys of a set from its shingles in global order."""
    spare = size - least_overlap(size, percent)
    if not spare and size * 100 // percent == size:
        return front[:0]  # only an equal set can be near enough
    keys = [front[:0]]
    if size <= boundary:
        some = front[: spare + 2]
        i, j = np.triu_indices(len(some), 1)
        keys.append((some[i] * np.uint64(0xD6E8FEB86659FD93)) ^ (some[j] + np.uint64(1)))
    # A larger set near it may be beyond the boundary; one shared shingle may be all that a link needs.
    if size * 100 > boundary * percent or least_overlap(size, percent) < 2:
        keys.append(front[: spare + 1])
    return np.concatenate(keys)


def near_enough(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(other) - common)


def link_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, one row per input row.

    Two documents are linked when ``100 * |intersection| >= percent * |union|``
    of their distinct shingles; a component is what links reach, named by its
    smallest ``doc_id``.  Texts without words link with nothing, and so do rows
    without ``doc_id``, whose component is null.  Rows that repeat a ``doc_id`` are one
    document: a link of any of its texts is a link of the document.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "jaccard-join")
    docs, limit = docs.select("doc_id", "text"), front_limit(percent)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [hashes.shingles(t.as_py(), shingle_words) for t in batch["text"]]
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            counted = (found < limit) | (n >= OFTEN_IN_BATCH)
            rows = [
                batch["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array(map(signature, sets), pa.list_(pa.int64())),
                # The first row of a batch carries what the batch says about shingles.
                pa.array([found[counted].view(np.int64)] + [None] * (len(sets) - 1), pa.list_(pa.int64())),
                pa.array([n[counted]] + [None] * (len(sets) - 1), pa.list_(pa.int64())),
                pa.array([len(found)] + [0] * (len(sets) - 1), pa.int64()),
            ]
            yield pa.record_batch(rows, ["doc_id", "n_shingles", "digest", "signature", "often", "often_n", "distinct"])

    schema = (
        "doc_id long, n_shingles long, digest binary, signature array<long>, "
        "often array<long>, often_n array<long>, distinct long"
    )
    docs.mapInArrow(describe, schema).write.mode("overwrite").parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    total, distinct = sets.agg(F.sum("n_shingles"), F.sum("distinct")).first()
    # One row per slot at most; frequencies are rounded to half powers of two.
    frequent = (
        sets.select(F.inline(F.arrays_zip("often", "often_n")))
        .groupBy("often")
        .agg(F.sum("often_n").alias("n"))
        .where(F.col("n") >= LEAST_FREQUENT)
        .groupBy(F.col("often").bitwiseAND(F.lit(FREQUENCY_SLOTS - 1)).cast("int").alias("slot"))
        .agg(F.max(F.round(2 * F.log2("n"))).cast("byte").alias("frequency"))
        .toArrow()
    )
    frequency = np.zeros(FREQUENCY_SLOTS, np.uint8)
    frequency[frequent["slot"].to_numpy()] = frequent["frequency"].to_numpy()
    # Pairs of a front cost (spare + 2) / 2 keys for each key of single shingles, whose lists are this long:
    list_length = (total or 0) / max(1, distinct or 0)
    boundary = int((2 * list_length + 1) * 100 / (100 - percent)) if percent < 100 else 0

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                own = [hashes.shingles(t.as_py(), shingle_words) for t in some["text"]]
                keys = [index_keys(global_order(s, frequency), len(s), percent, boundary).view(np.int64) for s in own]
                digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in own], pa.binary())
                yield pa.record_batch([digests, pa.array(keys, pa.list_(pa.int64()))], ["digest", "keys"])

    # One document stands for all with the same set.
    usable = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    stands = usable.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    keyed = docs.mapInArrow(index, "digest binary, keys array<long>").groupBy("digest").agg(F.first("keys").alias("keys"))
    indexed = keyed.join(stands, "digest").select("id", F.col("n_shingles").alias("size"), F.explode("keys").alias("key"))
    indexed = distinct_keys(indexed, work)

    signed = stands.join(indexed.select("id").distinct(), "id", "left_semi")
    signed.select("id", F.col("n_shingles").alias("size"), "signature").distinct().write.mode("overwrite").parquet(f"{work}/signatures")
    signatures = spark.read.parquet(f"{work}/signatures")
    several = usable.groupBy("doc_id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high")
    own_texts = usable.join(several, "doc_id").join(stands, "digest").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    own_texts.distinct().write.mode("overwrite").parquet(f"{work}/own-texts")
    links = spark.read.parquet(f"{work}/own-texts")
    tested = spark.createDataFrame([], "a long, b long")
    labels = components(links, f"{work}/components")
    near_size = F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent
    size_class = F.floor(F.log("size") / float(np.log(100 / min(percent, 99)))).alias("class")
    for step, bucket in enumerate((["key", "class"], ["key"], None)):
        grouped = indexed.join(labels, "id", "left").withColumns(
            {"component": F.coalesce("component", "id"), "class": size_class}
        )
        if bucket:  # one document of each group in a key against the key's first one
            one = grouped.groupBy(*bucket, "component").agg(F.min(F.struct("id", "size")).alias("one"))
            first = one.groupBy(*bucket).agg(F.min(F.struct("component", "one")).alias("first"))
            met = one.join(first, bucket).where(F.col("component") != F.col("first.component"))
            met = met.select("one.*", F.col("first.one.id").alias("other"), F.col("first.one.size").alias("other_size"))
        else:  # what is left: documents of different groups
            open_keys = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
            left = grouped.join(open_keys.where("low < high").select("key"), "key").join(signatures, ["id", "size"])
            left = left.select("key", "id", "size", "component", "signature")
            right = left.select(
                "key",
                F.col("id").alias("other"),
                F.col("size").alias("other_size"),
                F.col("component").alias("other_component"),
                F.col("signature").alias("other_signature"),
            )
            met = left.join(right, "key").where("component > other_component").where(few_differ(percent))
        pairs = met.where(near_size).select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()
        pairs = pairs.join(tested, ["a", "b"], "left_anti")
        if bucket:
            pairs = possible_pairs(pairs, signatures, percent)
        pairs.write.mode("overwrite").parquet(f"{work}/pairs-{step}")
        pairs = spark.read.parquet(f"{work}/pairs-{step}")
        if pairs.isEmpty():
            continue
        linked_pairs(pairs, docs, shingle_words, percent).write.mode("overwrite").parquet(f"{work}/links-{step}")
        tested = tested.union(pairs)
        links = links.union(spark.read.parquet(f"{work}/links-{step}"))
        labels = components(links, f"{work}/components-{step}")
    named = stands.join(labels, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return sets.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def distinct_keys(indexed: DataFrame, path: str) -> DataFrame:
    """``indexed`` without keys of one document, and with one key for each list of documents; steps are written under ``path``.

    Near copies share many keys, and those that the same documents share lead to
    the same pairs.  Lists are told apart by their ends, their length and sums of
    hashes, which the row of the first document carries.
    """
    same_key, digest = Window.partitionBy("key"), F.xxhash64("id", "size")
    sums = [F.sum(half).over(same_key) for half in (F.shiftright(digest, 32), digest.bitwiseAND(F.lit(0xFFFFFFFF)))]
    members = F.struct(F.max("id").over(same_key).alias("high"), F.count("*").over(same_key).alias("n"), *(s.alias(f"sum_{i}") for i, s in enumerate(sums)))
    lists = indexed.withColumns({"low": F.min("id").over(same_key), "members": members}).where("low < members.high")
    lists = lists.withColumn("members", F.when(F.col("id") == F.col("low"), F.col("members"))).drop("low")
    lists.write.mode("overwrite").parquet(f"{path}/lists")
    lists = indexed.sparkSession.read.parquet(f"{path}/lists")
    kept = lists.where("members IS NOT NULL").groupBy("id", "members").agg(F.min("key").alias("key")).select("key").distinct()
    lists.drop("members").join(kept, "key").write.mode("overwrite").parquet(f"{path}/index")
    return indexed.sparkSession.read.parquet(f"{path}/index")


def few_differ(percent: int) -> Column:
    """Whether two sets may be near enough, by ``size`` and ``signature`` and the other's ``other_size`` and ``other_signature``."""
    bits = sum(F.bit_count(F.col("signature")[i].bitwiseXOR(F.col("other_signature")[i])) for i in range(SIGNATURE_WORDS))
    return bits * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)


def possible_pairs(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose signatures leave room for the overlap that a link needs."""
    both = pairs.join(signatures.withColumnRenamed("id", "a"), "a").join(signatures.toDF("b", "other_size", "other_signature"), "b")
    return both.where(few_differ(percent)).select("a", "b").distinct()


def linked_pairs(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose shingle sets are near enough.

    Each set travels once for every document ``b`` that it is compared with;
    many sets compared with one are dealt out in parts, with a copy of that one each.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / MEMBERS_AT_ONCE).alias("parts"))
    members = pairs.join(parts, "b").select(
        F.col("a").alias("id"), F.col("b").alias("hub"), F.pmod(F.xxhash64("a"), "parts").alias("part")
    )
    each_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    hubs = parts.select(F.col("b").alias("id"), F.col("b").alias("hub"), each_part.alias("part"))
    roles = members.union(hubs)

    def shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            own = pa.array([hashes.shingles(t.as_py(), shingle_words).tobytes() for t in batch["text"]], pa.binary())
            yield pa.record_batch([batch["id"], batch["hub"], batch["part"], own], ["id", "hub", "part", "shingles"])

    texts = docs.join(roles, docs["doc_id"] == roles["id"]).select("id", "hub", "part", "text")
    placed = texts.mapInArrow(shingle_sets, "id long, hub long, part long, shingles binary").repartition("hub", "part")
    placed = placed.sortWithinPartitions("hub", "part", F.col("id") != F.col("hub"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_sets = None, {}
        for batch in batches:
            found = []
            for i, h, packed in zip(*(batch[c].to_pylist() for c in ("id", "hub", "shingles")), strict=True):
                own = np.frombuffer(packed, np.uint64)
                if i == h:  # a document with several texts has several sets
                    hub_sets = hub_sets if hub == h else {}
                    hub, hub_sets[packed] = h, own
                elif hub == h and any(near_enough(own, other, percent) for other in hub_sets.values()):
                    found.append((i, h))
            columns = zip(*found, strict=True) if found else ([], [])
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    return placed.select("id", "hub", "shingles").mapInArrow(compare, "a long, b long")
