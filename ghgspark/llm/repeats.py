"""Remove long passages that a corpus holds more than once, found with Burrows-Wheeler transforms.

A string of ``min_bytes`` bytes is a window.  Every window belongs to the least
hash of the shorter strings in it, its anchor, so equal windows have equal
anchors.  Neighbouring windows with one anchor form a piece of text; a piece
whose anchor occurs once holds nothing repeated and needs no further look.

The other pieces are dealt out by anchor.  A task lays them out in blocks and
builds the Burrows-Wheeler transform of each block.  Suffixes start as one
interval of the sorted order.  Extending intervals backward by one character,
breadth first, splits them where common prefixes end, one length after the
other; at ``min_bytes`` it stops.  Suffixes that still share an interval begin a
repeated window.  Equal pieces travel as one with a count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgspark.session import new_work_dir

MIN_BYTES = 400
ANCHOR_SHARE = 4  # anchors are this many times shorter than windows
BLOCK_BYTES = 1 << 19
TASK_BYTES = 1 << 22
# Pieces with one anchor that exceed this are compared window by window, by hash, in as many tasks as they need.
GROUP_BYTES = 1 << 21
SLICE_BYTES = 1 << 20
# Stands between pieces; no UTF-8 text holds it.
SEPARATOR = b"\xff"
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def string_hashes(data: np.ndarray, size: int, base: int = BASES[0]) -> np.ndarray:
    """Hash of each string of ``size`` bytes, from running sums of a polynomial in ``base``."""
    if len(data) < size:
        return np.empty(0, np.uint64)
    powers = np.full(len(data), base, np.uint64)
    inverse = np.full(len(data) - size + 1, pow(base, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers), out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * np.cumprod(inverse)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of each ``reach`` neighbouring values, from running minima of blocks of that length."""
    rows = np.full(-(-len(values) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, reach)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[: len(values) - reach + 1], from_left[reach - 1 : len(values)])


def anchored_pieces(data: np.ndarray, ends: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Pieces of the texts that lie in ``data`` up to ``ends``.

    Anchor, first window and number of windows of each piece, and whether
    ``data`` holds the anchor again: only then can a piece repeat itself.
    """
    starts = np.append(0, ends[:-1])
    long = ends - starts >= min_bytes
    starts, last = starts[long], ends[long] - min_bytes
    if not len(starts):
        return np.empty(0, np.uint64), starts, starts, starts > 0
    size = max(1, min_bytes // ANCHOR_SHARE)
    hashes = string_hashes(data, size)
    anchors = least_in_reach(hashes, min_bytes - size + 1)
    hashes.sort()
    begins = np.append(True, anchors[1:] != anchors[:-1])
    begins[starts] = True
    first = np.flatnonzero(begins)
    text = np.searchsorted(starts, first, "right") - 1
    inside = (text >= 0) & (first <= last[text])
    stop = np.minimum(np.append(first[1:], len(anchors)), last[text] + 1)
    first, windows = first[inside], (stop - first)[inside]
    again = hashes[np.minimum(np.searchsorted(hashes, anchors[first]) + 1, len(hashes) - 1)] == anchors[first]
    return anchors[first], first, windows, again & (len(hashes) > 1)


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` bytes at least.

    The first eight bytes are sorted at once; each further step doubles the
    length, for the suffixes that are still equal.
    """
    n = len(data)
    key = np.zeros(n + 8, np.uint64)
    key[:n] = data
    for width in (1, 2, 4):
        key[:-width] = key[:-width] << np.uint64(8 * width) | key[width:]
    order = np.argsort(key[:n])
    key = key[order]
    rank = np.full(n + 1, -1)
    own, places, length = order, np.arange(n), 8
    while True:
        begins = np.append(True, key[1:] != key[:-1])
        rank[own] = np.maximum.accumulate(np.where(begins, places, 0))
        equal = ~(begins & np.append(begins[1:], True))
        places = places[equal]
        if length >= depth or not len(places):
            return order
        own = order[places]
        key = rank[own] << 32 | rank[np.minimum(own + length, n)] + 1
        sorted_ = np.argsort(key)
        own, key = own[sorted_], key[sorted_]
        order[places] = own
        length *= 2


def starts_repeated(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """For each byte, whether the ``min_bytes`` bytes from there on occur elsewhere in ``data``, too.

    ``known[i]`` says that suffix i of the order shares less than the current
    length with the one before it.  Such a border makes another one a byte
    further left in the text: between two suffixes with the same character
    before them that lie next to each other but for the border.
    """
    n = len(data)
    order = suffix_order(data, min_bytes)
    transform = data[order - 1]
    by_character = np.argsort(transform, kind="stable")
    extended = np.empty(n, int)  # place of the suffix with one more character in front
    extended[by_character] = np.arange(n)
    same = transform[by_character[1:]] == transform[by_character[:-1]]
    previous = np.full(n, -1)  # nearest earlier suffix with the same character before it
    previous[by_character[1:][same]] = by_character[:-1][same]
    known = np.zeros(n + 1, bool)
    known[n] = True
    known[extended[previous < 0]] = True
    fresh = np.flatnonzero(known[:n])
    for _ in range(1, min_bytes):
        if len(fresh) > n // 16:  # many new borders: look at all suffixes at once
            interval = np.cumsum(known[:n])
            found = extended[(previous >= 0) & (interval != interval[previous])]
        else:
            found = borders_behind(fresh, known, previous, extended)
        fresh = found[~known[found]]
        known[fresh] = True
    alone = known[:n] & known[1:]
    repeated = np.empty(n, bool)
    repeated[order] = ~alone
    return repeated


def borders_behind(fresh: np.ndarray, known: np.ndarray, previous: np.ndarray, extended: np.ndarray) -> np.ndarray:
    """Borders that follow from the ``fresh`` ones, by reading each interval right of them in growing strides."""
    found = [extended[fresh[previous[fresh] < fresh]]]
    border, at, stride = fresh, fresh + 1, 2
    while len(at):
        reach = at[:, None] + np.arange(stride)
        inside = np.logical_and.accumulate(~known[np.minimum(reach, len(extended))], axis=1)
        reach = np.minimum(reach, len(extended) - 1)
        found.append(extended[reach[inside & (previous[reach] < border[:, None])]])
        going = inside[:, -1]
        border, at, stride = border[going], at[going] + stride, stride * 4
    return np.concatenate(found)


def covered(windows: np.ndarray, min_bytes: int) -> list[dict[str, int]]:
    """Byte ranges that the marked windows cover, one for each row of neighbours."""
    edges = np.flatnonzero(np.diff(windows, prepend=False, append=False))
    return [{"start": a, "end": b + min_bytes - 1} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans; those that touch become one."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(end, result[-1][1])
        else:
            result.append((start, end))
    return result


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of bytes) and ``kept`` (the other bytes), one row per input row.

    A byte of a UTF-8 text goes if a string of ``min_bytes`` bytes that covers it
    also starts anywhere else, in the same text or another.  All places of such
    a string go, and none reaches from one text into the next.  Null texts are
    empty.  ``kept`` is binary, as a cut can fall inside a character.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "repeats")
    # Rows with equal id and text are told apart only by how often they occur.
    row = F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", row)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=int)
            at = 0
            while at < batch.num_rows:
                before = int(ends[at - 1]) if at else 0
                stop = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES)))
                some = batch.slice(at, stop - at)
                text = b"".join(t.as_buffer() for t in some["text"])
                own_ends = ends[at:stop] - before
                anchors, first, windows, again = anchored_pieces(np.frombuffer(text, np.uint8), own_ends, min_bytes)
                of = np.searchsorted(own_ends, first, "right")
                view = memoryview(text)
                digests = [
                    xxhash.xxh3_64_intdigest(view[a:b])
                    for a, b in zip(first.tolist(), (first + windows + min_bytes - 1).tolist(), strict=True)
                ]
                start = first - np.append(0, own_ends)[of]
                piece = pa.array(np.array(digests, np.uint64).view(np.int64))
                columns = [some["row"].take(pa.array(of)), anchors.view(np.int64), piece, start, windows, again]
                names = ["row", "anchor", "piece", "start", "windows", "again"]
                yield pa.record_batch([pa.array(c) for c in columns], names)
                at = stop

    schema = "row binary, anchor long, piece long, start long, windows long, again boolean"
    texts.select("row", "text").mapInArrow(cut, schema).write.parquet(f"{work}/places")
    places = spark.read.parquet(f"{work}/places")

    # One place stands for all equal pieces.
    one = F.min(F.struct("row", "start", "windows")).alias("at")
    kinds = places.groupBy("anchor", "piece").agg(F.count("*").alias("n"), F.max("again").alias("again"), one)
    size = F.sum(F.col("at.windows") + (min_bytes - 1)).alias("group_bytes")
    groups = kinds.groupBy("anchor").agg(F.sum("n").alias("total"), F.max("again").alias("any_again"), size)
    shared = groups.where("total > 1 OR any_again").select("anchor", "group_bytes")
    kinds.join(shared, "anchor").select("anchor", "piece", "n", "group_bytes", "at.*").write.parquet(f"{work}/pieces")
    pieces = spark.read.parquet(f"{work}/pieces")

    def take_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"].to_pylist(), strict=True):
                text = text.as_py().encode()
                own = [text[p["start"] : p["start"] + p["windows"] + min_bytes - 1] for p in wanted]
                columns = [pa.array([p[c] for p in wanted], pa.int64()) for c in ("anchor", "piece", "n", "group_bytes")]
                yield pa.record_batch([*columns, pa.array(own, pa.binary())], ["anchor", "piece", "n", "group_bytes", "text"])

    wanted = F.collect_list(F.struct("anchor", "piece", "n", "group_bytes", "start", "windows")).alias("wanted")
    asked = pieces.groupBy("row").agg(wanted)  # no more than a text has places
    asked.join(texts.select("row", "text"), "row").mapInArrow(
        take_text, "anchor long, piece long, n long, group_bytes long, text binary"
    ).write.parquet(f"{work}/texts")
    piece_texts = spark.read.parquet(f"{work}/texts")

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple[int, int], tuple[int, bytes]] = {}
        size, last = 0, None
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("anchor", "piece", "n", "text")]
            for anchor, piece, n, text in zip(*columns, strict=True):
                if anchor != last and size > BLOCK_BYTES:
                    yield searched(waiting)
                    waiting, size = {}, 0
                waiting[anchor, piece] = n, text
                size, last = size + len(text), anchor
        if waiting:
            yield searched(waiting)

    def searched(block: dict[tuple[int, int], tuple[int, bytes]]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(text + SEPARATOR for _, text in block.values()), np.uint8)
        repeated, at, spans = starts_repeated(data, min_bytes), 0, []
        for n, text in block.values():
            windows = repeated[at : at + len(text) - min_bytes + 1]
            spans.append(covered(windows | (n > 1), min_bytes))
            at += len(text) + 1
        anchors, names = (pa.array(c, pa.int64()) for c in zip(*block, strict=True))
        return pa.record_batch([anchors, names, pa.array(spans, SPANS)], ["anchor", "piece", "spans"])

    small = F.col("group_bytes") <= GROUP_BYTES
    volume = pieces.where(small).agg(F.coalesce(F.sum(F.col("windows") + min_bytes), F.lit(0))).first()[0]
    dealt = piece_texts.where(small).repartition(1 + volume // TASK_BYTES, "anchor").sortWithinPartitions("anchor")
    found = dealt.mapInArrow(expand, "anchor long, piece long, spans array<struct<start:long,end:long>>")
    found.union(repeated_by_hash(piece_texts.where(~small), min_bytes)).where("size(spans) > 0").write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, parts in zip(batch["text"], batch["parts"].to_pylist(), strict=True):
                text = text.as_py().encode()
                gone = merged((p["at"] + s["start"], p["at"] + s["end"]) for p in parts or () for s in p["spans"])
                stays = zip([0, *(end for _, end in gone)], [*(start for start, _ in gone), len(text)], strict=True)
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(text[a:b] for a, b in stays))
            sizes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                [batch["doc_id"], sizes, pa.array(removed, SPANS), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    parts = places.join(found, ["anchor", "piece"]).select("row", F.col("start").alias("at"), "spans").distinct()
    parts = parts.groupBy("row").agg(F.collect_list(F.struct("at", "spans")).alias("parts"))
    return texts.join(parts, "row", "left").select("doc_id", "text", "parts").mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def repeated_by_hash(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """``anchor``, ``piece`` and ``spans`` of pieces too many for one block: windows are counted by a 128-bit hash."""

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, piece, n, text in zip(*(batch[c].to_pylist() for c in ("anchor", "piece", "n", "text")), strict=True):
                data = np.frombuffer(text, np.uint8)
                one, other = (string_hashes(data, min_bytes, base).view(np.int64) for base in BASES)
                same = [np.full(len(one), value) for value in (anchor, piece, n)]
                yield pa.record_batch(
                    [*map(pa.array, same), pa.array(np.arange(len(one))), pa.array(one), pa.array(other)],
                    ["anchor", "piece", "n", "start", "one", "other"],
                )

    each = pieces.mapInArrow(windows, "anchor long, piece long, n long, start long, one long, other long")
    often = each.groupBy("one", "other").agg(F.sum("n").alias("total")).where("total > 1").select("one", "other")
    span = F.struct("start", (F.col("start") + min_bytes).alias("end"))
    return each.join(often, ["one", "other"]).groupBy("anchor", "piece").agg(F.collect_list(span).alias("spans"))
