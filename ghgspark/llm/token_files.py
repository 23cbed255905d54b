"""Tokenise a corpus into compact token files and read them back.

Ids are replaced by their frequency rank, so that common tokens take one byte.
Ranks are written in a byte-aligned variable-length code: control bytes hold
four two-bit lengths each, and the value bytes stand in an array of their own.
Both arrays are binary columns of Parquet files that any executor can write
and read; a small ``ranks`` table beside them restores the ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgspark.session import new_work_dir

END_ID = 1
REMEMBERED_WORDS = 250_000
TEXTS_AT_ONCE = 256
# Punctuation that is a token of its own after a letter.
MARKS = b".,;:!?%&#"
# Value lengths (1 to 4 bytes) for every control byte.
LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)


class WordEncoder:
    """Packed ids by word; words that recur are encoded once per Python worker.

    Holds for tokenizers that never join text across white space, or letters
    with the ``MARKS`` after them.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.encoder = Tokenizer.from_str(spec)
        self.encoder.no_truncation()
        self.encoder.no_padding()
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def recall(self, words: set[bytes]) -> set[bytes]:
        """Keep the remembered ones of ``words`` for longer; returns the others."""
        missing = words.difference(self.words)
        again = {w: self.older[w] for w in missing if w in self.older}
        self.words |= again
        return missing.difference(again)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed little-endian unsigned 32-bit integers."""
        words = [text.encode().split() for text in texts]
        if len(self.words) > REMEMBERED_WORDS // 2:
            self.older, self.words = self.words, {}
        marked = {}
        for word in self.recall(set().union(*words)):
            letters = word.rstrip(MARKS)
            ends_in_letter = letters.decode().lower()[-1:].isalpha()  # lower case can end in a mark of its own
            marked[word] = (letters, word[len(letters) :]) if ends_in_letter else (word, b"")
        new = list(self.recall({part for parts in marked.values() for part in parts}))
        found = self.encoder.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.words |= {w: np.array(f.ids, "<u4").tobytes() for w, f in zip(new, found, strict=True)}
        self.words |= {w: self.words[a] + self.words[b] for w, (a, b) in marked.items() if b}
        return [b"".join(map(self.words.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def load_encoder(spec: str) -> WordEncoder:
    """One encoder per Python worker."""
    return WordEncoder(spec)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and value bytes of non-negative integers below 2**32."""
    values = values.astype("<u4")
    size = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    quads[: len(values)] = size
    control = quads.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    kept = np.arange(4) <= size[:, None]
    return control.astype(np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[kept].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that :func:`pack` wrote."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    values = np.zeros((count, 4), np.uint8)
    values[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return values.view("<u4").ravel()


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Write every text's ids and then ``end_id``, in ascending order of ``doc_id``, under ``path``.

    A null or empty text has the end id alone.  Null ids of documents sort first.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(spec)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids = [i + end for i in encoder.encode([t.as_py() or "" for t in some["text"]])]
                small = [np.frombuffer(i, "<u4").astype("<u2").tobytes() for i in ids] if two_bytes else ids
                yield pa.record_batch([some["doc_id"], pa.array(small, pa.binary())], ["doc_id", "ids"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_encoder.cache_clear()  # the worker may have encoded before; from here on it needs the memory
        total = np.zeros(vocabulary, int)
        for batch in batches:
            ids = np.frombuffer(b"".join(i.as_py() for i in batch["ids"]), width)
            total += np.bincount(ids, minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_encoder.cache_clear()
        start = 0
        for batch in batches:
            rows = []
            for ids in batch["ids"]:
                ids = np.frombuffer(ids.as_py(), width)
                rows.append((start, len(ids), *pack(rank_of[ids])))
                start += len(ids)
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", "start_in_file", "n_tokens", "control", "data"])

    vocabulary = max(load_encoder(spec).encoder.get_vocab_size(), end_id + 1)
    two_bytes = vocabulary <= 1 << 16
    width = "<u2" if two_bytes else "<u4"
    encoded_path = new_work_dir(spark, "encoded-texts")
    docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary").write.mode("overwrite").parquet(
        encoded_path
    )
    encoded = spark.read.parquet(encoded_path)
    # One row per id of the vocabulary at most.
    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = [row.id for row in counts.orderBy(F.desc("n"), "id").collect()]
    rank_of = np.zeros(vocabulary, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    spark.createDataFrame(list(enumerate(ranked)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    files = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    written = files.mapInArrow(
        write, "doc_id long, start_in_file long, n_tokens long, control binary, data binary"
    ).withColumn("file", F.spark_partition_id())
    written.write.parquet(f"{path}/tokens")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids`` (packed uint32)."""
    stored = spark.read.parquet(f"{path}/tokens")
    ids_of_rank = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [
                ids_of_rank[unpack(c.as_py(), d.as_py(), n.as_py())].tobytes()
                for c, d, n in zip(batch["control"], batch["data"], batch["n_tokens"], strict=True)
            ]
            kept = [batch["doc_id"], batch["start"], batch["n_tokens"]]
            yield pa.record_batch([*kept, pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "token_ids"])

    # One row per file: how many ids the files before it hold.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = stored.join(files, "file").withColumn("start", F.col("before") + F.col("start_in_file"))
    return placed.select("doc_id", "start", "n_tokens", "control", "data").mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary"
    )
