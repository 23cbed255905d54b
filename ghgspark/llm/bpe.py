"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is cut into short words.  Each word is one row of two contiguous
arrays: its parts, divided by the part boundaries that are left, and the
merge ranks of adjacent parts.  The lowest rank of the row is found by a scan,
the boundary there is deleted and the two neighbouring ranks are refreshed,
until no pair can merge.  The rows of many words advance together in numpy.
Words that recur are encoded once per Python worker.
"""

from __future__ import annotations

import heapq
import json
from collections import ChainMap
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# A word with the space before it, or a run of white space that leaves the last space to the next word.
CHUNK = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
NO_MERGE = 1 << 30
# Longer words are merged with a heap instead of repeated scans, and are not remembered.
SHORT_WORD = 64
REMEMBERED_WORDS = 250_000
TEXTS_AT_ONCE = 256


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one tokenizer file's content."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        settings = json.loads(spec)
        ids, merges = settings["model"]["vocab"], settings["model"]["merges"]
        self.split_words = Tokenizer.from_str(spec).pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in settings["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        symbols = byte_symbols()
        to_byte = {symbol: b for b, symbol in enumerate(symbols)}
        self.token_bytes = {i: bytes(map(to_byte.__getitem__, token)) for token, i in ids.items()}
        self.token_bytes |= {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
        self.symbol_ids = np.full(0x200, -1)
        self.symbol_ids[[ord(s) for s in symbols]] = [ids[s] for s in symbols]
        # Pairs that merge, sorted by (left id, right id), with their rank; by rank, the id they merge into.
        self.shift = max(ids.values()) + 2
        pairs = np.array([(ids[a] + 1) * self.shift + ids[b] + 1 for a, b in merges])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.merged_ids = np.array([ids[a + b] for a, b in merges])
        self.words = dict(self.special)
        self.older: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of part ids; ``NO_MERGE`` where they don't merge (-1: no part)."""
        key = (left + 1) * self.shift + right + 1
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], NO_MERGE)

    def merge_short(self, parts: np.ndarray) -> np.ndarray:
        """Merge the words in the rows of ``parts`` (ids, then -1), lowest rank first, leftmost among equals."""
        merged = parts.copy()
        rows = np.arange(len(parts))
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        column = np.arange(parts.shape[1])
        while len(rows):
            lowest = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), lowest]
            merged[rows[best == NO_MERGE]] = parts[best == NO_MERGE]
            going = best < NO_MERGE
            rows, parts, ranks, lowest, best = rows[going], parts[going], ranks[going], lowest[going], best[going]
            each = np.arange(len(rows))
            # Deleting the boundary moves what follows it one place to the left.
            source = np.minimum(column + (column > lowest[:, None]), parts.shape[1] - 1)
            last = parts[:, -1].copy()
            parts = np.take_along_axis(parts, source, axis=1)
            parts[:, -1] = np.where(lowest == parts.shape[1] - 2, -1, np.where(last >= 0, -1, parts[:, -1]))
            parts[each, lowest] = self.merged_ids[best]
            ranks = np.take_along_axis(ranks, source[:, :-1].clip(max=ranks.shape[1] - 1), axis=1)
            ranks[:, -1] = NO_MERGE
            after = np.minimum(lowest + 1, parts.shape[1] - 1)
            fresh = self.rank(parts[each, lowest], np.where(lowest + 1 < parts.shape[1], parts[each, after], -1))
            ranks[each, np.minimum(lowest, ranks.shape[1] - 1)] = fresh
            inner = lowest > 0
            ranks[each[inner], lowest[inner] - 1] = self.rank(
                parts[each[inner], lowest[inner] - 1], parts[each[inner], lowest[inner]]
            )
        return merged

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for one long word, in n log n steps."""
        parts, n = list(parts), len(parts)
        end = list(range(1, n + 1))  # by start of a part; 0 once it is merged into the part before it
        before = list(range(-1, n - 1))
        ranks = self.rank(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(r, i, i + 1, i + 2) for i, r in enumerate(ranks) if r < NO_MERGE]
        heapq.heapify(heap)

        def offer(left: int, right: int) -> None:
            if (r := int(self.rank(np.int64(parts[left]), np.int64(parts[right])))) < NO_MERGE:
                heapq.heappush(heap, (r, left, right, end[right]))

        while heap:
            r, left, right, stop = heapq.heappop(heap)
            if end[left] != right or end[right] != stop:
                continue  # one of the two parts has changed since
            end[left], end[right], parts[left] = stop, 0, int(self.merged_ids[r])
            if stop < n:
                before[stop] = left
                offer(left, stop)
            if before[left] >= 0:
                offer(before[left], left)
        return [parts[i] for i in range(n) if end[i]]

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Packed ids of each distinct piece, given in byte symbols."""
        pieces = sorted(set(pieces), key=len)
        lengths = np.array([len(p) for p in pieces], int)
        flat = self.symbol_ids[np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")]
        starts = np.concatenate([[0], lengths.cumsum()])
        packed: list[bytes] = []
        for width in (2, 4, 6, 8, 10, 12, 16, 24, 40, SHORT_WORD):
            low, high = len(packed), int(np.searchsorted(lengths, width, "right"))
            if low == high:
                continue
            column = np.arange(width)
            inside = column < lengths[low:high, None]
            at = np.minimum(starts[low:high, None] + column, len(flat) - 1)
            merged = self.merge_short(np.where(inside, flat[at], -1))
            ids, stops = merged[merged >= 0].astype("<u4").tobytes(), 4 * (merged >= 0).sum(axis=1).cumsum()
            packed += [ids[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True)]
        for i in range(len(packed), len(pieces)):
            packed.append(np.array(self.merge_long(flat[starts[i] : starts[i + 1]].tolist()), "<u4").tobytes())
        return dict(zip(pieces, packed, strict=True))

    def learn_words(self, words: set[str]) -> dict[str, bytes]:
        """Packed ids of words cut by ``CHUNK``."""
        spaces = [w for w in words if w.isspace()]
        # ASCII letters after at most one space are a piece as they are; only other words need the tokenizer's rules.
        space = byte_symbols()[32]
        plain = {w: w.replace(" ", space) for w in words if w.isascii() and w.removeprefix(" ").isalpha()}
        others = [w for w in words if w not in plain and not w.isspace()]
        pieces = [[p for p, _ in self.split_words(w)] for w in spaces]
        line_end = byte_symbols()[10]
        own: list[str] = []
        for piece, _ in self.split_words("\n".join(others) + "\n") if others else ():
            if piece == line_end:
                pieces.append(own)
                own = []
            else:
                own.append(piece)
        ids = self.encode_pieces([*plain.values(), *(p for own in pieces for p in own)])
        learned = {w: ids[p] for w, p in plain.items()}
        return learned | {w: b"".join(map(ids.__getitem__, own)) for w, own in zip(spaces + others, pieces, strict=True)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed little-endian unsigned 32-bit integers."""
        cut = [self.special_pattern.split(t) if any(s in t for s in self.special) else [t] for t in texts]
        cut = [[w for p in parts for w in ([p] if p in self.special else CHUNK.findall(p))] for parts in cut]
        if len(self.words) > REMEMBERED_WORDS // 2:
            self.older, self.words = self.words, dict(self.special)
        new = set().union(*cut).difference(self.words)
        again = {w: self.older[w] for w in new if w in self.older}  # words still in use outlast the others
        self.words |= again
        learned = self.learn_words(new.difference(again))
        long = {w: learned.pop(w) for w in [*learned] if len(w) > SHORT_WORD}
        self.words |= learned
        find = ChainMap(self.words, long).__getitem__ if long else self.words.__getitem__
        return [b"".join(map(find, words)) for words in cut]

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(spec: str) -> ByteBpe:
    """One encoder per tokenizer and Python worker."""
    return ByteBpe(spec)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Columns ``doc_id``, ``n_tokens`` and ``token_ids`` (packed little-endian uint32), one row per input row.

    A null or empty text has no tokens; the name of a special token inside a
    text becomes that token.  ``tokenizer_file`` is read here and sent to the
    tasks, so executors need not see it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(spec)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch["text"])
            packed = []
            while some := list(islice(texts, TEXTS_AT_ONCE)):
                packed += bpe.encode(some)
            counts = pa.array([len(p) // 4 for p in packed], pa.int64())
            yield pa.record_batch([batch["doc_id"], counts, pa.array(packed, pa.binary())], schema_names)

    schema_names = ["doc_id", "n_tokens", "token_ids"]
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, token_ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The columns of :func:`encode_texts` and ``text``, decoded from ``token_ids`` (null ids: empty text)."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(spec)
        for batch in batches:
            texts = pa.array([bpe.decode(ids.as_py() or b"") for ids in batch["token_ids"]], pa.string())
            yield batch.append_column("text", texts)

    columns = encoded.select("doc_id", "n_tokens", "token_ids")
    return columns.mapInArrow(decode, "doc_id long, n_tokens long, token_ids binary, text string")
