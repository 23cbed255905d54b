"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters gets a rolling hash; of each ``WINDOW``
neighbouring hashes the least is kept, the rightmost among equals.  Two texts
that share a passage of at least ``GRAM + WINDOW - 1`` characters therefore
share a fingerprint hash, and its position tells where the passage lies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GRAM = 20
WINDOW = 32
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``."""
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit hash of each run of ``gram`` code points, equal for equal runs wherever they stand."""
    size = 1 << (len(codes) + 1).bit_length()
    rolled = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers(BASE, size)[: len(codes)], out=rolled[1:])
    runs = (rolled[gram:] - rolled[:-gram]) * powers(pow(BASE, -1, 1 << 64), size)[: len(codes) + 1 - gram]
    runs ^= runs >> np.uint64(32)
    return (runs * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the least hash of some window, the rightmost among equals, in ascending order."""
    least, at, span = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while span < window:
        step = min(span, window - span)
        right = least[step:] <= least[:-step]
        least = np.where(right, least[step:], least[:-step])
        at = np.where(right, at[step:], at[:-step])
        span += step
    return at[np.flatnonzero(np.diff(at, prepend=-1))]


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint hashes of a text and their positions in code points.

    A text shorter than one gram has one hash, of all of it; an empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    if not len(codes):
        return np.empty(0, np.uint32), np.empty(0, np.int32)
    hashes = gram_hashes(codes, min(gram, len(codes)))
    at = window_minima(hashes, min(window, len(hashes)))
    return hashes[at], at


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of common hashes among all distinct hashes of two fingerprints; 1 for two empty ones."""
    one, other = np.unique(one), np.unique(other)
    common = len(np.intersect1d(one, other, assume_unique=True))
    return common / (len(one) + len(other) - common) if len(one) + len(other) else 1.0


def as_text(hashes: np.ndarray) -> str:
    """Eight hexadecimal digits for each hash, in text order."""
    return hashes.astype(">u4").tobytes().hex()


def fingerprint_texts(
    docs: DataFrame, others: Iterable[str] = (), keep: Iterable[str] = (), gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Fingerprint each text and, if asked, compare it with further text columns of its row.

    Returns ``doc_id``, the columns named in ``keep``, ``fingerprint`` and
    ``positions``, then for each name in ``others`` that text's fingerprint
    ``<name>_fingerprint`` and its likeness ``near_<name>`` to the row's text.
    A null text counts as empty.
    """
    others, keep = list(others), ["doc_id", *keep]
    found = [("fingerprint", "string"), ("positions", "array<int>")]
    for name in others:
        found += [(f"{name}_fingerprint", "string"), (f"near_{name}", "double")]
    kinds = {"string": pa.string(), "array<int>": pa.list_(pa.int32()), "double": pa.float64()}

    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = lru_cache(maxsize=4)(lambda text: winnow(text, gram, window))
        for batch in batches:
            columns: list[list] = [[] for _ in found]
            for texts in zip(*(batch[name] for name in ["text", *others]), strict=True):
                own, at = marks(texts[0].as_py() or "")
                row = [as_text(own), at]
                for other in texts[1:]:
                    theirs, _ = marks(other.as_py() or "")
                    row += [as_text(theirs), likeness(own, theirs)]
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            made = [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, found, strict=True)]
            yield pa.record_batch([*(batch[k] for k in keep), *made], [*keep, *(name for name, _ in found)])

    kept = docs.select(*keep).schema
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{n}` {kind}" for n, kind in found])
    return docs.select(*keep, "text", *others).mapInArrow(fingerprint, schema)
