"""Find credentials in texts: by pattern, and by formats learned from the patterns' finds.

The three patterns label credentials.  From a bounded sample of them one
probabilistic automaton is inferred per kind: the values form a prefix tree
over character classes, and states whose next-class and end frequencies agree
within a Hoeffding bound are merged.  Another automaton describes the tokens
of ordinary text, each with the weight of the documents that hold it: words
recur, while credentials nobody labelled are mostly seen once.  A token that no
pattern caught is reported when a credential format explains it far better
than ordinary text does.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgspark.session import new_work_dir

# Kinds in the order in which they are reported.
KINDS = ("assign", "access", "hex")
LEARNED = "format"
ORDINARY = "ordinary"
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")

# Distinct values of each kind that an automaton is inferred from, those with the least hash.
SAMPLE_VALUES = 600
# How much likelier (natural log) a credential format must make a token than ordinary text does.
MARGIN = math.log(1e4)
# Judged formats that a task remembers.
FORMATS_AT_ONCE = 200_000

CLASSES = {"0": "0123456789", "a": "abcdef", "z": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "Z": "GHIJKLMNOPQRSTUVWXYZ"}
CLASS_OF = {ord(c): name for name, chars in CLASSES.items() for c in chars}
SYMBOLS = 5 + len("+/_.=-")
END = ""

Span = tuple[int, int, str, str]  # start, end, kind, value


def pattern_spans(text: str) -> list[Span]:
    """Spans of the three patterns, leftmost and non-overlapping within a kind, by start and then kind."""
    spans: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(*m.span(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access", m[0]) for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex", m[0]) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def other_tokens(text: str, spans: list[Span]) -> Iterator[tuple[int, int, str]]:
    """Tokens as long as a labelled credential that no span touches."""
    for m in CANDIDATE.finditer(text):
        if not any(s[0] < m.end() and m.start() < s[1] for s in spans):
            yield *m.span(), m[0]


class FormatAutomaton:
    """A probabilistic automaton over character classes, inferred from example values."""

    def __init__(self, values: Iterable[str], confidence: float = 0.05):
        self.arcs: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [{}]  # how often each class, or the end, came next
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        for value in values:
            self.add(value.translate(CLASS_OF))
        self.merge_states()

    def add(self, classes: str) -> None:
        state = 0
        for c in classes:
            self.seen[state][c] = self.seen[state].get(c, 0) + 1
            if c not in self.arcs[state]:
                self.arcs[state][c] = len(self.arcs)
                self.arcs.append({})
                self.seen.append({})
            state = self.arcs[state][c]
        self.seen[state][END] = self.seen[state].get(END, 0) + 1

    def alike(self, one: int, other: int) -> bool:
        """Whether two states, and those that follow both, agree within the Hoeffding bound."""
        todo = [(one, other)]
        while todo:
            a, b = todo.pop()
            n, m = sum(self.seen[a].values()), sum(self.seen[b].values())
            allowed = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(
                abs(self.seen[a].get(c, 0) / n - self.seen[b].get(c, 0) / m) > allowed
                for c in self.seen[a].keys() | self.seen[b].keys()
            ):
                return False
            if allowed < 2:  # states seen less often can't differ, nor can those after them
                todo += [(self.arcs[a][c], self.arcs[b][c]) for c in self.arcs[a].keys() & self.arcs[b].keys()]
        return True

    def fold(self, into: int, state: int) -> None:
        """Add a tree-shaped state and all that follows it to another state."""
        todo = [(into, state)]
        while todo:
            a, b = todo.pop()
            for c, n in self.seen[b].items():
                self.seen[a][c] = self.seen[a].get(c, 0) + n
            for c, child in self.arcs[b].items():
                if c in self.arcs[a]:
                    todo.append((self.arcs[a][c], child))
                else:
                    self.arcs[a][c] = child

    def merge_states(self) -> None:
        """Merge each state that hangs on a kept one into a kept state that is alike, or keep it too."""
        kept = [0]
        while True:
            hanging = [(s, c, t) for s in kept for c, t in self.arcs[s].items() if t not in kept]
            if not hanging:
                return
            state, c, child = max(hanging, key=lambda x: (sum(self.seen[x[2]].values()), -x[2]))
            match = next((k for k in kept if self.alike(k, child)), None)
            if match is None:
                kept.append(child)
            else:
                self.arcs[state][c] = match
                self.fold(match, child)

    def log_likelihood(self, value: str) -> float:
        """Natural log of the smoothed probability of the value's format and of its characters given their classes."""
        state, total = 0, 0.0
        for c in [*value.translate(CLASS_OF), END]:
            seen = self.seen[state] if state is not None else {}
            total += math.log((seen.get(c, 0) + 0.1) / (sum(seen.values()) + 0.1 * (SYMBOLS + 1)))
            total -= math.log(len(CLASSES.get(c, " ")))
            state = self.arcs[state].get(c) if state is not None else None
        return total


def is_credential(classes: str, formats: dict[str, FormatAutomaton], margin: float = MARGIN) -> bool:
    """Whether a credential format explains a token, given by its character classes, far better than ordinary text does.

    Capitals are ordinary where small letters are.  Numbers, dates and addresses
    without letters can't be told from credentials by format and count as ordinary.
    """
    learned = [formats[kind] for kind in KINDS if formats[kind].arcs[0]]
    if not learned or not classes.strip("0+/_.=-"):
        return False
    usual = formats[ORDINARY].log_likelihood(classes.lower() if classes.isupper() else classes)
    return max(f.log_likelihood(classes) for f in learned) > usual + margin


def learn_formats(docs: DataFrame, sample_values: int = SAMPLE_VALUES) -> dict[str, FormatAutomaton]:
    """Automata per kind and for ordinary tokens, from a sample of all documents' values.

    The sample holds the ``sample_values`` distinct values of each kind with the
    least hash, whatever the number of documents.  Ordinary tokens are hashed
    with their document's id, so one that many documents hold counts often.
    """

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, set[tuple[int, str]]] = {kind: set() for kind in (*KINDS, ORDINARY)}
        highest = dict.fromkeys(found, 1 << 63)

        def cut() -> None:
            for kind, values in found.items():
                if len(values) > sample_values:
                    found[kind] = set(sorted(values)[:sample_values])
                    highest[kind] = max(found[kind])[0]

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                values = [(kind, value, value) for _, _, kind, value in spans]
                values += [(ORDINARY, value, f"{doc_id} {value}") for _, _, value in other_tokens(text, spans)]
                for kind, value, hashed in values:
                    order = xxhash.xxh64_intdigest(hashed) >> 1
                    if order <= highest[kind]:
                        found[kind].add((order, value))
                if len(found[ORDINARY]) > 4 * sample_values:
                    cut()
            cut()
        rows = [(kind, value, order) for kind, values in found.items() for order, value in values]
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["kind", "value", "order"])

    path = new_work_dir(docs.sparkSession, "secret-formats")
    docs.select("doc_id", "text").mapInArrow(sample, "kind string, value string, order long").write.mode("overwrite").parquet(path)
    sampled = docs.sparkSession.read.parquet(path).distinct()
    formats = {}
    for kind in (*KINDS, ORDINARY):
        least = sampled.where(F.col("kind") == kind).orderBy("order", "value").limit(sample_values)
        values = [row.value for row in least.select("value").collect()]
        formats[kind] = FormatAutomaton(values)
    # The sample of ordinary text may hold credentials too: learn it again without those that stand out.
    formats[ORDINARY] = FormatAutomaton([v for v in values if not is_credential(v.translate(CLASS_OF), formats)])
    return formats


def span_finder(formats: dict[str, FormatAutomaton], margin: float = MARGIN) -> Callable[[str], list[Span]]:
    """A function that gives all spans of a text, by start and then kind."""
    judged: dict[str, bool] = {}

    def stands_out(value: str) -> bool:
        classes = value.translate(CLASS_OF)
        if classes not in judged:
            if len(judged) >= FORMATS_AT_ONCE:
                judged.clear()
            judged[classes] = is_credential(classes, formats, margin)
        return judged[classes]

    def find(text: str) -> list[Span]:
        spans = pattern_spans(text)
        added = [
            (start, end, LEARNED, value)
            for start, end, value in other_tokens(text, spans)
            if stands_out(value)
        ]
        return sorted(spans + added, key=lambda s: s[0]) if added else spans

    return find


def scan_secrets(docs: DataFrame, formats: dict[str, FormatAutomaton]) -> DataFrame:
    """``doc_id`` and ``spans``, one row per input row; a null text counts as empty.

    ``spans`` is an array of (start, end, kind) in code points, end exclusive,
    by start and then kind; ``format`` marks spans found by likelihood alone.
    """
    find = span_finder(formats)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"start": s[0], "end": s[1], "kind": s[2]} for s in find(t.as_py() or "")] for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(found, span_type)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, spans array<struct<start:int,end:int,kind:string>>")


def mask_secrets(docs: DataFrame, formats: dict[str, FormatAutomaton], mask: str = "[secret]") -> DataFrame:
    """``docs`` with each span of :func:`scan_secrets` replaced by ``mask``; overlapping spans get one.  Null texts stay."""
    find = span_finder(formats)

    def cover(text: str | None) -> str | None:
        spans = find(text or "")
        if not spans:
            return text
        parts, at = [], 0
        for start, end, _, _ in spans:
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([cover(t.as_py()) for t in batch["text"]], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(replace, docs.schema)
