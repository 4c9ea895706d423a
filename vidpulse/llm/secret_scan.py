"""Find secrets in texts, including weak candidates that only count next to their other parts."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

#: Strong kinds, in the order in which spans that start together are listed. Each has a pattern,
#: the group that is measured, and the fewest characters it must have.
STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: One of these stands in any text that an assignment can match in.
ASSIGNED = ("password", "passwd", "secret", "token", "api")
#: Weak parts of a credential: each is everyday text on its own.
WEAK = {
    "identifier": re.compile(r"(?<![A-Za-z])(?:user(?:name)?|login|account|client_id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{3,}", re.ASCII | re.IGNORECASE),
    "endpoint": re.compile(r"(?<![A-Za-z])(?:https?|postgres|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]{4,}", re.ASCII | re.IGNORECASE),
    "key": re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}"),
}
#: What each part can complete: a key needs to be told whose or where it is, and the reverse.
COMPLETES = {"key": {"identifier", "endpoint", "access"}, "identifier": {"key", "assign", "hex"}, "endpoint": {"key", "assign", "access", "hex"}}
ORDER = [*STRONG, *WEAK]

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each strong kind that are long enough."""
    lower = text.lower()
    found = []
    for kind, (pattern, group, least) in STRONG.items():
        if kind == "assign" and not any(word in lower for word in ASSIGNED) or kind == "access" and "AKIA" not in text:
            continue
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def linked_spans(text: str, strong: list[Span], scope: int) -> list[Span]:
    """Weak parts that have a complementary part within ``scope`` characters.

    An interval join over the sorted starts and ends of each kind. A part that overlaps a strong
    span is that secret seen again and is left out.
    """
    weak = [(m.start(), m.end(), kind) for kind, pattern in WEAK.items() for m in pattern.finditer(text)]
    if not weak:
        return []
    # Where strong spans overlap, the one that reaches furthest tells for all that start before.
    begins, reach = sorted(s[0] for s in strong), list(accumulate((s[1] for s in sorted(strong)), max))
    weak = [(a, b, kind) for a, b, kind in weak if not (at := bisect_left(begins, b)) or reach[at - 1] <= a]
    starts = {kind: sorted(s[0] for s in strong + weak if s[2] == kind) for kind in ORDER}
    ends = {kind: sorted(s[1] for s in strong + weak if s[2] == kind) for kind in ORDER}

    def any_within(sorted_places: list[int], low: int, high: int) -> bool:
        at = bisect_left(sorted_places, low)
        return at < len(sorted_places) and sorted_places[at] <= high

    return [
        (a, b, kind)
        for a, b, kind in weak
        if any(any_within(ends[other], a - scope, a) or any_within(starts[other], b, b + scope) for other in COMPLETES[kind])
    ]


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, by start and then kind, joined with commas."""
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], ORDER.index(s[2]))))


def scan_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Secrets in every text of ``docs(doc_id, text)``, one row per document.

    Returns ``doc_id, n_assign, n_access, n_hex``, ``base_spans`` (strong kinds only) and
    ``spans`` (weak parts of the same credential too). Positions count code points and ends are
    exclusive. Null texts count as empty; repeated rows stay.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {kind: [] for kind in STRONG}
            base, every = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                strong = strong_spans(text)
                for kind, column in counts.items():
                    column.append(sum(span[2] == kind for span in strong))
                base.append(listed(strong))
                every.append(listed(strong + linked_spans(text, strong, scope)))
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts.values()), pa.array(base, pa.string()), pa.array(every, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{kind}" for kind in counts), "base_spans", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_spans string, spans string"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
