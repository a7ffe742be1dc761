"""Reference implementation of span detection using Python's ``re`` module."""

import hashlib
import re
from collections.abc import Callable
from random import Random

Rules = dict[str, tuple[str, Callable[[re.Match], bool]]]


def find_spans(rules: Rules, text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def plain(spans, kinds=None) -> list[tuple[str, int, int]]:
    return [
        (span.kind, span.start, span.end)
        for span in spans
        if kinds is None or span.kind in kinds
    ]


def expected_report_row(rules: Rules, row: dict) -> tuple:
    """Build the expected query output row for a document that contains only base spans."""
    spans = find_spans(rules, row["text"])
    serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
    counts = [sum(span[0] == kind for span in spans) for kind in rules]
    return (
        row["doc_id"],
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def random_fragment_texts(fragments: list[str], num_texts: int) -> list[str]:
    rng = Random(8)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(num_texts)
    ]
