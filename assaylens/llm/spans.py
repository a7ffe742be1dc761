"""Find, format and mask text spans using only built-in SQL functions.

Offsets are zero-based code point positions, and span ends are exclusive. All expressions operate within one row,
so they need no shuffle, and they stay fast for texts with many spans. Columns are passed by name: the nested lambdas
are written as SQL strings because building them through the Column API takes seconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_BEFORE, CONTEXT_AFTER = 32, 8
_BLOCK_SIZE = 256
_PAGE_SIZE = 1024


def span(start: Column, end: Column, kind: Column, precedence: Column) -> Column:
    """Build a span struct. The field order makes spans sort by ``start``, then by the ``precedence`` of their kind."""
    return F.struct(
        start.alias("start"),
        precedence.alias("precedence"),
        end.alias("end"),
        kind.alias("kind"),
    )


def find_matches(text_col: str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex, which must not match the empty string.

    Each match has ``start``, ``end`` and ``value``, plus short ``before`` and ``after`` context that stops at the
    adjacent match. Offsets are computed from the lengths of the matches and of the gaps between them.
    """
    pattern_sql = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    gap_starts = _exclusive_scan(
        "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", "{} + {}"
    )
    matches = f"""transform({gap_starts}, (origin, i) -> named_struct(
        'start', origin + length(gaps[i]),
        'end', origin + length(gaps[i]) + length(hits[i]),
        'value', hits[i],
        'before', right(gaps[i], {CONTEXT_BEFORE}),
        'after', left(gaps[i + 1], {CONTEXT_AFTER})))"""
    matches_or_empty = f"if(size(hits) = 0, array(), {_let('gaps', f'split({text_col}, {pattern_sql})', matches)})"
    return F.expr(
        _let(
            "hits",
            f"regexp_extract_all({text_col}, {pattern_sql}, 0)",
            matches_or_empty,
        )
    )


def drop_contained_spans(added_col: str, base_col: str) -> Column:
    """Return the spans in ``added_col`` that no other span contains, using a single left-to-right sweep."""
    sorted_entries = f"""sort_array(concat(
        transform({base_col}, span -> struct(span.start, -span.end, false AS is_added, span AS span)),
        transform({added_col}, span -> struct(span.start, -span.end, true AS is_added, span AS span))))"""
    uncontained_spans = f"""array_compact(zip_with(entries, {_max_preceding_end("entries.span")},
        (entry, reach) -> if(entry.is_added AND entry.span.end > reach, entry.span, NULL)))"""
    return F.expr(_let("entries", sorted_entries, uncontained_spans))


def format_spans(spans_col: str) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans_col, lambda item: F.concat_ws(":", item.kind, item.start, item.end)
        ),
        ",",
    )


def mask_spans(text_col: str, spans_col: str) -> Column:
    """Replace each span of the text with ``[KIND]``. Spans must be sorted; overlapping spans share the first mask."""

    def substring_sql(start: str, end: str) -> str:
        # Seeking to an offset in UTF-8 scans from the start of the string, so read only the pages covering the range.
        pages = f"slice(pages, int({start} DIV {_PAGE_SIZE}) + 1, int({end} DIV {_PAGE_SIZE} - {start} DIV {_PAGE_SIZE}) + 1)"
        return f"substr(array_join({pages}, ''), {start} % {_PAGE_SIZE} + 1, {end} - {start})"

    masked_segments = f"""zip_with({spans_col}, {_max_preceding_end(spans_col)}, (span, reach) ->
        if(span.start < reach, '', concat({substring_sql("reach", "span.start")}, '[', upper(span.kind), ']')))"""
    masked_text = f"concat(array_join({masked_segments}, ''), {substring_sql(f'array_max({spans_col}.end)', f'length({text_col})')})"
    paged_sql = _let(
        "pages",
        f"regexp_extract_all({text_col}, '(?s).{{1,{_PAGE_SIZE}}}', 0)",
        masked_text,
    )
    return F.expr(f"if(size({spans_col}) = 0, {text_col}, {paged_sql})")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` within ``body``, so the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _max_preceding_end(spans: str) -> str:
    """Build SQL that gives each span in an array the maximum end offset of the preceding spans."""
    return _exclusive_scan(f"{spans}.end", "greatest({}, {})")


def _exclusive_scan(values: str, combine_template: str) -> str:
    """Build SQL for an exclusive prefix scan over an integer array, starting from 0.

    Appending to an array copies it, so the scan runs in blocks and carries one value from each block to the next.
    """

    def scan_sql(items: str, initial: str) -> str:
        appended = f"concat(done, array({combine_template.format('element_at(done, -1)', 'item')}))"
        return f"aggregate({items}, array({initial}), (done, item) -> {appended}, done -> slice(done, 1, size(done) - 1))"

    blocks = f"transform(sequence(1, greatest(size(items), 1), {_BLOCK_SIZE}), head -> slice(items, head, {_BLOCK_SIZE}))"
    block_totals = f"transform(blocks, block -> aggregate(block, 0, (so_far, item) -> {combine_template.format('so_far', 'item')}))"
    scanned = f"flatten(zip_with(blocks, {scan_sql(block_totals, '0')}, (block, carried) -> {scan_sql('block', 'carried')}))"
    return _let("blocks", _let("items", values, blocks), scanned)
