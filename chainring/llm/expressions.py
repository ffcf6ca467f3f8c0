"""Column expressions for text and spans, implemented with Spark's built-in functions.

A span is a struct with a ``kind``, a ``start`` and an exclusive ``end``. Offsets are zero-based
and measured in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    concat_ws,
    floor,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    substring,
    transform,
    when,
    zip_with,
)

_PAGE_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), body)[0]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    labels = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(labels, ",")


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    first_page = floor(start / _PAGE_SIZE)
    last_page = floor(end / _PAGE_SIZE)
    page_text = array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return substring(page_text, start % _PAGE_SIZE + 1, end - start)


def redact_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in ``text`` with ``replacement``, merging overlapping spans.

    Seeking to a code point requires scanning the string from its start, so the text is first split
    into pages to keep the cost linear regardless of the span count. If ``spans`` is null or empty,
    the text is returned unchanged.
    """
    gap_starts = array_prepend(sort_array(spans.end), 0)
    gap_ends = array_append(sort_array(spans.start), length(text))
    gaps = F.filter(
        zip_with(gap_starts, gap_ends, lambda start, end: array(start, end)),
        lambda gap: gap[0] <= gap[1],
    )
    unredacted_parts = let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0),
        lambda pages: transform(
            gaps, lambda gap: _paged_substring(pages, gap[0], gap[1])
        ),
    )
    return when(
        array_size(spans) > 0, array_join(unredacted_parts, replacement)
    ).otherwise(text)
