"""Secret detection and redaction using only Spark's built-in functions.

Three regexes match known secret formats. In addition, a long token is reported if the tests in
``randomness`` cannot distinguish it from a random string. A token that matches no single encoding
is split, and its long parts are tested instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from chainring.llm.documents import document_key
from chainring.llm.expressions import let, redact_spans
from chainring.llm.randomness import find_random_tokens
from chainring.operators.joins import lookup_join
from chainring.sources.scratch import materialize

# Known secret formats: a credential assignment, an access key id and a hexadecimal key.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM_KIND = "random"
FALSE_DISCOVERY_RATE = 0.05
REDACTION_MARKER = "[SECRET]"

_MIN_ASSIGNED_VALUE_LENGTH = 6
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
# Substrings of a candidate that match a single encoding: base64, base64url or alphanumeric.
_SINGLE_ENCODING_PATTERNS = [
    r"[A-Za-z0-9+/]{20,}",
    r"[A-Za-z0-9_-]{20,}",
    r"[A-Za-z0-9]{20,}",
]
_KINDS = [*PATTERNS, RANDOM_KIND]


def _matches_and_gaps(pattern: str) -> Column:
    """Return each match in ``text`` with the number of characters since the previous match."""
    gap_lengths = transform(split("text", pattern), lambda gap: F.length(gap))

    def zip_with_gaps(tokens: Column) -> Column:
        pairs = zip_with(
            tokens,
            gap_lengths,
            lambda token, gap: struct(token.alias("token"), gap.alias("gap")),
        )
        return when(size(tokens) > 0, F.slice(pairs, 1, size(tokens)))

    return let(regexp_extract_all("text", lit(pattern), 0), zip_with_gaps)


def _locate_matches(texts: DataFrame, patterns: list[str]) -> DataFrame:
    """Return one row per match: ``key``, ``kind`` (pattern index), ``token``, ``start``, ``end``."""
    length = F.length("token")
    matches_by_kind = array(*map(_matches_and_gaps, patterns))
    match_window = Window.partitionBy("key", "kind").orderBy("number")
    return (
        texts.select("key", posexplode(matches_by_kind).alias("kind", "matches"))
        .select("key", "kind", posexplode_outer("matches").alias("number", "match"))
        .filter(col("number").isNotNull())
        .select("key", "kind", "number", "match.*")
        .distinct()
        .withColumn("end", F.sum(col("gap") + length).over(match_window))
        .select("key", "kind", "token", (col("end") - length).alias("start"), "end")
    )


def _has_mixed_character_classes(token: Column) -> Column:
    """Check for at least two of digits, uppercase and lowercase, to filter out plain words."""
    return (
        sum(
            token.rlike(char_class).cast("int")
            for char_class in ("[0-9]", "[A-Z]", "[a-z]")
        )
        >= 2
    )


def _find_candidate_matches(docs: DataFrame) -> DataFrame:
    kind, token = col("kind"), col("token")
    assigned_value = regexp_extract(token, PATTERNS["assign"], 2)
    is_valid_match = (
        when(
            kind == _KINDS.index("assign"),
            F.length(assigned_value) >= _MIN_ASSIGNED_VALUE_LENGTH,
        )
        .when(kind == _KINDS.index(RANDOM_KIND), _has_mixed_character_classes(token))
        .otherwise(True)
    )
    texts = docs.select(document_key(docs), "text")
    return _locate_matches(texts, [*PATTERNS.values(), _CANDIDATE_PATTERN]).filter(
        is_valid_match
    )


def _split_mixed_encodings(candidates: DataFrame) -> DataFrame:
    """Split candidates that mix base64 and base64url separators into single-encoding parts.

    A separator may delimit a key or be part of it, so the parts from every interpretation are kept.
    """
    token = col("token")
    is_mixed = token.rlike("[+/]") & token.rlike("[_-]")
    mixed_tokens = candidates.filter(is_mixed).select(
        struct("key", "kind", "start").alias("key"), token.alias("text")
    )
    offset_cols = [
        (col("key.start") + col(name)).alias(name) for name in ("start", "end")
    ]
    parts = _locate_matches(mixed_tokens, _SINGLE_ENCODING_PATTERNS).select(
        "key.key", "key.kind", "token", *offset_cols
    )
    return candidates.filter(~is_mixed).unionByName(
        parts.filter(_has_mixed_character_classes(token)).distinct()
    )


def _spans_by_document(docs: DataFrame, false_discovery_rate: float) -> DataFrame:
    matches = materialize(_find_candidate_matches(docs))
    is_candidate = col("kind") == _KINDS.index(RANDOM_KIND)
    candidates = materialize(_split_mixed_encodings(matches.filter(is_candidate)))
    random_tokens = find_random_tokens(candidates, false_discovery_rate).select("token")
    span_window = Window.partitionBy("key").orderBy("start", "kind", desc("end"))
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = transform(
        sort_array(collect_list(struct("start", "kind", "end"))),
        lambda span: struct(
            lit(_KINDS)[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return materialize(
        matches.filter(~is_candidate)
        .unionByName(lookup_join(candidates, random_tokens, "token", spread_by="key"))
        .withColumn("is_new", coalesce(col("end") > max_previous_end, lit(True)))
        .filter(col("is_new") | ~is_candidate)
        .groupBy("key")
        .agg(spans.alias("spans"))
    )


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Scan the full text of each row of ``docs`` and return its ``doc_id`` and secret ``spans``.

    Matches of each kind are leftmost and non-overlapping; assigned values need at least six
    characters. A ``random`` span is a token of at least 20 characters that has at least two of
    digits, uppercase and lowercase letters and is not contained in another span. A token that
    matches no single encoding is tested in parts, which may overlap. Spans are sorted by start,
    with ties broken in ``PATTERNS`` order.

    Null and empty texts have no spans. Null ids are allowed, duplicate rows are preserved and other
    columns are ignored. Empty input returns no rows.
    """
    doc_spans = _spans_by_document(docs, false_discovery_rate)
    rows = docs.select(document_key(docs)).join(doc_spans, "key", "left")
    return rows.select("key.doc_id", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    marker: str = REDACTION_MARKER,
    length_column: str | None = None,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Return ``docs`` with each ``find_secrets`` span in ``text`` replaced by ``marker``.

    Overlapping spans are merged into one marker. If ``length_column`` exists in ``docs``, it is
    updated for each redacted text. All other values, including null texts, are unchanged.
    """
    redacted_row = col("row").withField("text", col("text"))
    if length_column in docs.columns:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        redacted_row = redacted_row.withField(length_column, length)
    return (
        docs.select(document_key(docs), struct("*").alias("row"))
        .join(_spans_by_document(docs, false_discovery_rate), "key", "left")
        .withColumn("text", redact_spans(col("row.text"), col("spans"), marker))
        .select(
            inline(array(when(isnull("spans"), col("row")).otherwise(redacted_row)))
        )
    )
