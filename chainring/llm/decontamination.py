"""Finding the training documents that quote a benchmark, through a positional index of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from chainring.llm.documents import exclude_by_keys
from chainring.llm.expressions import let
from chainring.llm.postings import PositionalIndex, terms
from chainring.sources.scratch import materialize, scratch_folder

WINDOW_WORDS = 13
MIN_PERCENT = 5


def build_benchmark_ngrams(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Each run of ``window_words`` terms of each item, as phrases. A shorter item is one phrase."""
    windows = let(
        terms("text"),
        lambda words: transform(
            sequence(lit(1), greatest(size(words) - window_words + 1, lit(1))),
            lambda start: F.slice(words, start, window_words),
        ),
    )
    item_id = col("item_id").cast("string")
    return benchmark.select(item_id.alias("phrase_id"), explode(windows).alias("terms"))


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """How much of each indexed document lies in windows of ``benchmark`` (``item_id``, ``text``).

    Returns ``key``, ``doc_id``, ``n_words``, ``n_hit``, the ``items`` that occur (ids sorted as
    strings), and ``contaminated``: whether some words, and ``min_percent`` or more, are hit. With
    ``slop``, a window also counts with that many words put in.

    A word under several windows counts once. Null and wordless texts match nothing on either side.
    An item without an id hits words but is not listed, and items with one id count as one. Repeated
    documents each get a row. Other columns are ignored, and an empty benchmark hits nothing.
    """
    matches = index.search(
        build_benchmark_ngrams(benchmark, window_words), slop
    ).distinct()
    earlier = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fresh = col("end") - greatest("start", F.max("end").over(earlier))
    hits = (
        matches.withColumn("fresh", greatest(fresh, lit(0)))
        .groupBy("key")
        .agg(
            F.sum("fresh").alias("n_hit"),
            sort_array(collect_set("phrase_id")).alias("items"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        index.documents()
        .join(materialize(hits), "key", "left")
        .select(
            "key",
            "key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("items", array()).alias("items"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def build_temp_index(docs: DataFrame) -> PositionalIndex:
    """An index of ``docs`` that lasts as long as the application."""
    return PositionalIndex.build(docs, f"{scratch_folder(docs.sparkSession)}/index")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT,
) -> DataFrame:
    """The rows of ``docs`` that ``contamination`` does not flag, with all their columns.

    Null and empty texts stay, and repeated rows share their fate.
    """
    report = measure_contamination(
        build_temp_index(docs), benchmark, window_words, min_percent
    )
    return exclude_by_keys(
        docs, materialize(report.filter("contaminated").select("key").distinct())
    )
