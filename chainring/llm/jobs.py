"""Corpus jobs. Each takes a SparkSession and a folder of Parquet tables, and returns a report.

A report has one row per document, page or neighbour. Large outputs are reported as digests so that
runs are cheap to compare; the underlying operators return the full texts, spans and ids.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from chainring.llm import bpe, personal_patterns, secret_scan
from chainring.llm.decontamination import measure_contamination, build_temp_index
from chainring.llm.expressions import format_spans
from chainring.llm.neighbours import CollisionIndex
from chainring.llm.personal_data import PersonalDataTagger, find_personal_data
from chainring.llm.personal_examples import generate_synthetic_examples
from chainring.llm.quality import MIN_SCORE, QualityClassifier
from chainring.llm.repeats import deduplicate_substrings
from chainring.llm.simhash import find_near_duplicate_groups
from chainring.llm.toxicity import ToxicityClassifier
from chainring.llm.warc import read_archives, write_archives
from chainring.sources.scratch import scratch_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: list[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return detections.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, folder: str, archive: str | None = None
) -> DataFrame:
    """Write ``pages`` to WARC with deduplicated payloads, then read back and report the records.

    The output path ``archive`` must be a new directory. It defaults to a temporary directory that
    lasts until the Spark application exits.
    """
    archive = archive or f"{scratch_folder(spark)}/archive"
    write_archives(read_table(spark, folder, "pages"), archive)
    return read_archives(spark, archive).select(
        col("fields")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("fields")["refers-to-page-id"].cast("long").alias("refers_to"),
        "error",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from ``benchmark`` items."""
    index = build_temp_index(read_table(spark, folder, "documents"))
    return measure_contamination(index, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hex SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def nearest_embeddings(
    spark: SparkSession, folder: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Find the top ``k`` ``embeddings`` by inner product for each id divisible by ``every``."""
    vectors = read_table(spark, folder, "embeddings")
    return CollisionIndex.build(vectors).search(
        vectors.filter(col("vec_id") % every == 0), k
    )


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credentials in each document. Counts and the digest cover known patterns only."""
    detections = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    base_spans = F.filter("spans", lambda span: span.kind != secret_scan.RANDOM_KIND)
    return _build_span_report(detections, base_spans, list(secret_scan.PATTERNS))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings and report each document's removed word count and output digest."""
    text = coalesce("text", lit(""))
    normalised_text = trim(
        regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a model trained on heuristic labels, and flag rows to keep."""
    docs = read_table(spark, folder, "documents")
    scores = docs.select(
        "doc_id", QualityClassifier.fit(docs).score("text").alias("score")
    )
    return scores.withColumn("keep", col("score") >= MIN_SCORE)


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Predict toxicity probabilities, holding out a quarter of ``labels`` for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, folder, "documents")
    classifier = ToxicityClassifier.fit(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    ).withColumn("predicted", (col("score") >= threshold).cast("int"))


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    return bpe.round_trip(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(
    spark: SparkSession, folder: str, examples: DataFrame | None = None
) -> DataFrame:
    """Report PII in each document. Counts and the digest cover validated pattern matches only."""
    tagger = PersonalDataTagger.fit(
        generate_synthetic_examples(spark) if examples is None else examples
    )
    detections = find_personal_data(read_table(spark, folder, "documents"), tagger)
    base_spans = F.filter("spans", lambda span: ~span.learned)
    return _build_span_report(detections, base_spans, list(personal_patterns.PATTERNS))


JOBS = {
    job.__name__: job
    for job in (
        archived_pages,
        benchmark_contamination,
        near_duplicates,
        nearest_embeddings,
        leaked_secrets,
        repeated_passages,
        quality_scores,
        toxicity_scores,
        token_round_trip,
        personal_data,
    )
}
