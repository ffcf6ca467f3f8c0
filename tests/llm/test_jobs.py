"""Tests for the corpus jobs on sample and empty tables."""

import struct
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from chainring.definitions import get_sql_definition
from chainring.llm import jobs
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpus import sample_rows
from tests.llm.test_bpe import library_encoder
from tests.support import assert_same_rows, data_folder, collect_rows, run_selected_jobs

TABLES = ("documents", "pages", "benchmark", "labels", "embeddings")


def _run_job(job, spark, scale="sf0.01") -> list[tuple]:
    return collect_rows(job(spark, data_folder(scale)))


@pytest.fixture(scope="module")
def docs():
    return sample_rows("documents", "doc_id", "text")


@pytest.mark.parametrize(
    "name", [name for name, job in jobs.JOBS.items() if get_sql_definition(job)]
)
def test_job_matches_sql_definition(spark, name):
    with duckdb.connect() as conn:
        for path in Path(data_folder("sf0.01")).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = conn.sql(get_sql_definition(jobs.JOBS[name])).fetchall()
    assert_same_rows(_run_job(jobs.JOBS[name], spark), expected)


def test_near_duplicates_match_brute_force(spark, docs):
    groups = brute_force.near_duplicates(docs)
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_same_rows(_run_job(jobs.near_duplicates, spark), expected)


@pytest.mark.parametrize(
    ("job", "patterns"),
    [
        (jobs.leaked_secrets, brute_force.SECRET_PATTERNS),
        (jobs.personal_data, brute_force.PERSONAL_PATTERNS),
    ],
)
def test_span_reports_match_brute_force(spark, docs, job, patterns):
    rows = _run_job(job, spark)
    assert_same_rows(
        [row[:-1] for row in rows], brute_force.span_report(docs, patterns)
    )
    assert all(bool(spans) == any(counts) for _, *counts, _, spans in rows)


def test_token_round_trip(spark, docs):
    encode = library_encoder(jobs.load_default_vocabulary())
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text),
        )
        for doc_id, text in docs
    ]
    assert_same_rows(_run_job(jobs.token_round_trip, spark), expected)


def test_nearest_embeddings_meet_recall_target(spark):
    vectors = dict(sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1"))
    queries = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    expected = {
        (query, vec_id)
        for query in queries
        for vec_id, _ in brute_force.nearest(vectors, query, 20)
    }
    actual = {
        (row[0], row[2]) for row in _run_job(jobs.nearest_embeddings, spark, "sf0.1")
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_quality_predictions_agree_with_unseen_labels(spark):
    predictions = {
        doc_id: keep
        for doc_id, _, keep in _run_job(jobs.quality_scores, spark, "sf0.1")
    }
    labels = sample_rows("labels", "doc_id", "quality", scale="sf0.1")
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        is_correct = [
            predictions[doc_id] == label
            for doc_id, quality in labels
            if quality == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_toxicity_meets_recall_targets_on_holdout_set(spark):
    rows = _run_job(jobs.toxicity_scores, spark, "sf0.1")
    assert all(
        is_holdout == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, is_holdout, _, _ in rows
    )
    labels = dict(sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    for label, min_recall in ((1, 0.85), (0, 0.99)):
        is_correct = [
            pred == label
            for doc_id, is_holdout, _, pred in rows
            if is_holdout and labels.get(doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_holdout_labels_do_not_leak_into_toxicity_training(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flip_holdout_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df = jobs.read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flip_holdout_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        jobs.toxicity_scores(spark, str(tmp_path)),
        _run_job(jobs.toxicity_scores, spark),
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for table in TABLES:
        schema = pq.read_schema(f"{data_folder('sf0.001')}/{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return run_selected_jobs(request, jobs.JOBS, spark, str(data_dir))


@pytest.mark.parametrize("name", jobs.JOBS)
def test_runs_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().rows == []
