from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from chainring.llm import bpe
from chainring.llm.jobs import load_default_vocabulary
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_prose, sample_rows
from tests.support import data_folder

STAGES = dict(corpus_pipeline.STAGES)
# The password is synthetic test data.
TEXT_WITH_SECRET = f"{generate_prose(4, 50)} password=hunter22 end"

# Document IDs each stage should remove when run on the same input.
EXPECTED_REMOVED_IDS = {
    "quality": [901, 902, 903, 906, 5],
    "near_duplicates": [902, 903, 907, 2, None],
    "decontamination": [3],
    "secrets": [],
    "tokens": [],
}


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows(spark, name):
    (benchmark_text,), *_ = sample_rows("benchmark", "text")
    rows = [
        (1, generate_prose(1, 900)),
        (2, f"{generate_prose(1, 900)} more"),
        (None, generate_prose(1, 900)),
        (3, benchmark_text),
    ]
    rows += [
        (4, TEXT_WITH_SECRET),
        (5, "$$$ BUY!! " * 40),
        *(row for row in EDGE_CASE_DOCS if row[0] != 904),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    result_df = STAGES[name](spark, docs_df, data_folder("sf0.01"))
    output_rows = result_df.collect()
    assert Counter(
        [row.doc_id for row in output_rows] + EXPECTED_REMOVED_IDS[name]
    ) == Counter(row[0] for row in rows)
    if name != "tokens":
        assert result_df.dtypes == docs_df.dtypes
        redacted_text = TEXT_WITH_SECRET.replace("password=hunter22", "[SECRET]")
        changed_rows = [
            (row.text, row.n_chars) for row in output_rows if row[:2] not in rows
        ]
        assert changed_rows == [(redacted_text, len(redacted_text))] * (
            name == "secrets"
        )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    assert STAGES[name](spark, documents(spark, []), data_folder("sf0.01")).count() == 0


def test_output_is_deduplicated_decontaminated_and_redacted(spark):
    tokens_df = corpus_pipeline.run(spark, data_folder("sf0.01"))
    text_col = bpe.decode("token_ids", load_default_vocabulary()).cast("string")
    docs = tokens_df.select("doc_id", text_col).collect()
    assert len(docs) > 0.7 * len(sample_rows("documents", "doc_id"))
    assert all(
        doc_id == group_id for doc_id, _, group_id in brute_force.near_duplicates(docs)
    )
    items = sample_rows("benchmark", "item_id", "text")
    assert not any(row[-1] for row in brute_force.contamination(docs, items))
    assert not any(
        brute_force.pattern_spans(text, brute_force.SECRET_PATTERNS) for _, text in docs
    )
    assert any("[SECRET]" in text for _, text in docs)
