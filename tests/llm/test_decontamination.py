from random import Random

import pytest

from chainring.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    build_temp_index,
)
from chainring.llm.postings import PositionalIndex
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df


def _make_benchmark_df(spark, items):
    return with_clashing_columns(create_df(spark, "item_id long, text string", items))


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(
    spark, many_tasks, tmp_path, slop
):
    rng = Random(slop)
    texts = [rng.choices("abcd", [8, 4, 2, 1], k=rng.randrange(30)) for _ in range(40)]
    phrases = [
        rng.choices("abcde", [4, 4, 3, 2, 1], k=rng.randint(1, 5)) for _ in range(30)
    ]
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    PositionalIndex.build(docs_df, str(tmp_path / "index"), segment_bytes=100)
    rows = [
        *enumerate(phrases),
        (0, phrases[0]),
        (-1, []),
        (-2, None),
        (-3, ["a", None]),
    ]
    matches_df = PositionalIndex(spark, str(tmp_path / "index")).search(
        create_df(spark, "phrase_id long, terms array<string>", rows),
        slop,
        phrases_per_block=12,
    )
    assert_same_rows(
        matches_df.select("key.doc_id", "phrase_id", "start", "end"),
        [
            (doc_id, phrase_id, *match)
            for doc_id, text in enumerate(texts)
            for phrase_id, phrase in enumerate(phrases)
            for match in brute_force.phrase_matches(text, phrase, slop)
        ],
    )


def test_measures_contamination_of_edge_case_rows(spark):
    item_terms = brute_force.terms(generate_prose(1, 30))
    ngram = " ".join(item_terms[3:16])
    items = [
        (9, " ".join(item_terms)),
        (10, ngram),
        (10, "😀, 中文"),
        (None, generate_prose(907, 40)),
    ]
    items += [(11, None), (12, "?!"), (9, " ".join(item_terms))]
    rows = [
        *EDGE_CASE_DOCS,
        (1, f"{generate_prose(2, 247)} {ngram}"),
        (2, f"{generate_prose(2, 248)} {ngram}"),
        (3, "-".join(item_terms).encode().upper().decode()),
        (4, " ".join(item_terms[:12])),
        (5, " ".join(item_terms[12:24])),
    ]
    expected = brute_force.contamination(rows, items)
    assert {row[0] for row in expected if row[-1]} == {1, 3, 904, 907}
    report_df = measure_contamination(
        build_temp_index(documents(spark, rows)), _make_benchmark_df(spark, items)
    )
    assert_same_rows(report_df.drop("key"), expected)


def test_empty_benchmark_drops_no_rows(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    assert_same_rows(drop_contaminated(docs_df, _make_benchmark_df(spark, [])), docs_df)
