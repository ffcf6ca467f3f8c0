from itertools import product
from random import Random

import pytest

from chainring.llm import repeats
from chainring.llm.factoring import CURRENT_BLOCK, find_long_factors
from chainring.llm.repeats import deduplicate_substrings
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_prose
from tests.support import assert_same_rows


def _to_result_tuples(rows) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, row.n_removed, brute_force.words(row.text))
        for row in rows
    ]


def _generate_random_docs(
    seed: int, vocabulary: str, docs: int, longest: int
) -> list[tuple]:
    rng = Random(seed)
    texts = []
    for _ in range(docs):
        copied_words = rng.choice([[], *texts])[rng.randrange(longest // 2) :]
        texts.append(
            (copied_words[: longest // 2] + rng.choices(vocabulary, k=longest))[
                :longest
            ]
        )
    return [
        (doc_id, " ".join(text[: rng.randrange(longest)]))
        for doc_id, text in enumerate(texts)
    ]


def test_finds_repeat_spanning_two_greedy_factors():
    factors = find_long_factors("abcdefzzzzzz", ["xabcd", "cdefx"], range(9), window=4)
    assert list(factors) == [
        (0, 4, (0, 1)),
        (2, 6, (1, 0)),
        (7, 12, (CURRENT_BLOCK, 6)),
    ]


@pytest.mark.parametrize(
    ("vocabulary", "window", "block"), [("ab", 10, 7), ("abc", 20, 128)]
)
def test_deduplication_is_exact_despite_false_positive_seeds(
    spark, many_tasks, vocabulary, window, block
):
    rows = _generate_random_docs(window, vocabulary, docs=40, longest=300)
    result = deduplicate_substrings(
        documents(spark, rows[::-1]), window, block
    ).collect()
    assert_same_rows(
        _to_result_tuples(result), brute_force.without_repeats(rows, window)
    )
    words = {doc_id: text.split() for doc_id, text in rows}
    for row in result:
        for start, end, source_id, source_start in row.factors:
            assert (source_id, source_start) < (
                row.doc_id,
                start,
            ) and end - start >= window
            assert (
                words[row.doc_id][start:end]
                == words[source_id][source_start : source_start + end - start]
            )


def test_keeps_first_occurrence_of_periodic_repeat_near_block_boundary(spark):
    cases = product(range(20, 33), ["a b", "a b c", "a b c d e"])
    rows = [
        (
            doc_id,
            " ".join(
                f"{word}-{doc_id}"
                for word in [*range(prefix_length), *phrase.split() * 20]
            ),
        )
        for doc_id, (prefix_length, phrase) in enumerate(cases)
    ]
    result = deduplicate_substrings(documents(spark, rows), block_words=32).collect()
    assert_same_rows(_to_result_tuples(result), brute_force.without_repeats(rows))


def test_hash_collisions_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(
        repeats, "xxh64_intdigest", lambda data: 2 * int(data[2:].hex(), 16)
    )
    rows = _generate_random_docs(1, "ab", docs=8, longest=12)
    result = deduplicate_substrings(documents(spark, rows), window_words=4).collect()
    assert_same_rows(_to_result_tuples(result), brute_force.without_repeats(rows, 4))


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    passage = generate_prose(1, 20)
    short_passage = " ".join(passage.split()[:19])
    rows = [
        (1, passage),
        (2, f" Head\n\n{passage}\ttail\n"),
        (3, short_passage),
        (4, "la " * 3000),
    ]
    distinct_rows = [*rows, *dict.fromkeys(EDGE_CASE_DOCS), (None, passage)]
    expected = brute_force.without_repeats(distinct_rows)
    result = deduplicate_substrings(
        documents(spark, [*EDGE_CASE_DOCS, (None, passage), *rows])
    ).collect()
    assert_same_rows(
        _to_result_tuples(result), expected + [row for row in expected if row[0] == 907]
    )
    texts = {row.doc_id: row.text for row in result}
    assert [texts[doc_id] for doc_id in (2, 3, 4, 901, 902)] == [
        " Head\n\ntail\n",
        short_passage,
        "la ",
        None,
        "",
    ]
