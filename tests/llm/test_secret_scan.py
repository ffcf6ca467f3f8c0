"""Tests for secret detection and redaction. All keys and passwords are synthetic test data."""

from math import erfc, sqrt
from random import Random
from string import ascii_letters

import pytest

from chainring.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    find_random_tokens,
    filter_not_rejected,
)
from chainring.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents
from tests.support import assert_same_rows, create_df

HEX_SECRET = "3f9a1c7be20d48f6a5c3917e0b"
BASE62_KEY = "".join(Random(1).choices(ENCODINGS["base62"], k=30))
PATTERNED = [
    "q7Zr2LxV9bN4tKw8HcY1sDf6GjP3mA",  # Every third character is a lowercase letter.
    "getUserAccountById2Handler",
    "internationalization2024version",
    "aaaaaaaaaa1111111111",
    "A1zA1zA1zA1zA1zA1zA1zA1zA1zA1z",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "docs/release-notes/version-2/index",
]
TEXTS = [
    f'😀é Token = "{HEX_SECRET}" and AKIA{"A1" * 8} or AKIA{"A" * 15}',
    "token=token:abcdefg secret: 12345 PASSWD'='123456 apikey:a.b=c+d",
    f"{HEX_SECRET[:23]} {HEX_SECRET[:24]}\n{HEX_SECRET.upper()[:19]}",
    f"bare {BASE62_KEY} twice {BASE62_KEY}, {' '.join(PATTERNED)}",
    f"é {HEX_SECRET} " * 3000,
]


def test_finds_secret_spans_in_edge_case_rows(spark, many_tasks):
    rows = [*EDGE_CASE_DOCS, *enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[1])]
    random_token_spans = {
        2: [("random", 0, 23)],
        3: [("random", 5, 35), ("random", 42, 72)],
    }

    def build_expected_row(doc_id, text):
        pattern_spans = brute_force.pattern_spans(text, brute_force.SECRET_PATTERNS)
        return doc_id, sorted(
            pattern_spans + random_token_spans.get(doc_id, []), key=lambda span: span[1]
        )

    result = find_secrets(documents(spark, rows)).collect()
    assert_same_rows(
        [(doc_id, list(map(tuple, spans))) for doc_id, spans in result],
        [build_expected_row(*row) for row in rows],
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    redactions = {
        TEXTS[0]: f'😀é #" and # or AKIA{"A" * 15}',
        TEXTS[4]: "é # " * 3000,
        HEX_SECRET: "#",
        "😀" * 512 + HEX_SECRET: "😀" * 512 + "#",
        "nothing": "nothing",
        None: None,
    }
    assert_same_rows(
        redact_secrets(documents(spark, list(enumerate(redactions))), marker="#"),
        documents(spark, list(enumerate(redactions.values()))),
    )


def test_redacts_keys_in_paths_and_keys_without_digits(spark):
    # Synthetic keys: base64 and base64url keys containing a separator, and one with no digits.
    base64_key, base64url_key = (
        BASE62_KEY[:15] + separator + BASE62_KEY[15:] for separator in "+-"
    )
    alphabetic_key = "".join(Random(2).choices(ascii_letters, k=20))
    clean_text = "internationalization getUserAccountHandler my_docs/release-notes/version-2/index"
    redactions = {
        f"😀 api/v2-x/y_{BASE62_KEY}-a/b twice a-b/{BASE62_KEY}": "😀 api/v2-x/#/b twice a-#",
        f"api-v2/{BASE62_KEY}": "api-#",
        f"key_{base64_key}_old": "key_#_old",
        f"key_{base64_key}_{base64_key}": "key_#",  # The span between the "+" signs is base64url and overlaps both keys.
        f"api/{base64url_key}/get": "api/#/get",
        f"api/{base64url_key}/list": "api/#",  # The 20 characters after the "-" could be a base64 key.
        f"bare {alphabetic_key}.": "bare #.",
        clean_text: clean_text,
    }
    assert_same_rows(
        redact_secrets(documents(spark, list(enumerate(redactions))), marker="#"),
        documents(spark, list(enumerate(redactions.values()))),
    )


def test_randomness_p_values_match_worked_example(spark):
    tokens_df = create_df(
        spark, "token string", [("0f" * 13,), ("no encoding",), ("a",), (None,)]
    )
    (row,) = run_randomness_tests(tokens_df).collect()
    p_uniformity, p_classes, p_runs, p_serial = row.p_values
    assert row.encoding == "hex" and p_uniformity < 1e-6
    assert p_classes == pytest.approx(
        erfc(sqrt((3.25**2 / 16.25 + 3.25**2 / 9.75) / 2)), abs=0.01
    )
    assert p_runs == pytest.approx(erfc((25 - 11.719) / sqrt(2 * 6.929)), rel=0.01)
    assert p_serial == pytest.approx(erfc(5 * 7.5**2 / 21.25 / sqrt(2)), rel=0.2)
    assert row.p == pytest.approx(4 * p_serial)


def test_detects_random_tokens_across_encodings_and_lengths_with_few_false_positives(
    spark,
):
    rng = Random(5)
    random_tokens = {
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ENCODINGS.values()
        for length in (24, 40, 300) * 15
    }
    tokens_df = create_df(
        spark, "token string", [(token,) for token in (*random_tokens, *PATTERNED)]
    )
    detected = {row.token for row in find_random_tokens(tokens_df, 0.05).collect()}
    assert len(detected & random_tokens) >= 0.98 * len(random_tokens) and len(
        detected - random_tokens
    ) <= 0.01 * len(detected)


def test_most_identifiers_are_rejected_as_non_random(spark):
    rng = Random(6)
    words = "get user account handler parse request buffer index count".split()
    identifiers = {
        separator.join(map(convert_case, rng.sample(words, 5)))
        + str(rng.randrange(300))
        for separator, convert_case in [
            ("", str.title),
            ("_", str.lower),
            ("/", str.lower),
        ]
        * 60
    }
    detected_df = find_random_tokens(
        create_df(spark, "token string", [(name,) for name in identifiers]), 0.05
    )
    assert detected_df.count() <= 0.05 * len(identifiers)


def test_rejection_uses_step_up_procedure_per_length_bucket(spark):
    short_rows = [(f"s{n}", "hex", p) for n, p in enumerate([0.02, 0.02, 0.03, 0.9])]
    long_rows = [(f"long{n}", "hex", p) for n, p in enumerate([0.02, 0.5, 0.6, 0.9])]
    p_values_df = create_df(
        spark, "token string, encoding string, p double", short_rows + long_rows
    )
    assert_same_rows(filter_not_rejected(p_values_df, 0.05), short_rows[3:] + long_rows)
