from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chainring.llm import bpe
from chainring.llm.jobs import load_default_vocabulary
from tests.llm.corpus import EDGE_CASE_DOCS, documents
from tests.support import assert_same_rows, create_df

BYTES = {bytes([byte]): byte for byte in range(256)}


def library_encoder(vocabulary: bpe.Vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("expected", special_tokens={}, **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return library_encoder(vocabulary)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("the an'sl 1²\n\t\x1c\x85\xa0=-.éß中😀"), min_size=1))
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    ids = bpe.encode_shard([text.encode() for text in texts], vocabulary)
    assert ids.to_pylist() == list(map(expected_ids, texts))


def test_pretokenization_matches_tiktoken_across_code_points():
    # These merges reveal whether a character shares a pre-token with a following letter, digit or "!".
    probes = [
        bytes([byte]) + suffix for byte in range(256) for suffix in (b"a", b"1", b"!")
    ]
    vocabulary = bpe.Vocabulary(
        BYTES | {token: rank for rank, token in enumerate(probes, 256)}
    )
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    text = "".join("{0}a{0}1{0}!".format(chr(code_point)) for code_point in code_points)
    (ids,) = bpe.encode_shard([text.encode()], vocabulary)
    assert np.array_equal(ids.values, library_encoder(vocabulary)(text))


@pytest.mark.parametrize("seed", range(25))
def test_encoding_matches_tiktoken_with_random_merge_ranks(seed):
    rng = Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30)
    )
    vocabulary = bpe.Vocabulary(
        BYTES | {token: rank for rank, token in enumerate(tokens, 256)}
    )
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(100)]
    ids = bpe.encode_shard([text.encode() for text in texts], vocabulary)
    assert ids.to_pylist() == list(map(library_encoder(vocabulary), texts))


def test_encodes_and_decodes_edge_case_rows(spark, vocabulary, expected_ids):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "<|endoftext|>"),
        (2, "=" * 20_001),
        (3, " " * 9_999 + "x"),
    ]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, shard_bytes=10_000)
    decoded_df = encoded_df.withColumn(
        "text", bpe.decode("token_ids", vocabulary).cast("string")
    )
    assert_same_rows(
        decoded_df,
        [(doc_id, expected_ids(text or ""), text or "") for doc_id, text in rows],
    )


def test_invalid_utf8_bytes_round_trip(vocabulary):
    (ids,) = bpe.encode_shard([b"ok \xff\xc3 ok"], vocabulary)
    assert (
        b"".join(vocabulary.spellings().take(ids.values).to_pylist())
        == b"ok \xff\xc3 ok"
    )


def test_unknown_and_null_ids_decode_to_null(spark):
    vocabulary = bpe.Vocabulary(BYTES | {b"ab": 300})
    rows = [([300, 99],), ([],), (None,), ([299],), ([301],), ([-1],), ([97, None],)]
    ids_df = create_df(spark, "ids array<int>", rows)
    assert_same_rows(
        ids_df.select(bpe.decode("ids", vocabulary)),
        [(b"abc",), (b"",), *[(None,)] * 5],
    )


def test_round_trip_packs_token_ids(spark):
    vocabulary = bpe.Vocabulary(BYTES | {b"ab": 300})
    assert_same_rows(
        bpe.round_trip(documents(spark, [(1, "abc"), (None, None)]), vocabulary),
        [(1, b"abc", b"\x2c\1\0\0\x63\0\0\0"), (None, b"", b"")],
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
