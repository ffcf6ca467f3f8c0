from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from chainring.llm.golay import bucket_keys, decode
from chainring.llm.simhash import (
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from chainring.operators.graphs import connected_components
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_prose
from tests.support import assert_same_rows, create_df


def _flip_bits(value: int, bits) -> int:
    return (value + 2**63 ^ sum(1 << bit for bit in bits)) - 2**63


def test_golay_decodes_to_codeword_within_three_bits():
    assert set(np.bincount(decode(np.arange(2**23, dtype=np.int32)))) == {2048}
    error_masks = [sum(1 << bit for bit in bits) for bits in combinations(range(23), 3)]
    assert set(decode(np.array(error_masks) ^ 0b110001110101)) == {1}


def test_fingerprints_within_four_bits_share_a_bucket_key():
    rng = Random(1)
    for _ in range(3000):
        value = rng.getrandbits(64) - 2**63
        start_bit = rng.randrange(60)
        bit_range = range(start_bit, rng.randint(start_bit + 4, 64))
        bits = rng.sample(bit_range, rng.choice([3, 4, 4]))
        keys, fingerprints = bucket_keys(np.array([value, _flip_bits(value, bits)]))
        assert set(keys[fingerprints == value]) & set(keys[fingerprints != value])
        assert len(keys) <= 2 * 33


@pytest.mark.parametrize(("distance", "bucket_limit"), [(4, 4096), (4, 6), (2, 6)])
def test_connected_components_match_all_pairs_comparison(
    spark, many_tasks, distance, bucket_limit
):
    rng = Random(distance)
    values = [rng.getrandbits(64) - 2**63 for _ in range(20)]
    for _ in range(300):
        parent = rng.choice([values[0], rng.choice(values)])
        values.append(_flip_bits(parent, rng.sample(range(64), rng.randint(1, 6))))
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in set(values)]
    )
    expected = brute_force.hamming_groups(set(values), distance).items()
    assert_same_rows(
        connected_components(
            build_fingerprint_edges(fingerprints_df, distance, bucket_limit)
        ),
        [
            (value, component_id)
            for value, component_id in expected
            if value != component_id
        ],
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 4"):
        build_fingerprint_edges(spark.range(1).toDF("fingerprint"), max_distance=5)


def test_short_text_is_hashed_as_one_shingle_and_tied_bits_are_zero(spark):
    texts_df = create_df(spark, "text string", [("A  b\tC",), ("a b c d e",)])
    hash_cols = [xxhash64(lit(shingle)) for shingle in ("a b c", "a b c d", "b c d e")]
    short_text_hash, first_hash, second_hash = spark.range(1).select(*hash_cols).first()
    assert_same_rows(
        texts_df.select(fingerprint("text")),
        [(short_text_hash,), (first_hash & second_hash,)],
    )


def test_groups_near_duplicates_in_edge_case_rows(spark):
    text = generate_prose(1, 900)
    rows = [
        *EDGE_CASE_DOCS,
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (4, text.replace(" ", "\n")),
    ]
    expected = brute_force.near_duplicates(rows)
    assert [row[2] for row in expected[-4:]] == [3] * 4
    groups = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert_same_rows(
        [(doc_id, value % 2**64, group_id) for doc_id, value, group_id in groups],
        expected,
    )
