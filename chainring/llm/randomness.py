"""Distinguish random tokens from words and identifiers using only Spark built-in functions.

A generated key is sampled uniformly from its encoding's alphabet. Statistical tests detect
deviations in character frequencies, character class frequencies, runs of one class, and serial
correlation. Their p-values are combined, and the Benjamini-Hochberg procedure rejects non-random
tokens. The tests have low power on short tokens and high power on long ones, so the procedure runs
separately for each encoding and length band.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import accumulate, groupby
from math import pi, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    broadcast,
    cbrt,
    ceil,
    coalesce,
    col,
    element_at,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    position,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from chainring.llm.expressions import let
from chainring.sources.scratch import materialize

# Encodings and their alphabets, smallest first. A token is assigned the first encoding it matches.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "lower_base32": "234567" + ascii_lowercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# The chi-squared test pools adjacent characters until each bin has this expected count.
_MIN_EXPECTED_COUNT = 4
# Benjamini-Hochberg thresholds come from a histogram with this many bins to avoid sorting p-values.
_LEVELS = 1000
# Abramowitz and Stegun 26.2.17, the upper tail of the normal distribution; highest power first.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530)


def _normal_upper_tail(z_score: Column) -> Column:
    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        series = reduce(
            lambda acc, coeff: (acc + coeff) * t, _TAIL_COEFFICIENTS, lit(0.0)
        )
        tail_prob = series * exp(-z * z / 2) / sqrt(2 * pi)
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, approximate_tail)


def _character_class_edges(alphabet: str) -> list[int]:
    """Return the boundaries between the alphabet's uppercase, lowercase and other characters."""
    classes = groupby(
        alphabet, lambda character: (character.isupper(), character.islower())
    )
    return [0, *accumulate(len(list(members)) for _, members in classes)]


def _equal_width_bin_edges(length: Column, radix: Column) -> Column:
    """Return edges splitting the alphabet into as many bins as the token length supports."""
    n_bins = greatest(least(floor(length / _MIN_EXPECTED_COUNT), radix), lit(2))
    return transform(sequence(lit(0), n_bins), lambda i: ceil(i * radix / n_bins))


def _sum_adjacent_pairs(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    return aggregate(
        sequence(lit(1), size(values) - 1),
        lit(0.0),
        lambda acc, i: acc + pair_fn(values[i - 1], values[i]),
    )


def _to_alphabet_indices(token: Column, alphabet: Column) -> Column:
    """Map characters to alphabet indices, working on bytes to limit memory use on huge tokens."""

    def lookup_indices(token_bytes: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(token_bytes)),
            lambda pos: position(
                substring(token_bytes, pos, 1).cast("string"), alphabet
            )
            - 1,
        )

    return let(token.cast("binary"), lookup_indices)


def uniformity_test(symbols: Column, edges: Column, radix: Column) -> Column:
    """Return the chi-squared p-value (Wilson-Hilferty approximation) for the given bin edges."""

    def chi_squared_term(low: Column, high: Column) -> Column:
        observed = size(
            F.filter(symbols, lambda symbol: (symbol >= low) & (symbol < high))
        )
        expected = (high - low) / radix * size(symbols)
        return (observed - expected) ** 2 / expected

    def compute_z_score(bin_edges: Column) -> Column:
        dof = size(bin_edges) - 2
        cube_root = cbrt(_sum_adjacent_pairs(bin_edges, chi_squared_term) / dof)
        variance = 2 / (9 * dof)
        return (cube_root - 1 + variance) / F.sqrt(variance)

    return _normal_upper_tail(let(edges, compute_z_score))


def runs_test(symbols: Column, threshold: Column, radix: Column) -> Column:
    """Return the two-sided p-value for the number of runs on either side of ``threshold``."""
    transitions = _sum_adjacent_pairs(
        symbols, lambda a, b: ((a < threshold) != (b < threshold)).cast("int")
    )
    n_pairs = size(symbols) - 1
    transition_prob = 2 * threshold / radix * (1 - threshold / radix)
    variance = n_pairs * transition_prob * (1 - transition_prob) + (
        n_pairs - 1
    ) * transition_prob * (1 - 2 * transition_prob)
    return 2 * _normal_upper_tail(
        F.abs(transitions - n_pairs * transition_prob) / F.sqrt(variance)
    )


def serial_correlation_test(symbols: Column, radix: Column) -> Column:
    """Return the two-sided p-value for the lag-1 autocorrelation of ``symbols``."""
    mean = (radix - 1) / 2
    variance = (radix * radix - 1) / 12
    products = _sum_adjacent_pairs(symbols, lambda a, b: (a - mean) * (b - mean))
    return 2 * _normal_upper_tail(
        F.abs(products) / variance / F.sqrt(size(symbols) - 1)
    )


def _simes_p_value(p_values: Column) -> Column:
    """Combine p-values with Simes' method, which allows for these tests' positive dependence."""
    scaled_by_rank = transform(sort_array(p_values), lambda p, i: p / (i + 1))
    return size(p_values) * array_min(scaled_by_rank)


def run_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Return each ``token`` with its ``encoding``, the four tests' ``p_values`` and combined ``p``.

    Tokens that are null, shorter than two characters or in no known encoding are dropped.
    """
    encoding_matches = [
        when(
            col("token").rlike(rf"\A[{alphabet}]{{2,}}+\z"),
            struct(
                lit(name).alias("encoding"),
                lit(alphabet).alias("alphabet"),
                lit(_character_class_edges(alphabet)).alias("class_edges"),
            ),
        )
        for name, alphabet in ENCODINGS.items()
    ]
    alphabet = col("alphabet")
    radix = F.length("alphabet")
    class_edges = col("class_edges")
    p_values = let(
        _to_alphabet_indices(col("token"), alphabet),
        lambda symbols: array(
            uniformity_test(
                symbols, _equal_width_bin_edges(size(symbols), radix), radix
            ),
            uniformity_test(symbols, class_edges, radix),
            runs_test(symbols, element_at(class_edges, -2), radix),
            serial_correlation_test(symbols, radix),
        ),
    )
    return (
        tokens.select(
            "token", inline(array_compact(array(coalesce(*encoding_matches))))
        )
        .select("token", "encoding", p_values.alias("p_values"))
        .withColumn("p", _simes_p_value(col("p_values")))
    )


def filter_not_rejected(
    test_results: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Keep rows whose ``p`` the Benjamini-Hochberg procedure does not reject within their family.

    A family is the tokens of one ``encoding`` with lengths between consecutive powers of two. The
    expected fraction of rejected tokens that are truly random is at most ``false_discovery_rate``.
    """
    family_cols = ["encoding", "length_band"]
    level = ceil(col("p") / false_discovery_rate * _LEVELS)
    binned = test_results.withColumns(
        {
            "length_band": F.length(F.bin(F.length("token"))),
            "level": least(greatest(level, lit(1)), lit(_LEVELS + 1)),
        }
    )
    window = Window.partitionBy(*family_cols)
    cumulative_count = F.sum("count").over(window.orderBy("level"))
    family_size = F.sum("count").over(window)
    cutoffs = (
        binned.groupBy(*family_cols, "level")
        .count()
        .withColumn("holds", cumulative_count * _LEVELS >= col("level") * family_size)
        .groupBy(*family_cols)
        .agg(F.max(when(col("holds"), col("level")).otherwise(0)).alias("cutoff"))
    )
    # Safe to broadcast: there are at most 31 length bands for each of the nine encodings.
    with_cutoffs = binned.join(broadcast(cutoffs), family_cols)
    return with_cutoffs.filter(col("level") > col("cutoff")).select(
        *test_results.columns
    )


def find_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Deduplicate ``token`` values and return those that pass the randomness tests."""
    test_results = materialize(run_randomness_tests(tokens.select("token").distinct()))
    return filter_not_rejected(test_results, false_discovery_rate)
