"""Near-duplicate detection using SimHash fingerprints bucketed by Golay-code keys.

Fingerprints are deduplicated first, so any number of exact copies becomes one graph node. Distinct
fingerprints in the same bucket are compared, and only the edges needed to connect them are emitted.
Buckets too large for one task are split in ways that preserve every near-duplicate pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from chainring.llm.batches import map_texts, offsets
from chainring.llm.documents import document_key, filter_by_keys, exclude_by_keys
from chainring.llm.golay import MAX_DISTANCE, bucket_keys
from chainring.operators.graphs import connected_components
from chainring.operators.joins import lookup_join, skew_join
from chainring.sources.scratch import materialize, materialize_with_metric

SHINGLE_WORDS = 4
MAX_BUCKET_SIZE = 4096
_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Words are split on ASCII whitespace, and A-Z are lowercased. Each bit is a strict majority vote
    over the XXH64 hashes of all shingles, so a tie gives 0. A text shorter than a shingle is
    treated as one shingle. Null and blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        packed = b"".join(_fingerprint(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(compute_fingerprints, text, "long")


def _assign_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints = bucket_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"bucket": keys, "fingerprint": fingerprints})


def _lsh_bands(max_distance: int) -> Column:
    """Return sub-bucket keys. Near-duplicates share at least one of ``max_distance + 1`` bands."""
    num_bands = max_distance + 1
    masks = [
        sum(1 << bit for bit in range(first_bit, 63, num_bands))
        for first_bit in range(num_bands)
    ]
    bands = [(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    return array(*[xxhash64("bucket", *band) for band in bands])


def _tile_pairs(max_bucket_size: int) -> Column:
    """Bound bucket size by hash-partitioning members into tiles, with one bucket per tile pair."""
    num_tiles = ceil(2 * col("count") / max_bucket_size)
    tile = pmod(xxhash64("fingerprint"), num_tiles)
    other_tiles = array_remove(sequence(lit(0), num_tiles - 1), tile)
    return transform(
        other_tiles,
        lambda other: xxhash64("bucket", least(tile, other), greatest(tile, other)),
    )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair in ``a`` and ``b`` in place, with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _verify_and_link_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and link each to the minimum of its component."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(offsets(bucket_sizes)[1:], bucket_sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        positions = np.arange(len(members))
        for step in range(1, bucket_sizes.max(initial=0)):
            positions = positions[positions + step < bucket_ends[positions]]
            differing_bits = (members[positions] ^ members[positions + step]).view(
                np.uint64
            )
            matches = positions[np.bitwise_count(differing_bits) <= max_distance]
            _union_sets(roots, node_indices[matches], node_indices[matches + step])
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` that span the near-duplicate graph of distinct fingerprints.

    ``max_bucket_size`` is an approximate limit on the fingerprints compared in one bucket. It does
    not affect the connected components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Golay keys cover distances from 0 to {MAX_DISTANCE}")
    members = fingerprints.select("fingerprint").mapInArrow(
        _assign_bucket_keys, "bucket long, fingerprint long"
    )
    for sub_buckets in (_lsh_bands(max_distance), _tile_pairs(max_bucket_size)):
        oversized = (
            members.groupBy("bucket").count().filter(col("count") > max_bucket_size)
        )
        oversized, num_oversized = materialize_with_metric(oversized, count("*"))
        if not num_oversized:
            break
        buckets = when(col("count").isNull(), array("bucket")).otherwise(sub_buckets)
        members = skew_join(members, oversized, "bucket", "left").select(
            explode(buckets).alias("bucket"), "fingerprint"
        )
    return (
        members.repartition("bucket")
        .groupBy("bucket")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .mapInArrow(
            partial(_verify_and_link_candidates, max_distance=max_distance),
            "a long, b long",
        )
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative's key (``leader``)."""
    doc_fingerprints = materialize(
        docs.select(
            document_key(docs), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("key.doc_id").alias("nameless"), "key")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    )
    grouped = distinct_fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint", "first", coalesce("component", "fingerprint").alias("component")
    )
    representatives = grouped.groupBy("component").agg(
        F.min("first").key.alias("leader")
    )
    representative_lookup = skew_join(grouped, representatives, "component").select(
        "fingerprint", "leader"
    )
    return lookup_join(
        doc_fingerprints, representative_lookup, "fingerprint", spread_by="key"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest id in the document's connected component.

    Null and blank texts have fingerprint 0 and are linked like any other. Rows with a null id also
    form links; ``component_id`` is null only if every id in the component is null. Duplicate rows
    are preserved and other columns are ignored. Empty input returns no rows.
    """
    return _with_representatives(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the
    text, and arbitrarily among rows with the same id and text.
    """
    rows = _with_representatives(docs, shingle_words, max_distance)
    key_counts = rows.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter(~col("leads") | (col("count") > 1)))
    deduped_representatives = filter_by_keys(
        docs, duplicate_keys.filter("leads")
    ).dropDuplicates(["doc_id", "text"])
    return exclude_by_keys(docs, duplicate_keys).union(deduped_representatives)
