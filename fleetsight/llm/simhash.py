"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance `k` are split into `k // 2 + 1` segments, at least one
segment differs in at most one bit. Each segment is therefore indexed as is, plus once per bit with
that bit as a wildcard. Fingerprints that share a variant are joined and verified. For `k = 3` this
gives join keys of 31 or 32 bits, compared with 16 bits for the standard `k + 1` segment method.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    from_json,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fleetsight.llm.columns import doc_id, unique_column_name, sanitize_text
from fleetsight.llm.tasks import Columns, map_batches
from fleetsight.operators.frames import union_by_name
from fleetsight.operators.graph import connected_components
from fleetsight.sources.workspace import stage

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_VARIANT_MAP_SCHEMA = (
    "map<string, array<struct<compared: bigint, wildcard: bigint, still_free: bigint>>>"
)


class _SignatureVariant(NamedTuple):
    """Bitmasks that define one signature. `free` marks the bits not yet known to match."""

    free: int
    compared: int
    wildcard: int
    still_free: int


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and a 64-bit SimHash `fingerprint` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. A text shorter than one shingle is
    treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return map_batches(
        documents.select(doc_id(), sanitize_text()),
        partial(_fingerprint_batch, shingle_words),
        "doc_id bigint, fingerprint bigint",
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `fingerprint` and `component_id` for each row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Fingerprints are deduplicated
    before the search, so a group of exact duplicates costs the same as one document.

    Null and empty texts form one group. Duplicate rows are all returned. `component_id` is null
    only if every id in the group is null. Other columns are ignored. Texts are never truncated, and
    empty input returns an empty result.
    """
    fingerprints_df = stage(compute_fingerprints(documents, shingle_words))
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = connected_components(
        find_near_duplicate_pairs(distinct_df, max_distance)
    )
    linked_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint"
    )
    component_ids_df = stage(
        linked_df.groupBy("component").agg(F.min("first_id").alias("first_id"))
    )
    vertex_labels_df = components_df.join(component_ids_df, "component").select(
        "vertex", "first_id"
    )
    groups_df = (
        distinct_df.union(vertex_labels_df)
        .groupBy("fingerprint")
        .agg(F.min("first_id"))
    )
    return fingerprints_df.join(
        stage(groups_df.toDF("fingerprint", "component_id")), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Rows that share an id, including null, are treated as one document,
    and only one of them is kept.
    """
    groups_df = find_near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_ids_df = groups_df.filter(
        col("doc_id").eqNullSafe(col("component_id"))
    ).select("doc_id")
    # A struct key makes the join null-safe and lets it share one shuffle with dropDuplicates.
    key_col = unique_column_name(documents, "key")
    return (
        documents.withColumn(key_col, struct(doc_id()))
        .join(
            canonical_ids_df.select(struct("doc_id").alias(key_col)),
            key_col,
            "left_semi",
        )
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = 3, max_partners: int = 256
) -> DataFrame:
    """Return `source` and `target` for all `fingerprint` pairs within `max_distance` bits.

    Fingerprints must be distinct. A pair may be returned more than once. A signature bucket is
    self-joined only if that costs at most `max_partners` comparisons per member. Oversized buckets
    are recursively re-indexed on the bits their signature did not cover, so no pair is missed.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    num_segments = max_distance // 2 + 1
    free_masks = {(1 << _FINGERPRINT_BITS) - 1}
    pending_df = fingerprints_df.select(
        "fingerprint", lit(0).alias("bucket"), lit(-1).alias("free")
    )
    pair_dfs = []
    while True:
        variants = [
            variant
            for mask in sorted(free_masks)
            for variant in _generate_variants(mask, num_segments)
        ]
        free_masks = {variant.still_free for variant in variants}
        candidates_df = _filter_candidate_signatures(
            _build_signatures(pending_df, variants)
        )
        # With almost no free bits left, a bucket of distinct fingerprints cannot be large.
        can_split = min(map(int.bit_count, free_masks)) >= num_segments
        is_oversized = (col("partners") > max_partners) & lit(can_split)
        pair_dfs.append(
            _verify_candidate_pairs(candidates_df.filter(~is_oversized), max_distance)
        )
        pending_df = candidates_df.filter(is_oversized)
        if pending_df.isEmpty():
            return union_by_name(pair_dfs)


def _fingerprint_batch(shingle_words: int, slab: pa.RecordBatch) -> Columns:
    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
            np.uint64,
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    packed = b"".join(
        map(compute_simhash, slab["text"].cast(pa.large_binary()).to_pylist())
    )
    return {"doc_id": slab["doc_id"], "fingerprint": np.frombuffer(packed, np.int64)}


def _generate_variants(
    free_mask: int, num_segments: int
) -> Iterable[_SignatureVariant]:
    bits = [
        1 << position
        for position in range(_FINGERPRINT_BITS)
        if free_mask >> position & 1
    ]
    for i in range(num_segments):
        segment_bits = bits[
            i * len(bits) // num_segments : (i + 1) * len(bits) // num_segments
        ]
        for wildcard in (0, *segment_bits):
            yield _SignatureVariant(
                free_mask,
                sum(segment_bits) - wildcard,
                wildcard,
                free_mask - sum(segment_bits),
            )


def _build_signatures(
    fingerprints_df: DataFrame, variants: list[_SignatureVariant]
) -> DataFrame:
    """Return one row per fingerprint and variant.

    `side` is the value of the wildcard bit, or null if the variant has no wildcard.
    """
    variants_by_mask = defaultdict(list)
    for masks in np.array(variants, np.uint64).view(np.int64).tolist():
        variants_by_mask[masks[0]].append(_SignatureVariant(*masks)._asdict())
    variant_map = from_json(lit(json.dumps(variants_by_mask)), _VARIANT_MAP_SCHEMA)
    fingerprint = col("fingerprint")
    compared = col("compared")
    wildcard = col("wildcard")
    # The input is small but explodes into many signatures, so repartition first for parallelism.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        fingerprints_df.repartition(num_partitions, fingerprint)
        .select(fingerprint, "bucket", inline(variant_map[col("free").cast("string")]))
        .select(
            fingerprint,
            xxhash64(
                "bucket", compared, wildcard, fingerprint.bitwiseAND(compared)
            ).alias("bucket"),
            when(wildcard != 0, fingerprint.bitwiseAND(wildcard) != 0).alias("side"),
            col("still_free").alias("free"),
        )
    )


def _filter_candidate_signatures(signatures_df: DataFrame) -> DataFrame:
    """Keep signatures whose bucket has a candidate pair. `partners` is the smaller side's size."""
    side_counts = [
        count_if(~col("side").eqNullSafe(excluded_side))
        for excluded_side in (True, False)
    ]
    buckets_df = (
        signatures_df.groupBy("bucket")
        .agg(count("*").alias("members"), least(*side_counts).alias("partners"))
        .filter((col("members") > 1) & (col("partners") > 0))
        .drop("members")
    )
    return stage(signatures_df.join(stage(buckets_df), "bucket"))


def _verify_candidate_pairs(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Self-join each bucket and keep the pairs within `max_distance` bits.

    Fingerprints with the same wildcard bit also share the variant without a wildcard, so they are
    compared only in that variant's bucket.
    """

    def select_side(excluded_side: bool, alias: str) -> DataFrame:
        side_df = candidates_df.filter(~col("side").eqNullSafe(excluded_side))
        return side_df.select("bucket", col("fingerprint").alias(alias), "side")

    source, target = col("source"), col("target")
    return (
        select_side(True, "source")
        .join(select_side(False, "target").drop("side"), "bucket")
        .filter(col("side").isNotNull() | (source < target))
        .filter(bit_count(source.bitwiseXOR(target)) <= max_distance)
        .select(source, target)
    )
