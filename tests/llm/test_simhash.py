"""Tests for SimHash fingerprints and near-duplicate groups against brute-force results."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from fleetsight.llm import queries
from fleetsight.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_random_text,
    sample,
    table,
    add_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_sample_matches_brute_force(spark, sample_dir):
    rows = sample(sample_dir, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if hamming_distance(fingerprints[left_id], fingerprints[right_id]) <= 3:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in fingerprints
    ]
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "max_distance, max_partners", [(3, 256), (3, 6), (1, 256), (4, 40)]
)
def test_finds_all_pairs_in_skewed_buckets(spark, max_distance, max_partners):
    rng = random.Random(max_distance)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(150)
    )
    fingerprints = sorted({(base_fingerprint ^ mask) - 2**63 for mask in flip_masks})
    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    actual = find_near_duplicate_pairs(
        fingerprints_df, max_distance, max_partners
    ).collect()
    assert {tuple(sorted(pair)) for pair in actual} == {
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }


def test_edge_case_rows(spark):
    long_text = generate_random_text(1, 70_000)
    rows = [(5, None), (4, " \n"), (3, "ÉA b"), (3, "ÉA b")]
    rows += [(2, long_text), (1, f"{long_text} x"), (None, "z")]
    corpus_df = add_conflicting_columns(
        table(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    groups = find_near_duplicate_groups(corpus_df).orderBy("doc_id").collect()
    assert [row.component_id for row in groups] == [None, 1, 1, 3, 3, 4, 4]
    assert {row.fingerprint % 2**64 for row in groups} == {
        reference_fingerprint(t) for _, t in rows
    }
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        1,
        3,
        4,
    ]
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
