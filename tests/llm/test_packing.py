"""Tests for best-fit sequence packing under per-source and duplicate-cluster constraints."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from fleetsight.llm import queries
from fleetsight.llm.packing import best_fit, pack_documents, pack_sequences
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, table, add_conflicting_columns

SIZES_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster_id bigint"


def assert_valid_packing(
    placements, lengths: dict[int, int], capacity: int, max_per_source: int
) -> float:
    """Assert that the packing constraints hold and every token is placed exactly once.

    Returns the mean fraction of sequence capacity used.
    """
    sequences = defaultdict(list)
    placed_tokens = Counter()
    for chunk in sorted(placements, key=lambda chunk: chunk.first_token):
        assert chunk.first_token == placed_tokens[chunk.doc_id]
        placed_tokens[chunk.doc_id] += chunk.n_tokens
        sequences[chunk.sequence_id].append(chunk)
    assert dict(placed_tokens) == lengths
    for chunks in sequences.values():
        used_tokens = 0
        for chunk in sorted(chunks, key=lambda chunk: (chunk.position, chunk.n_tokens)):
            assert chunk.position == used_tokens
            used_tokens += chunk.n_tokens
        assert used_tokens <= capacity
        assert len({chunk.cluster_id for chunk in chunks}) == len(chunks)
        assert max(Counter(chunk.source for chunk in chunks).values()) <= max_per_source
    return sum(lengths.values()) / capacity / len(sequences)


BITS_STRATEGY = st.sampled_from([0, 1, 2, 4])


@given(
    st.lists(st.tuples(st.integers(0, 10), BITS_STRATEGY, BITS_STRATEGY), max_size=40),
    st.integers(1, 3),
)
def test_best_fit_selects_fullest_compatible_bin(chunks, max_per_source):
    bins = defaultdict(list)
    for (length, source, cluster), placement in zip(
        chunks, best_fit(chunks, 10, max_per_source)
    ):
        candidates = [
            (-used_tokens, bin_id)
            for bin_id, bin_chunks in bins.items()
            if (used_tokens := sum(chunk[0] for chunk in bin_chunks)) + length <= 10
            and not (
                source
                and sum(chunk[1] == source for chunk in bin_chunks) >= max_per_source
            )
            and not (cluster and any(chunk[2] == cluster for chunk in bin_chunks))
        ]
        neg_used_tokens, bin_id = min(candidates, default=(0, len(bins)))
        assert placement == (bin_id, -neg_used_tokens)
        bins[bin_id].append((length, source, cluster))


def test_sample_is_packed_with_high_utilization(spark, sample_dir):
    lengths = {
        row[0]: row.n_tokens
        for row in queries.document_tokens(spark, sample_dir).collect()
    }
    placements = queries.packed_sequences(spark, sample_dir).collect()
    assert assert_valid_packing(placements, lengths, 2048, 4) > 0.99


def test_skewed_source_and_cluster_are_distributed_across_shards(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.randrange(150), f"s{n % 7 if n % 3 else 0}", 0 if n % 3 == 1 else n)
        for n in range(3000)
    ]
    sizes_df = table(spark, rows, SIZES_SCHEMA)
    placements = pack_sequences(sizes_df, 100, 1, pieces_per_shard=400).collect()
    assert (
        assert_valid_packing(placements, {row[0]: row[1] for row in rows}, 100, 1) > 0.9
    )
    assert max(Counter(chunk.sequence_id >> 32 for chunk in placements).values()) < 500
    repartitioned_placements = pack_sequences(
        sizes_df.repartition(5), 100, 1, pieces_per_shard=400
    ).collect()
    assert sorted(repartitioned_placements) == sorted(placements)


def test_edge_case_rows(spark):
    rows = [
        (None, " a", None),
        (1, None, None),
        (2, " the" * 25, "s"),
        *[(3, " b c", "s")] * 2,
    ]
    placements = pack_documents(
        add_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)), 10
    ).collect()
    assert sorted(chunk.n_tokens for chunk in placements) == [0, 1, 2, 2, 5, 10, 10]
    assert len({chunk.sequence_id for chunk in placements if chunk.doc_id == 3}) == 2
    null_metadata_df = table(
        spark, [(*row, None, None) for row in enumerate([None, -1, 3])], SIZES_SCHEMA
    )
    assert (
        pack_sequences(null_metadata_df, 10, 1).select("sequence_id").distinct().count()
        == 1
    )
    assert pack_documents(documents(spark, [])).count() == 0
