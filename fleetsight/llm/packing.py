"""Best-fit packing of documents into fixed-length training sequences, with conflict constraints."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fleetsight.llm.columns import doc_id
from fleetsight.llm.tasks import Columns, map_groups
from fleetsight.llm.token_counts import count_tokens
from fleetsight.sources.workspace import stage

_DOMINANT_RATIO = 0.25
_PLACEMENT_SCHEMA = (
    "sequence_id bigint, position bigint, n_tokens bigint, doc_id bigint, first_token bigint, "
    "source string, cluster_id bigint"
)


def pack_documents(
    documents: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 4,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Run `pack_sequences` on documents with a `source`, treating identical texts as a cluster."""
    clustered = documents.select("doc_id", "source", "text", text_cluster_id())
    return pack_sequences(
        count_tokens(clustered, tokenizer_file), capacity, max_per_source
    )


def text_cluster_id() -> Column:
    """Return a `cluster_id` column by hashing `text`, so that exact duplicates share an ID."""
    return xxhash64("text").alias("cluster_id")


def pack_sequences(
    token_counts: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 4,
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Pack rows of `doc_id`, `n_tokens`, `source` and `cluster_id` into sequences.

    Only documents longer than `capacity` are split, into full-length pieces and a remainder. Returns
    one row per piece: `n_tokens` tokens starting at `first_token`, placed at `position` in
    `sequence_id`. A sequence holds at most `max_per_source` pieces per source and one piece per
    duplicate cluster, since a model could otherwise copy one duplicate from another.

    Pieces are hash-partitioned into shards, which spreads a dominant source or cluster across all
    of them. Each shard uses best-fit decreasing, starting with pieces whose source or cluster alone
    requires a large share of the sequences.

    Null or negative lengths are treated as 0 and are still placed. A null source or cluster never
    conflicts. Ties are broken by ID, and duplicate rows are placed separately. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    if min(capacity, max_per_source, pieces_per_shard) < 1:
        raise ValueError(
            "capacity, max_per_source and pieces_per_shard must be positive"
        )
    length = greatest(col("n_tokens").cast("bigint"), lit(0))
    piece_offsets = sequence(lit(0), greatest(length - 1, lit(0)), lit(capacity))
    pieces = stage(
        token_counts.select(
            doc_id(),
            col("source").cast("string").alias("source"),
            col("cluster_id").cast("bigint").alias("cluster_id"),
            length.alias("n_tokens"),
            explode(piece_offsets).alias("first_token"),
        ).withColumn("n_tokens", least(length - col("first_token"), lit(capacity)))
    )
    num_shards = max(math.ceil(pieces.count() / pieces_per_shard), 1)
    # Duplicate rows have the same hash, so distribute them round-robin across shards.
    sharded_pieces = (
        pieces.groupBy(pieces.columns)
        .count()
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .withColumn(
            "shard",
            (pmod(xxhash64(*pieces.columns), num_shards) + col("copy")) % num_shards,
        )
        .drop("count", "copy")
    )
    return map_groups(
        sharded_pieces,
        ["shard"],
        partial(_pack_shard, capacity, max_per_source),
        _PLACEMENT_SCHEMA,
    )


@dataclass
class _Bin:
    """A sequence being packed. `sources[k]` is a bitmask of sources with more than `k` pieces."""

    sources: list[int]
    clusters: int = 0

    def accepts(self, source_bit: int, cluster_bit: int) -> bool:
        return not (self.sources[-1] & source_bit or self.clusters & cluster_bit)

    def add(self, source_bit: int, cluster_bit: int) -> None:
        self.sources[
            sum(bool(mask & source_bit) for mask in self.sources)
        ] |= source_bit
        self.clusters |= cluster_bit


def best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and position for each (length, source bit, cluster bit) piece."""
    bins: list[_Bin] = []
    bins_by_residual: list[tuple[int, int]] = []
    for length, source_bit, cluster_bit in pieces:
        for candidate_idx in range(
            bisect_left(bins_by_residual, (length, 0)), len(bins_by_residual)
        ):
            if bins[bins_by_residual[candidate_idx][1]].accepts(
                source_bit, cluster_bit
            ):
                residual, bin_idx = bins_by_residual.pop(candidate_idx)
                break
        else:
            residual, bin_idx = capacity, len(bins)
            bins.append(_Bin([0] * max_per_source))
        bins[bin_idx].add(source_bit, cluster_bit)
        insort(bins_by_residual, (residual - length, bin_idx))
        yield bin_idx, capacity - residual


def _pack_shard(capacity: int, max_per_source: int, shard: pa.Table) -> Columns:
    tiebreak_cols = ("doc_id", "first_token", "source", "cluster_id")
    # Pack dominant groups first; if packed last, each of their short pieces would need a new bin.
    bins_needed = np.maximum(
        _count_occurrences(shard["source"]) / max_per_source,
        _count_occurrences(shard["cluster_id"]),
    )
    dominant_threshold = max(
        _DOMINANT_RATIO * shard["n_tokens"].to_numpy().sum() / capacity, 1
    )
    shard = shard.append_column("dominant", [bins_needed > dominant_threshold]).sort_by(
        [(name, "descending") for name in ("dominant", "n_tokens")]
        + [(name, "ascending") for name in tiebreak_cols]
    )
    pieces = zip(
        shard["n_tokens"].to_pylist(),
        _assign_bitmasks(shard["source"]),
        _assign_bitmasks(shard["cluster_id"]),
    )
    bin_indices, positions = np.array(
        list(best_fit(pieces, capacity, max_per_source))
    ).T
    return {
        "sequence_id": shard["shard"].to_numpy() << 32 | bin_indices,
        "position": positions,
        **{name: shard[name] for name in ("n_tokens", *tiebreak_cols)},
    }


def _count_occurrences(values: pa.ChunkedArray) -> np.ndarray:
    """Return the occurrence count of each element's value, or 0 for nulls."""
    counts = Counter(values.drop_null().to_pylist())
    return np.array([counts[value] for value in values.to_pylist()])


def _assign_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value to a unique single-bit mask, and nulls to 0."""
    masks: dict[object, int] = {None: 0}
    return [masks.setdefault(value, 1 << len(masks)) for value in values.to_pylist()]
