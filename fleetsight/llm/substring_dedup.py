"""Exact substring deduplication across documents, using longest previous factors.

A window is a substring of `min_length` bytes. A suffix array over the whole corpus would not fit
on one machine, so windows are partitioned into many small shards (the `home` column) such that
equal windows always land in the same shard:

1. Documents are hash-partitioned into blocks. Each window is keyed by its anchor (minimizer): the
   minimum hash of its half-length substrings, which adjacent windows usually share. Each block
   emits its distinct anchors and gets back those that occur in more than one document. Windows
   with any other anchor cannot be duplicates.
2. A hot anchor, one that occurs in very many documents, would skew its shard, so its windows are
   emitted again, each keyed by the hash of all its bytes.
3. The shard of a shared anchor is derived from one of the documents that contain it. A duplicated
   passage therefore stays contiguous, and the shuffle is about as large as the duplicated text.
4. Each shard sorts its suffixes. A window is removed if its longest previous factor, among
   documents with a smaller id, covers the whole window. This runs as a tree reduction: hot windows
   are deduplicated within their block first, then all windows within groups of `fan_in` blocks
   (the `heat` column), and so on. Only first occurrences move on to the next round, so no task
   sees every copy of a common passage.

Hashes are used only for partitioning. Window equality is decided by comparing bytes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetsight.llm.arrays import (
    ByteStringArray,
    mark_group_starts,
    lengths_to_offsets,
    positions_to_indices,
    concat_ranges,
    splitmix64,
    build_struct_lists,
    find_true_runs,
)
from fleetsight.llm.dealing import SALT, salt_skewed_keys
from fleetsight.llm.suffix_arrays import longest_previous_factors, overlapping_words
from fleetsight.llm.tasks import Columns, map_cogroups, map_groups

_MAX_DOC_ID = np.iinfo(np.int64).max
_HOT_HASH_DOCUMENTS = 64
_BLOCKS_PER_BUCKET = 2
_SHARDS_PER_BLOCK = 8
# A long document gets a new shard key, and so a new shard, after this many bytes.
_BYTES_PER_DOC_GROUP = 1 << 14
_CACHE_CHUNK_BYTES = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# One entry per hash: its id within its bucket (`code`), the minimum shard key of the documents
# that contain it (`lot`), and the number of those documents, capped at `_HOT_HASH_DOCUMENTS`.
_HASH_ENTRY_DTYPE = np.dtype([("code", "<u4"), ("lot", "<u4"), ("documents", "u1")])
_HASH_ENTRY_SCHEMA = "block bigint, bucket bigint, by_window boolean, notes binary"
# A run of consecutive `windows` at offset `start` in a block. Null `data` marks a known duplicate.
_PASSAGE_SCHEMA = "home bigint, block bigint, doc_id bigint, start bigint, windows bigint, data binary"
_RESULT_SCHEMA = (
    "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept_bytes binary, "
    "trimmed_text binary"
)


def remove_repeated_passages(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 << 20,
    fan_in: int = 1024,
) -> DataFrame:
    """Remove every `min_length`-byte substring that also occurs in a document with a smaller id.

    Returns every row with `n_bytes` (the original size), `removed` (maximal UTF-8 byte ranges, as
    `start` and `end`), `kept_bytes`, and `text` reduced to the characters that lost no bytes.
    Substrings are matched against the original input, may overlap, and never span documents.

    Null text is treated as empty. Duplicates within a document are kept, as are duplicates between
    rows that share an id, and all such rows are returned. Null ids sort last. Input columns pass
    through unless overwritten by an output column of the same name. Texts are never truncated, and
    empty input returns an empty result. `block_bytes` and `fan_in` bound per-task memory and do not
    affect the result.
    """
    if min_length < 16 or fan_in < 2:
        raise ValueError("min_length must be at least 16, and fan_in at least 2")
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    total_bytes = documents.agg(F.sum(octet_length(text) + min_length)).first()[0] or 1
    plan = _PartitionPlan(min_length, math.ceil(total_bytes / block_bytes))

    passthrough_df = documents.drop("n_bytes", "removed", "kept_bytes")
    prepared_df = passthrough_df.select(
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("doc_id"),
        text.alias("text"),
        struct("*").dropFields("text").alias("carried"),
    )
    block_id = pmod(xxhash64("doc_id", "text", SALT), lit(plan.blocks)).alias("block")
    # Four steps read the blocks, and all of them reuse this one shuffle.
    blocks_df = (
        salt_skewed_keys(prepared_df, "doc_id")
        .select(block_id, *prepared_df.columns)
        .repartition("block")
    )

    anchors_df = map_groups(
        blocks_df, ["block"], plan.announce_anchors, _HASH_ENTRY_SCHEMA
    )
    shared_df = map_groups(
        anchors_df, ["bucket"], _find_shared_hashes, _HASH_ENTRY_SCHEMA
    ).repartition("block")
    hot_windows_df = map_cogroups(
        blocks_df, shared_df, "block", plan.announce_crowded_windows, _HASH_ENTRY_SCHEMA
    )
    shared_df = shared_df.union(
        map_groups(hot_windows_df, ["bucket"], _find_shared_hashes, _HASH_ENTRY_SCHEMA)
    )
    passages_df = map_cogroups(
        blocks_df, shared_df, "block", plan.cut_passages, _PASSAGE_SCHEMA
    )
    blocks_per_group = fan_in
    while blocks_per_group < plan.blocks:
        round_df = passages_df.withColumn(
            "heat", floor(col("block") / blocks_per_group)
        )
        passages_df = map_groups(
            round_df, ["home", "heat"], plan.play_heat, _PASSAGE_SCHEMA
        )
        blocks_per_group *= fan_in
    resolved_df = map_groups(passages_df, ["home"], plan.play_final, _PASSAGE_SCHEMA)

    duplicates_df = resolved_df.select("block", "start", "windows")
    schema = StructType(
        [blocks_df.schema["carried"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    kept_text = coalesce("trimmed_text", "kept_bytes").cast("string")
    return map_cogroups(blocks_df, duplicates_df, "block", plan.remove, schema).select(
        *(
            (kept_text if name.lower() == "text" else col("carried")[name]).alias(name)
            for name in passthrough_df.columns
        ),
        "n_bytes",
        "removed",
        "kept_bytes",
    )


class _DocumentBlock:
    """The documents of one block, sorted so that every read sees the same order."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.ids = self.rows["doc_id"].to_numpy()
        self.texts = ByteStringArray.of(self.rows["text"])


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows within a document that are keyed by the same hash."""

    starts: np.ndarray
    windows: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class _PartitionPlan:
    """Partitioning parameters for the corpus, and the functions applied to each partition."""

    length: int
    blocks: int

    def announce_anchors(self, rows: pa.Table) -> Columns:
        block = _DocumentBlock(rows)
        return self._announce(
            block, _find_anchored_runs(block.texts, self.length), by_window=False
        )

    def announce_crowded_windows(
        self, rows: pa.Table, shared_hashes: pa.Table
    ) -> Columns:
        block = _DocumentBlock(rows)
        runs = _find_anchored_runs(block.texts, self.length)
        entries = self._look_up(runs, shared_hashes, by_window=False)
        return self._announce(
            block, self._crowded_windows(block, runs, entries), by_window=True
        )

    def cut_passages(self, rows: pa.Table, shared_hashes: pa.Table) -> Columns:
        """Extract candidate duplicate passages, deduplicating hot ones within the block first."""
        block = _DocumentBlock(rows)
        runs = _find_anchored_runs(block.texts, self.length)
        entries = self._look_up(runs, shared_hashes, by_window=False)
        hot_windows = self._crowded_windows(block, runs, entries)
        entries["documents"][entries["documents"] >= _HOT_HASH_DOCUMENTS] = 0
        entries = np.concatenate(
            [entries, self._look_up(hot_windows, shared_hashes, by_window=True)]
        )
        starts, windows, _ = map(np.concatenate, zip(runs, hot_windows))

        shared_indices = np.flatnonzero(entries["documents"])
        shared_indices = shared_indices[
            np.argsort(starts[shared_indices], kind="stable")
        ]
        starts = starts[shared_indices]
        windows = windows[shared_indices]
        shards = entries["lot"][shared_indices].astype(np.int64) % (
            self.blocks * _SHARDS_PER_BLOCK
        )
        is_hot = entries["documents"][shared_indices] >= _HOT_HASH_DOCUMENTS
        # Gaps and islands: contiguous runs have the same start minus cumulative window count.
        group_starts = np.flatnonzero(
            mark_group_starts(shards, is_hot, starts - lengths_to_offsets(windows)[:-1])
        )
        starts = starts[group_starts]
        windows = np.add.reduceat(windows, group_starts)
        shards = shards[group_starts]
        passages = pa.table(
            {
                "home": shards,
                "block": np.full(len(shards), block.number),
                "doc_id": block.ids[positions_to_indices(block.texts.offsets, starts)],
                "start": starts,
                "windows": windows,
                "data": self._bytes_of(block.texts.data, starts, windows),
            }
        )
        is_hot_passage = is_hot[group_starts]
        reduced = pa.table(self.play_heat(passages.filter(is_hot_passage)))
        return _table_to_columns(
            pa.concat_tables([passages.filter(~is_hot_passage), reduced])
        )

    def play_heat(self, passages: pa.Table) -> Columns:
        """Run one reduction round, returning known duplicates and the still-unmatched windows."""
        return _table_to_columns(pa.concat_tables(self._play(passages, advance=True)))

    def play_final(self, passages: pa.Table) -> Columns:
        return _table_to_columns(pa.concat_tables(self._play(passages, advance=False)))

    def remove(self, rows: pa.Table, duplicates: pa.Table) -> Columns:
        block = _DocumentBlock(rows)
        data, offsets = block.texts
        is_removed = np.zeros(len(data), bool)
        for start, windows in zip(
            duplicates["start"].to_pylist(), duplicates["windows"].to_pylist()
        ):
            is_removed[start : start + windows + self.length - 1] = True
        starts, ends = find_true_runs(is_removed, offsets)
        doc_indices = positions_to_indices(offsets, starts)
        kept_bytes = _remove_bytes(block.texts, is_removed)

        # Splitting a UTF-8 character leaves up to three of its bytes on either side of the range.
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        left, right = starts, ends
        for _ in range(3):
            left = left[is_continuation[left]] - 1
            right = right[is_continuation[right]] + 1
            is_removed[left] = is_removed[right - 1] = True
        trimmed = _remove_bytes(block.texts, is_removed)
        return {
            "carried": block.rows["carried"],
            "n_bytes": block.texts.lengths,
            "removed": build_struct_lists(
                doc_indices,
                len(block.ids),
                start=starts - offsets[doc_indices],
                end=ends - offsets[doc_indices],
            ),
            "kept_bytes": kept_bytes.to_arrow(),
            "trimmed_text": pc.if_else(
                trimmed.lengths < kept_bytes.lengths, trimmed.to_arrow(), None
            ),
        }

    def _play(self, passages: pa.Table, advance: bool) -> list[pa.Table]:
        passages = passages.select(
            ["home", "block", "doc_id", "start", "windows", "data"]
        )
        passages = passages.set_column(
            5, "data", passages["data"].cast(pa.large_binary())
        )
        candidates = passages.filter(passages["data"].is_valid())
        texts = ByteStringArray.of(candidates["data"])
        shards, block_ids, doc_ids, starts, windows = (
            column.to_numpy() for column in candidates.columns[:5]
        )
        window_ranks = np.full(len(texts.data), -1, np.int32)
        _, doc_ranks = np.unique(doc_ids, return_inverse=True)
        window_ranks[concat_ranges(texts.offsets[:-1], windows)] = np.repeat(
            doc_ranks, windows
        )
        is_duplicate = (
            longest_previous_factors(texts.data, window_ranks, self.length)
            >= self.length
        )

        def build_passages(mask: np.ndarray, resolved: bool) -> pa.Table:
            run_starts, run_ends = find_true_runs(mask, texts.offsets)
            row_indices = positions_to_indices(texts.offsets, run_starts)
            return pa.table(
                {
                    # Re-key known duplicates by block so they do not accumulate in one shard.
                    "home": (
                        -1 - block_ids[row_indices] if resolved else shards[row_indices]
                    ),
                    "block": block_ids[row_indices],
                    "doc_id": doc_ids[row_indices],
                    "start": starts[row_indices]
                    + run_starts
                    - texts.offsets[row_indices],
                    "windows": run_ends - run_starts,
                    "data": (
                        pa.nulls(len(run_starts), pa.large_binary())
                        if resolved
                        else self._bytes_of(
                            texts.data, run_starts, run_ends - run_starts
                        )
                    ),
                }
            )

        results = [
            passages.filter(passages["data"].is_null()),
            build_passages(is_duplicate, resolved=True),
        ]
        if advance:
            results.append(
                build_passages((window_ranks >= 0) & ~is_duplicate, resolved=False)
            )
        return results

    def _bytes_of(
        self, data: np.ndarray, starts: np.ndarray, windows: np.ndarray
    ) -> pa.Array:
        lengths = windows + self.length - 1
        return ByteStringArray(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ).to_arrow()

    def _keys(self, runs: _WindowRuns) -> np.ndarray:
        """Return a key per run, with its bucket in the high 32 bits and its code in the low 32."""
        num_buckets = math.ceil(self.blocks / _BLOCKS_PER_BUCKET)
        return (splitmix64(runs.hashes) % (num_buckets << 32)).view(np.int64)

    def _announce(
        self, block: _DocumentBlock, runs: _WindowRuns, by_window: bool
    ) -> Columns:
        """Emit one entry per distinct hash in the block, packed by bucket."""
        doc_indices = positions_to_indices(block.texts.offsets, runs.starts)
        chunk_indices = (
            runs.starts - block.texts.offsets[doc_indices]
        ) // _BYTES_PER_DOC_GROUP
        shard_keys = splitmix64(
            splitmix64(~block.ids).view(np.int64)[doc_indices] + chunk_indices
        ).astype(np.uint32)
        keys = self._keys(runs)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        group_starts = np.flatnonzero(mark_group_starts(keys))
        entries = _merge_hash_entries(
            keys,
            shard_keys[order],
            mark_group_starts(keys, doc_indices[order]),
            group_starts,
        )
        buckets, packed = _pack_hash_entries(keys[group_starts] >> 32, entries)
        return {
            "block": np.full(len(buckets), block.number),
            "bucket": buckets,
            "by_window": np.full(len(buckets), by_window),
            "notes": packed,
        }

    def _look_up(
        self, runs: _WindowRuns, shared_hashes: pa.Table, by_window: bool
    ) -> np.ndarray:
        """Return the entry for each run's hash. Its document count is 0 if it is not shared."""
        shared_hashes = shared_hashes.filter(
            pc.equal(shared_hashes["by_window"], by_window)
        ).sort_by("bucket")
        buckets, entries = _unpack_hash_entries(shared_hashes, "bucket")
        shared_keys = pa.array(buckets << 32 | entries["code"])
        indices = pc.index_in(self._keys(runs), shared_keys).fill_null(len(entries))
        return np.append(entries, np.zeros(1, _HASH_ENTRY_DTYPE)).take(
            indices.to_numpy()
        )

    def _crowded_windows(
        self, block: _DocumentBlock, runs: _WindowRuns, notes: np.ndarray
    ) -> _WindowRuns:
        is_hot = notes["documents"] >= _HOT_HASH_DOCUMENTS
        starts = concat_ranges(runs.starts[is_hot], runs.windows[is_hot])
        words = overlapping_words(block.texts.data)
        hashes = _hash_words(
            [words[starts + offset] for offset in _word_offsets(self.length)]
        )
        return _WindowRuns(starts, np.ones_like(starts), hashes)


def _find_shared_hashes(announced: pa.Table) -> Columns:
    """Merge a bucket's entries and return, per block, those that occur in multiple documents."""
    block_ids, entries = _unpack_hash_entries(announced, "block")
    order = np.argsort(entries["code"])
    sorted_entries = entries[order]
    is_first = mark_group_starts(sorted_entries["code"])
    merged = _merge_hash_entries(
        *(sorted_entries[name] for name in _HASH_ENTRY_DTYPE.names),
        np.flatnonzero(is_first),
    )
    global_entries = np.empty_like(entries)
    global_entries[order] = merged[np.cumsum(is_first) - 1]
    is_shared = global_entries["documents"] > 1
    block_ids, packed = _pack_hash_entries(
        block_ids[is_shared], global_entries[is_shared]
    )
    constant_columns = {
        name: pa.repeat(announced[name][0], len(block_ids))
        for name in ("bucket", "by_window")
    }
    return {"block": block_ids, **constant_columns, "notes": packed}


def _merge_hash_entries(
    codes: np.ndarray,
    shard_keys: np.ndarray,
    doc_counts: np.ndarray,
    group_starts: np.ndarray,
) -> np.ndarray:
    entries = np.empty(len(group_starts), _HASH_ENTRY_DTYPE)
    entries["code"] = codes[group_starts].astype(np.uint32)
    entries["lot"] = np.minimum.reduceat(shard_keys, group_starts)
    total_counts = np.add.reduceat(doc_counts, group_starts, dtype=np.int64)
    entries["documents"] = np.minimum(total_counts, _HOT_HASH_DOCUMENTS)
    return entries


def _pack_hash_entries(
    keys: np.ndarray, notes: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each distinct key and its entries as one binary value. Equal keys must be adjacent."""
    group_starts = np.flatnonzero(mark_group_starts(keys))
    offsets = np.append(group_starts, len(notes)) * _HASH_ENTRY_DTYPE.itemsize
    return keys[group_starts], ByteStringArray(notes.view(np.uint8), offsets).to_arrow()


def _unpack_hash_entries(rows: pa.Table, address: str) -> tuple[np.ndarray, np.ndarray]:
    packed = ByteStringArray.of(rows["notes"])
    keys = np.repeat(
        rows[address].to_numpy(), packed.lengths // _HASH_ENTRY_DTYPE.itemsize
    )
    return keys, packed.data.view(_HASH_ENTRY_DTYPE)


def _find_anchored_runs(texts: ByteStringArray, window_length: int) -> _WindowRuns:
    """Group all windows of `window_length` bytes into runs that share an anchor."""
    anchor_length = window_length // 2
    num_candidates = window_length - anchor_length + 1
    words = overlapping_words(texts.data)
    # A window starting at or after this offset would run past the end of its text.
    tail_starts = np.maximum(texts.offsets[1:] - window_length + 1, texts.offsets[:-1])
    is_start = np.zeros(len(words) + 1, bool)
    is_start[texts.offsets] = is_start[tail_starts] = True

    num_positions = max(len(words) - window_length + 1, 0)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, num_positions, _CACHE_CHUNK_BYTES):
        chunk_end = min(chunk_start + _CACHE_CHUNK_BYTES, num_positions)
        chunk = words[chunk_start : chunk_end + window_length].copy()
        min_hashes = _hash_words(
            [
                chunk[offset:][: chunk_end - chunk_start + num_candidates - 1]
                for offset in _word_offsets(anchor_length)
            ]
        )
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        run_starts = np.flatnonzero(
            mark_group_starts(min_hashes) | is_start[chunk_start:chunk_end]
        )
        starts.append(chunk_start + run_starts)
        anchors.append(min_hashes[run_starts])

    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    in_bounds = starts < tail_starts[positions_to_indices(texts.offsets, starts)]
    return _WindowRuns(
        starts[in_bounds],
        np.diff(starts, append=num_positions)[in_bounds],
        anchors[in_bounds],
    )


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of eight-byte words that together cover exactly `length` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _hash_words(words: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(words[0]), np.uint64)
    for word in words:
        hashes ^= hashes >> 32
        hashes += word
        hashes *= _HASH_MULTIPLIER
    return hashes


def _remove_bytes(texts: ByteStringArray, is_removed: np.ndarray) -> ByteStringArray:
    removed_before = np.searchsorted(np.flatnonzero(is_removed), texts.offsets)
    return ByteStringArray(texts.data[~is_removed], texts.offsets - removed_before)


def _table_to_columns(table: pa.Table) -> Columns:
    return dict(zip(table.column_names, table.columns))
