"""Positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document: each row of its Parquet table is a segment holding the
postings for a few megabytes of text. Building it therefore requires no shuffle, posting lists of
frequent terms are spread across segments, and searches intersect lists locally in each segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, collect_set, flatten, sort_array

from fleetsight.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    positions_to_indices,
    concat_ranges,
    build_struct_lists,
)
from fleetsight.llm.columns import doc_id, sanitize_text
from fleetsight.llm.tasks import Columns, map_batches
from fleetsight.llm.words import WordArray, split_words
from fleetsight.operators.frames import union_by_name
from fleetsight.sources.workspace import Workspace, stage

_POSITION_BITS = 32
# `postings` is a compressed Arrow table of each `term` and its `positions`, which are word
# offsets into the segment's concatenated documents.
_SEGMENT_SCHEMA = "doc_ids array<bigint>, word_counts array<bigint>, postings binary"
_MATCH_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "matches array<struct<start: bigint, end: bigint, item_id: string>>"
)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted positional index. Text is tokenized with `split_words`."""

    segments: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, path: str | None = None, segment_bytes: int = 4 << 20
    ) -> PositionalIndex:
        """Index `documents` into the new directory `path`, defaulting to a scratch workspace."""
        path = path or str(Workspace(documents.sparkSession).root / "index")
        texts = documents.select(doc_id(), sanitize_text())
        segments = map_batches(texts, _build_segment, _SEGMENT_SCHEMA, segment_bytes)
        # By default, Parquet buffers 100 rows before checking the page size.
        segments.write.option("parquet.page.size.row.check.min", 1).parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(_SEGMENT_SCHEMA).parquet(path))

    def search(
        self,
        items: DataFrame,
        window_words: int = 10,
        slop: int = 0,
        block_bytes: int = 1 << 20,
    ) -> DataFrame:
        """Search for every sliding window of `window_words` words in `items` (`item_id`, `text`).

        A shorter item forms a single window, and an item with no words matches nothing. A window
        matches at its first word's position if every other word is within `slop` positions of its
        expected position in the same document. A `slop` of 0 requires an exact phrase match.

        Returns one row per indexed ID, including null, with `doc_id`, `n_words` and `matches`. Each
        match is a word span [`start`, `end`) covered by windows of `item_id`. Rows with the same ID
        are merged, combining their matches and taking the maximum length. Items are searched in
        blocks of about `block_bytes`. Each block is broadcast and then destroyed once its matches
        are written, so memory usage does not grow with the number of items.
        """
        if window_words < 1 or slop < 0:
            raise ValueError(
                "window_words must be positive, and slop must not be negative"
            )
        # The first block returns every document; later blocks return only matching documents.
        results = union_by_name(
            self._search_block(
                _PhraseWindows.of(block, window_words), slop, only_matched=block_idx > 0
            )
            for block_idx, block in enumerate(_iter_item_blocks(items, block_bytes))
        )
        return results.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            sort_array(array_distinct(flatten(collect_set("matches")))).alias(
                "matches"
            ),
        )

    def _search_block(
        self, windows: _PhraseWindows, slop: int, only_matched: bool
    ) -> DataFrame:
        broadcast_windows = self.segments.sparkSession.sparkContext.broadcast(windows)
        try:
            results = map_batches(
                self.segments,
                partial(_search_segment, broadcast_windows, slop),
                _MATCH_SCHEMA,
                slab_bytes=0,
                sizes=lambda segments: pc.binary_length(segments["postings"]),
            )
            return stage(
                results.filter(F.size("matches") > 0) if only_matched else results
            )
        finally:
            broadcast_windows.destroy()


def _build_segment(documents: pa.RecordBatch) -> Columns:
    words = split_words(documents["text"])
    postings = np.sort(
        words.terms.astype(np.int64) << _POSITION_BITS | np.arange(len(words.terms))
    )
    posting_lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(words.terms)), postings.astype(np.uint32)
    )
    table = pa.record_batch({"term": words.vocabulary, "positions": posting_lists})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return {
        "doc_ids": [documents["doc_id"].to_pylist()],
        "word_counts": [np.diff(words.offsets)],
        "postings": [sink.getvalue().to_pybytes()],
    }


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield at least one block of items, fetching rows to the driver one partition at a time."""
    block, size = [], 0
    for item in items.select(
        col("item_id").cast("string"), sanitize_text()
    ).toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(tuple(item))
        size += len(item.text) + 1
    yield block


class _PhraseWindows(NamedTuple):
    """Query windows for a block of items. Window `i` spans `lengths[i]` words from `firsts[i]`."""

    item_ids: pa.Array
    words: WordArray
    items: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, block: list[tuple[str | None, str]], window_words: int
    ) -> _PhraseWindows:
        words = split_words(pa.array([text for _, text in block], pa.large_string()))
        word_counts = np.diff(words.offsets)
        window_counts = np.maximum(
            word_counts - window_words + 1, np.minimum(word_counts, 1)
        )
        item_indices = np.repeat(np.arange(len(block)), window_counts)
        return cls(
            pa.array([item_id for item_id, _ in block], pa.string()),
            words,
            item_indices,
            concat_ranges(words.offsets[:-1], window_counts),
            np.minimum(word_counts, window_words)[item_indices],
        )


class _SegmentReader:
    """A single index segment, deserialized for searching."""

    def __init__(self, row: pa.RecordBatch) -> None:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        table = pa.ipc.open_stream(
            row["postings"][0].as_buffer(), options=options
        ).read_all()
        posting_lists = table["positions"].combine_chunks()
        self.terms = table["term"]
        self.frequencies = posting_lists.value_lengths().to_numpy()
        self.list_offsets = lengths_to_offsets(self.frequencies)
        self.positions = posting_lists.flatten().to_numpy().astype(np.int64)
        term_keys = np.repeat(
            np.arange(len(posting_lists)) << _POSITION_BITS, self.frequencies
        )
        self.postings = np.append(term_keys | self.positions, np.iinfo(np.int64).max)
        self.document_offsets = lengths_to_offsets(
            row["word_counts"][0].values.to_numpy()
        )

    def occurrences(
        self, windows: _PhraseWindows, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and start positions of matching windows, in batches of bounded size."""
        segment_to_query = (
            pc.index_in(self.terms, windows.words.vocabulary).fill_null(-1).to_numpy()
        )
        query_to_segment = np.full(len(windows.words.vocabulary), -1)
        query_to_segment[segment_to_query[segment_to_query >= 0]] = np.flatnonzero(
            segment_to_query >= 0
        )
        terms = query_to_segment[windows.words.terms]
        missing_cumsum = lengths_to_offsets(terms < 0)
        ends = windows.firsts + windows.lengths
        candidates = np.flatnonzero(
            missing_cumsum[windows.firsts] == missing_cumsum[ends]
        )
        if not len(candidates):
            return

        # Pad short windows by repeating their last word, so that all windows have the same length.
        term_offsets = np.minimum(
            np.arange(windows.lengths.max()), windows.lengths[candidates, None] - 1
        )
        terms = terms[windows.firsts[candidates, None] + term_offsets]
        rarest_first = np.argsort(self.frequencies[terms], axis=1)
        term_offsets, terms = (
            np.take_along_axis(values, rarest_first, 1)
            for values in (term_offsets, terms)
        )
        for batch in iter_bounded_slices(
            self.frequencies[terms[:, 0]] * (2 * slop + 1), 1 << 20
        ):
            matched_rows, starts = self._intersect(
                terms[batch], term_offsets[batch], slop
            )
            yield candidates[batch][matched_rows], starts

    def _intersect(
        self, terms: np.ndarray, term_offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect offset-aligned posting lists; return matching `terms` rows and start positions."""
        rarest_terms = terms[:, 0]
        rows = np.repeat(np.arange(len(terms)), self.frequencies[rarest_terms])
        anchor_positions = self.positions[
            concat_ranges(
                self.list_offsets[rarest_terms], self.frequencies[rarest_terms]
            )
        ]
        shifts = np.arange(-slop, slop + 1)
        starts = ((anchor_positions - term_offsets[rows, 0])[:, None] + shifts).ravel()
        rows = np.repeat(rows, len(shifts))
        doc_indices = np.repeat(
            positions_to_indices(self.document_offsets, anchor_positions), len(shifts)
        )
        for column in (*range(1, terms.shape[1]), 0):
            term_key = terms[rows, column] << _POSITION_BITS
            offset = term_offsets[rows, column]
            tolerance = slop * (offset > 0)
            min_position = np.maximum(
                starts + offset - tolerance, self.document_offsets[doc_indices]
            )
            max_position = np.minimum(
                starts + offset + tolerance, self.document_offsets[doc_indices + 1] - 1
            )
            next_posting = self.postings[
                np.searchsorted(self.postings, term_key + min_position)
            ]
            is_match = next_posting <= term_key + max_position
            rows = rows[is_match]
            starts = starts[is_match]
            doc_indices = doc_indices[is_match]
        return rows, starts


def _search_segment(block: Broadcast, slop: int, row: pa.RecordBatch) -> Columns:
    windows = block.value
    segment = _SegmentReader(row)
    offsets = segment.document_offsets
    spans = np.empty((2, 0), np.int64)
    for window_indices, starts in segment.occurrences(windows, slop):
        ends = np.minimum(
            starts + windows.lengths[window_indices],
            offsets[positions_to_indices(offsets, starts) + 1],
        )
        encoded_spans = windows.items[window_indices] << _POSITION_BITS | np.stack(
            [starts, ends]
        )
        spans = _merge_overlapping(np.hstack([spans, encoded_spans]))

    item_indices, (starts, ends) = (
        spans[0] >> _POSITION_BITS,
        spans & (1 << _POSITION_BITS) - 1,
    )
    order = np.argsort(starts)
    doc_indices = positions_to_indices(offsets, starts[order])
    return {
        "doc_id": row["doc_ids"][0].values,
        "n_words": np.diff(offsets),
        "matches": build_struct_lists(
            doc_indices,
            len(offsets) - 1,
            start=starts[order] - offsets[doc_indices],
            end=ends[order] - offsets[doc_indices],
            item_id=windows.item_ids.take(item_indices[order]),
        ),
    }


def _merge_overlapping(spans: np.ndarray) -> np.ndarray:
    starts, ends = spans[:, np.argsort(spans[0])]
    running_max_end = np.append(-1, np.maximum.accumulate(ends))
    group_starts = np.flatnonzero(starts >= running_max_end[:-1])
    return np.stack([starts[group_starts], np.maximum.reduceat(ends, group_starts)])
