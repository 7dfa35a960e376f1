"""Parquet tables with idempotent appends and upserts.

Data files are immutable (see `manifests`). Write cost scales with the number of incoming rows,
not with the table size. Each table supports only one writer process at a time.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    regexp_replace,
    spark_partition_id,
    when,
)

from fleetsight.concurrency import choose_range_partitions
from fleetsight.functions.clock import (
    DAY,
    timestamp_literal,
    to_second_bucket,
    time_bucket_join_key,
    time_bucket,
)
from fleetsight.operators.frames import cached, empty_dataframe, union_by_name
from fleetsight.operators.key_sets import (
    KEY_BITMAP_SCHEMA,
    build_key_bitmap,
    find_keys_in_bitmaps,
    xor_bitmaps,
)
from fleetsight.operators.ordered import get_max_row_per_key
from fleetsight.sources.files import SharedPath
from fleetsight.sources.manifests import (
    SEGMENT,
    Manifest,
    Segment,
    TableFolder,
    due_for_merging,
    overlaps,
)
from fleetsight.tables import TEXT, TIME, Table

BATCH_COLUMN = "batch"
_SERVER_RANGE_COLUMN = "server_range"
_KEPT = "kept"
# Spark lists up to this many directories on the driver. Above that, every read first runs a
# listing job with one task per directory.
_MAX_FOLDERS_PER_SEGMENT = 32
_MAX_ROWS_PER_FILE = 20_000_000
_ROWS_PER_SEGMENT = 500_000_000
_SCHEMA_FILE = "_schema.json"
_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

HighWaterMarks = Mapping[str, int] | None
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def validate_batch_name(batch_name: str) -> str:
    """Return `batch_name`, or raise `ValueError` if it is not safe to use in a path."""
    if not _BATCH_NAME_PATTERN.fullmatch(batch_name):
        raise ValueError(
            f"A batch name takes letters, digits, '_', '.' and '-': {batch_name!r}"
        )
    return batch_name


class ParquetTable:
    """A Parquet table at `path`. `dated_by` derives the event time if no single column holds it."""

    _partitions: tuple[str, ...] = ()
    _options: Mapping[str, object] = {}

    def __init__(
        self,
        path: SharedPath,
        table: Table,
        dated_by: Callable[[], Column] | None = None,
    ) -> None:
        self.path = path
        self.table = table
        self.folder = TableFolder(path)
        self._dated_by = dated_by

    def create(self) -> None:
        """Write the declared schema next to the data, or validate it against the stored schema."""
        schema_path = self.path / _SCHEMA_FILE
        schema_json = self.table.schema.json()
        if not schema_path.exists():
            schema_path.write_text(schema_json)
        elif schema_path.read_text() != schema_json:
            raise ValueError(f"{self.path} holds a table with other columns")

    def segments(self) -> list[Segment]:
        return self.folder.current().segments

    def has_rows(self) -> bool:
        return any(segment.rows != 0 for segment in self.segments())

    def mark(self, source: str) -> int:
        """Return the last high-water mark committed for `source`, or 0 if there is none."""
        return self.folder.current().marks.get(source, 0)

    def read(self) -> DataFrame:
        return self._scan(self.segments()).select(self.table.columns)

    def _time(self) -> Column:
        if self._dated_by:
            return self._dated_by()
        return (col(self.table.time) if self.table.time else lit(None)).cast(TIME)

    def _id(self) -> Column:
        has_id = self.table.key and self.table.row_id != self.table.time
        return (col(self.table.row_id) if has_id else lit(None)).cast("bigint")

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        return self._scan_folders(
            [self.path / s.folder for s in segments if s.rows != 0]
        )

    def _scan_folders(self, paths: Sequence[SharedPath]) -> DataFrame:
        spark = self.path.spark
        schema = self.table.schema.add(SEGMENT, TEXT)
        if not paths:
            return empty_dataframe(spark, schema)
        reader = spark.read.schema(schema).option("basePath", str(self.path))
        return reader.parquet(*map(str, paths)).drop(_SERVER_RANGE_COLUMN)

    def _write(
        self,
        df: DataFrame,
        manifest: Manifest,
        batch_name: str = "",
        arrange: bool = False,
    ) -> Segment:
        """Write `df` as a segment, repartitioned if `arrange`. Each task writes its own files."""
        name = self.folder.new_name(SEGMENT, manifest, batch_name)
        segment = Segment(
            name, manifest.version, batch_name, server_cuts=self._server_cuts(df)
        )
        df = (self._arranged(df) if arrange else df).select(self.table.columns)
        self._write_files(df, self.path / name, segment.server_cuts)
        return self._measured(segment)

    def _write_files(
        self,
        df: DataFrame,
        output_path: SharedPath,
        server_bounds: Sequence[int],
        *split_cols: str,
    ) -> None:
        """Write `df` in the segment layout, with one segment per value of any `split_cols`."""
        partition_cols = self._partitions
        sort_cols = [*self._partitions]
        if self.table.time:
            sort_cols.append(self.table.time)
        if server_bounds:
            df = df.withColumn(_SERVER_RANGE_COLUMN, _server_range_index(server_bounds))
            partition_cols = (_SERVER_RANGE_COLUMN,)
            sort_cols = [_SERVER_RANGE_COLUMN, *sort_cols]
        if sort_cols:
            df = df.sortWithinPartitions(*split_cols, *sort_cols)
        writer = df.write.options(maxRecordsPerFile=_MAX_ROWS_PER_FILE, **self._options)
        writer.partitionBy([*split_cols, *partition_cols]).parquet(str(output_path))

    def _server_cuts(self, df: DataFrame) -> list[int]:
        """Return the server ID range boundaries (`Segment.server_cuts`) for writing `df`."""
        return []

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` to group low-volume servers and spread skewed ones across tasks."""
        return df.withColumn("_origin", spark_partition_id()).repartitionByRange(
            choose_range_partitions(df), *self._partitions, self._time(), "_origin"
        )

    def _measured(self, segment: Segment) -> Segment:
        """Return `segment` with its row count, null timestamp count, and time and ID ranges."""
        event_time, row_id = self._time(), self._id()
        time_bounds = (time_bucket(agg_fn(event_time), 1) for agg_fn in (F.min, F.max))
        agg_exprs = (
            F.count("*"),
            F.count(event_time),
            *time_bounds,
            F.min(row_id),
            F.max(row_id),
        )
        ((row_count, non_null_count, *bounds),) = (
            self._scan([segment]).agg(*agg_exprs).collect()
        )
        null_count = row_count - non_null_count
        return replace(
            segment,
            rows=row_count,
            undated_rows=null_count,
            times=bounds[:2],
            ids=bounds[2:],
        )


class BatchTable(ParquetTable):
    """An append-only table of named batches. Appending a batch again overwrites it."""

    def append(
        self,
        df: DataFrame,
        batch_name: str,
        marks: HighWaterMarks = None,
        arrange: bool = False,
    ) -> None:
        self._add_batch(
            batch_name,
            lambda manifest: self._write(df, manifest, batch_name, arrange),
            marks,
        )

    def _add_batch(
        self,
        batch_name: str,
        write_segment: Callable[[Manifest], Segment],
        marks: HighWaterMarks = None,
    ) -> None:
        if self._merged_marker(batch_name).exists():
            raise ValueError(
                f"Batch {batch_name} has been merged with others and cannot be replaced"
            )
        with self.folder.next_version() as manifest:
            new_segment = write_segment(manifest)
            old_segments = [
                segment for segment in manifest.segments if segment.batch == batch_name
            ]
            self._note_change(manifest, [*old_segments, new_segment])
            manifest.segments = [
                s for s in manifest.segments if s.batch != batch_name
            ] + [new_segment]
            manifest.marks.update(marks or {})

    def has_batch(self, batch_name: str) -> bool:
        in_manifest = any(segment.batch == batch_name for segment in self.segments())
        return in_manifest or self._merged_marker(batch_name).exists()

    def highest_id(self) -> int | None:
        return max(
            (s.ids[1] for s in self.segments() if s.ids[1] is not None), default=None
        )

    def scan(self) -> DataFrame:
        """Read all rows with their batch name in `BATCH_COLUMN`, which is empty once compacted."""
        batch_col = regexp_replace(SEGMENT, r"^\d+-\w+-", "").alias(BATCH_COLUMN)
        return self._scan(self.segments()).select(*self.table.columns, batch_col)

    def read_batch(self, batch_name: str) -> DataFrame:
        segments = [
            segment for segment in self.segments() if segment.batch == batch_name
        ]
        return self._scan(segments).select(self.table.columns)

    def read_since(self, start: datetime | None) -> DataFrame:
        """Read the segments with rows at or after `start`. Older rows in them are included."""
        return self._scan(self._segments_within(start, None)).select(self.table.columns)

    def added_after(self, version: int) -> tuple[DataFrame, int]:
        """Return the batches appended after `version` and the latest version that added rows."""
        new_segments = [
            s for s in self.segments() if s.batch and s.rows and s.version > version
        ]
        latest_version = max(
            (segment.version for segment in new_segments), default=version
        )
        return self._scan(new_segments).select(self.table.columns), latest_version

    def expired(self, cutoff: datetime) -> DataFrame:
        """Return the rows whose timestamp is null or before `cutoff`."""
        df = self._scan(self._holding_expired(cutoff))
        return df.filter(~self._is_current(cutoff)).select(self.table.columns)

    def expire(self, cutoff: datetime) -> None:
        """Delete the `expired` rows. Only partially expired segments are rewritten."""
        with self.folder.lock:
            if affected := self._holding_expired(cutoff):
                partially_expired = [
                    s
                    for s in affected
                    if overlaps(s.times, to_second_bucket(cutoff), None)
                ]
                with self.folder.next_version() as manifest:
                    self._note_change(manifest, affected, ~self._is_current(cutoff))
                    retained_df = self._scan(partially_expired).filter(
                        self._is_current(cutoff)
                    )
                    self._rewrite(manifest, affected, retained_df, _ROWS_PER_SEGMENT)

    def compact(
        self,
        rows_per_segment: int = _ROWS_PER_SEGMENT,
        is_final: Callable[[str], bool] = lambda batch_name: True,
    ) -> None:
        """Compact small segments into ones covering consecutive days, skipping non-final batches."""
        with self.folder.lock:
            final_segments = [
                s for s in self.segments() if not s.batch or is_final(s.batch)
            ]
            small_segments = [
                segment
                for segment in final_segments
                if 2 * segment.rows < rows_per_segment
            ]
            if len(small_segments) > 1:
                with self.folder.next_version() as manifest:
                    self._rewrite(
                        manifest,
                        small_segments,
                        self._scan(small_segments),
                        rows_per_segment,
                    )

    def _rewrite(
        self,
        manifest: Manifest,
        old_segments: list[Segment],
        df: DataFrame,
        rows_per_segment: int,
    ) -> None:
        day = time_bucket_join_key(self._time(), DAY)
        # Safe to collect: there is only one row per calendar day.
        daily_counts = sorted(df.groupBy(day).count().collect())
        manifest.segments = [
            segment for segment in manifest.segments if segment not in old_segments
        ]
        start_idx, pending_rows = 0, 0
        for end_idx, (_, count) in enumerate(daily_counts):
            pending_rows += count
            if pending_rows >= rows_per_segment or end_idx == len(daily_counts) - 1:
                segment_df = df.filter(
                    day.between(daily_counts[start_idx][0], daily_counts[end_idx][0])
                )
                manifest.segments.append(
                    self._write(segment_df, manifest, arrange=True)
                )
                start_idx, pending_rows = end_idx + 1, 0
        for marker in (
            self._merged_marker(segment.batch)
            for segment in old_segments
            if segment.batch
        ):
            if not marker.exists():
                marker.write_text("")

    def _note_change(
        self,
        manifest: Manifest,
        segments: list[Segment],
        condition: Column | None = None,
    ) -> None:
        """Hook called when the rows of `segments` (matching any `condition`) are added or removed."""

    def _segments_within(
        self, start: datetime | None, end: datetime | None
    ) -> list[Segment]:
        low, high = (bound and to_second_bucket(bound) for bound in (start, end))
        return [
            segment for segment in self.segments() if overlaps(segment.times, low, high)
        ]

    def _holding_expired(self, cutoff: datetime) -> list[Segment]:
        last_expired_second = to_second_bucket(cutoff - datetime.resolution)
        return [
            s
            for s in self.segments()
            if s.undated_rows or overlaps(s.times, None, last_expired_second)
        ]

    def _is_current(self, cutoff: datetime) -> Column:
        return self._time().isNotNull() & (self._time() >= timestamp_literal(cutoff))

    def _merged_marker(self, batch_name: str) -> SharedPath:
        return self.path / "_merged_batches" / validate_batch_name(batch_name)


class ServerPartitionedTable(BatchTable):
    """An append-only table partitioned by server, with a bitmap index of its keys.

    Each segment is partitioned by server ID, or by server ID range if there are many servers. Files
    are sorted by server and time. The file count therefore scales with row count, not fleet size.
    """

    _partitions = ("server_id",)
    _options = {
        "parquet.bloom.filter.enabled#client_ip": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        # Small row groups let a read skip most of a file that holds multiple servers.
        "parquet.block.size": 8 << 20,
    }

    def arrange_and_append(self, df: DataFrame, batch_name: str) -> None:
        """Append unordered rows as a few evenly sized files, sorted by server and time."""
        self.append(df, batch_name, arrange=True)

    def sift_and_append(
        self,
        df: DataFrame,
        batch_name: str,
        condition: Column,
        on_rejected: Callable[[DataFrame], None],
        server_ids_df: DataFrame,
    ) -> None:
        """Append the rows that satisfy `condition`, after passing the rest to `on_rejected`.

        Both sets are written in a single pass, so `df` is neither recomputed nor cached. As a
        result, partition boundaries come from `server_ids_df`, a cheap source of the same
        `server_id` values, and extra columns of `df` remain in the files but are ignored on read.
        """

        def write_segment(manifest: Manifest) -> Segment:
            name = self.folder.new_name(SEGMENT, manifest, batch_name)
            bounds = self._server_cuts(server_ids_df)
            staging_dir = self.path / self.folder.new_name("_draft", manifest)
            flagged_df = df.withColumn(_KEPT, condition.eqNullSafe(True))
            self._write_files(flagged_df, staging_dir, bounds, _KEPT)
            valid_dir = staging_dir / f"{_KEPT}=true"
            rejected_dir = staging_dir / f"{_KEPT}=false"
            for directory in (valid_dir, rejected_dir):
                directory.make_folder()
            on_rejected(
                self.path.spark.read.schema(df.schema).parquet(str(rejected_dir))[
                    df.columns
                ]
            )
            if not valid_dir.rename(self.path / name):
                raise OSError(f"Could not move {valid_dir} to {self.path / name}")
            staging_dir.file_system.delete(staging_dir.hadoop_path, True)
            return self._measured(
                Segment(name, manifest.version, batch_name, server_cuts=bounds)
            )

        self._add_batch(batch_name, write_segment)

    def read(
        self,
        server_ids: Sequence[int] | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by `server_ids` and the time range [`start`, `end`).

        Non-matching partitions and segments are pruned before file listing. In partitions that hold
        multiple servers, predicate pushdown skips the other servers' row groups and pages.
        """
        df = self._scan(self._segments_within(start, end), server_ids)
        if start is not None:
            df = df.filter(self._time() >= timestamp_literal(start))
        if end is not None:
            df = df.filter(self._time() < timestamp_literal(end))
        return df.select(self.table.columns)

    def stored_keys(self, df: DataFrame) -> DataFrame | None:
        """Return the keys of `df` that already exist in the table, or None if the table is empty.

        Reads only the key bitmaps, not the data files. Assumes that no key has been appended twice,
        which validation guarantees.
        """
        bitmap_segments = [
            segment for segment in self.folder.current().key_sets if segment.rows
        ]
        if not bitmap_segments:
            return None
        keys_df = df.select(
            *(col(name).try_cast("bigint").alias(name) for name in self.table.key)
        )
        return find_keys_in_bitmaps(
            self._read_key_sets(bitmap_segments), keys_df, self.table.row_id
        )

    def _scan(
        self, segments: Sequence[Segment], server_ids: Sequence[int] | None = None
    ) -> DataFrame:
        server_paths, range_paths = [], []
        for segment in segments:
            if segment.rows != 0:
                (range_paths if segment.server_cuts else server_paths).extend(
                    self._folders(segment, server_ids)
                )
        if not range_paths:
            return self._scan_folders(server_paths)
        df = self._scan_folders(range_paths)
        if server_ids is not None:
            df = df.filter(col("server_id").isin(list(server_ids)))
        return df.unionByName(self._scan_folders(server_paths)) if server_paths else df

    def _folders(
        self, segment: Segment, server_ids: Sequence[int] | None
    ) -> list[SharedPath]:
        """Return the partition paths of `segment` for `server_ids`, or its root for all servers."""
        root = self.path / segment.folder
        bounds = segment.server_cuts
        if server_ids is None:
            return [root]
        partition_names = {
            (
                f"{_SERVER_RANGE_COLUMN}={bisect_right(bounds, server_id)}"
                if bounds
                else f"server_id={server_id}"
            )
            for server_id in server_ids
        }
        return [
            root / name for name in sorted(partition_names) if (root / name).exists()
        ]

    def _server_cuts(self, df: DataFrame) -> list[int]:
        quantiles = [
            n / _MAX_FOLDERS_PER_SEGMENT for n in range(1, _MAX_FOLDERS_PER_SEGMENT)
        ]
        agg_exprs = F.count("*"), percentile_approx("server_id", quantiles)
        ((server_count, bounds),) = (
            df.select("server_id").distinct().agg(*agg_exprs).collect()
        )
        return sorted(set(bounds)) if server_count > _MAX_FOLDERS_PER_SEGMENT else []

    def _note_change(
        self,
        manifest: Manifest,
        segments: list[Segment],
        condition: Column | None = None,
    ) -> None:
        if not self.table.key or not any(segment.rows for segment in segments):
            return
        changed_df = self._scan(segments).filter(
            lit(True) if condition is None else condition
        )
        to_compact = due_for_merging(manifest.key_sets, at_least=3)
        bitmap_df = xor_bitmaps(
            self._read_key_sets(to_compact).union(
                build_key_bitmap(changed_df, self.table.row_id)
            )
        )
        new_segment = Segment(self.folder.new_name("_keys", manifest), manifest.version)
        bitmap_df.sortWithinPartitions("word").write.parquet(
            str(self.path / new_segment.folder)
        )
        retained = [
            segment for segment in manifest.key_sets if segment not in to_compact
        ]
        manifest.key_sets = [
            *retained,
            replace(new_segment, rows=self._read_key_sets([new_segment]).count()),
        ]

    def _read_key_sets(self, segments: list[Segment]) -> DataFrame:
        paths = [str(self.path / segment.folder) for segment in segments]
        spark = self.path.spark
        return (
            spark.read.schema(KEY_BITMAP_SCHEMA).parquet(*paths)
            if paths
            else empty_dataframe(spark, KEY_BITMAP_SCHEMA)
        )


class KeyedTable(ParquetTable):
    """A merge-on-read table: changes are appended, and reads return the latest row per key."""

    def read(self) -> DataFrame:
        segments = [segment for segment in self.segments() if segment.rows != 0]
        df = self._scan(segments)
        return self._latest(df) if len(segments) > 1 else df.select(self.table.columns)

    def upsert(self, df: DataFrame) -> None:
        """Update rows with matching keys and insert the rest. Keys must be unique within `df`."""
        self._add(df, marks=None)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""
        self.merge(df, partial(self._one_per_key, keep_stored=True))

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: MergeFunction,
        marks: HighWaterMarks = None,
    ) -> None:
        """Upsert the result of `merge_fn(existing rows with matching keys, updates_df)`."""
        with self.folder.lock:
            if not self.has_rows():
                self._add(merge_fn(self.read(), updates_df), marks)
                return
            with cached(updates_df):
                self._add(
                    merge_fn(self._rows_with_keys_of(updates_df), updates_df), marks
                )

    def _rows_with_keys_of(self, updates_df: DataFrame) -> DataFrame:
        keyed_by_time = self.table.row_id == self.table.time
        pruning_col = time_bucket(self._time(), 1) if keyed_by_time else self._id()
        low, high = updates_df.agg(F.min(pruning_col), F.max(pruning_col)).first()
        candidates = [
            s
            for s in self.segments()
            if overlaps(s.times if keyed_by_time else s.ids, low, high)
        ]
        # A sort-merge join avoids a broadcast, and the following group-by-key reuses its shuffle.
        matched_df = self._scan(candidates).join(
            updates_df.hint("merge"), list(self.table.key), "left_semi"
        )
        return self._latest(matched_df)

    def _latest(self, df: DataFrame, order_col: str = SEGMENT) -> DataFrame:
        value_cols = [name for name in self.table.columns if name not in self.table.key]
        return get_max_row_per_key(df, self.table.key, [order_col, *value_cols]).select(
            self.table.columns
        )

    def _one_per_key(
        self, existing_df: DataFrame, updates_df: DataFrame, keep_stored: bool
    ) -> DataFrame:
        # Unlike an anti-join, a union reads the micro-batch only once. Putting `existing_df` first
        # runs the query in the table's session rather than the stream's, where AQE is disabled.
        ranked_df = union_by_name(
            df.withColumn("_preferred", lit(is_preferred))
            for df, is_preferred in [
                (existing_df, keep_stored),
                (updates_df, not keep_stored),
            ]
        )
        return self._latest(ranked_df, "_preferred")

    def _add(self, df: DataFrame, marks: HighWaterMarks) -> None:
        with self.folder.next_version() as manifest:
            manifest.segments.append(self._write(df.to(self.table.schema), manifest))
            manifest.marks.update(marks or {})
            if to_compact := due_for_merging(manifest.segments):
                latest_df = self._latest(self._scan(to_compact))
                manifest.segments[-len(to_compact) :] = [
                    self._write(latest_df, manifest)
                ]


class SnapshotTable(KeyedTable):
    """A small keyed table that is fully rewritten on each write, so reads need no merge."""

    def upsert(self, df: DataFrame) -> None:
        self.merge(df, partial(self._one_per_key, keep_stored=False))

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: MergeFunction,
        marks: HighWaterMarks = None,
    ) -> None:
        """Overwrite the table with the result of `merge_fn(all existing rows, updates_df)`."""
        with self.folder.next_version() as manifest:
            merged_df = merge_fn(self.read(), updates_df).to(self.table.schema)
            manifest.segments = [self._write(merged_df, manifest)]
            manifest.marks.update(marks or {})

    def _measured(self, segment: Segment) -> Segment:
        """Skip the statistics job, since the table's only segment is never pruned."""
        return segment


def _server_range_index(bounds: Sequence[int]) -> Column:
    """Return the index of a row's server ID range in the sorted `bounds`. Nulls go in the last."""
    server_id = col("server_id")
    cases = (when(server_id < bound, index) for index, bound in enumerate(bounds))
    return coalesce(*cases, lit(len(bounds)))
