"""Incrementally update last-seen times, the hourly rollup and alerts from the stored logs.

Each derived table commits a high-water mark, the last log version it processed, in the same write
as its rows. Every stored row is therefore processed exactly once, regardless of how it was ingested
or where a job was interrupted.
"""

from __future__ import annotations

from fleetsight.jobs.alerting import alert_on_stored_events
from fleetsight.jobs.registry import update_last_seen
from fleetsight.jobs.rollups import add_to_hourly_rollup
from fleetsight.sources.store import LogStore
from fleetsight.tables import APP_LOGS, SECURITY_LOGS, SESSIONS, Table


def follow_up(store: LogStore, table: Table) -> None:
    """Apply unprocessed batches of the log `table` to its derived table, if it has one."""
    downstream_by_table = {
        SESSIONS: (store.servers, update_last_seen),
        APP_LOGS: (store.hourly_rollup, add_to_hourly_rollup),
        SECURITY_LOGS: (store.alerts, alert_on_stored_events),
    }
    if table not in downstream_by_table:
        return
    derived_table, update_fn = downstream_by_table[table]
    with derived_table.folder.lock:
        processed_version = derived_table.mark(table.name)
        new_rows_df, latest_version = store.log(table).added_after(processed_version)
        if latest_version > processed_version:
            update_fn(store, new_rows_df, marks={table.name: latest_version})
