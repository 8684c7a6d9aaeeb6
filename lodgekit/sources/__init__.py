"""Sources and sinks: typed scans, streaming scans and snapshot writers."""

from lodgekit.sources.sinks import TablesChanged, append_rows, committed, has_parts, new_run, publish, publish_snapshots, published, read_current, read_folders, read_parts, write_run, write_table
from lodgekit.sources.tables import SCHEMAS, Tables, broker_booking_events, load_stream, load_table, table_path

__all__ = [
    "TablesChanged",
    "append_rows",
    "broker_booking_events",
    "committed",
    "has_parts",
    "new_run",
    "read_parts",
    "SCHEMAS",
    "Tables",
    "load_stream",
    "load_table",
    "publish",
    "publish_snapshots",
    "published",
    "read_current",
    "read_folders",
    "table_path",
    "write_run",
    "write_table",
]
