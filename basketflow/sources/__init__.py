"""Readers and writers: raw extracts, current snapshots and job outputs."""

from basketflow.sources.extracts import (
    Extracts, materialize, read_csv, read_csv_output, read_extract, read_table, register_tables, snapshot_current,
    write_csv, write_jdbc,
)
from basketflow.sources.outputs import latest_run, read_latest, write_run

__all__ = ["Extracts", "latest_run", "materialize", "read_csv", "read_csv_output", "read_extract", "read_latest",
           "read_table", "register_tables", "snapshot_current", "write_csv", "write_jdbc", "write_run"]
