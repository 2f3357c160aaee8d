"""Readers and writers: declared-schema table scans, CSV ingest and sinks."""

from fieldmark.sources.tables import (
    BANDING_SCHEMA,
    CHICK_WEIGHTS_SCHEMA,
    EVENTS_SCHEMA,
    NEST_SHEET_SCHEMA,
    SEX_RESULTS_SCHEMA,
    TABLE_SCHEMAS,
    TAGGING_SCHEMA,
    read_table,
    table_path,
)

__all__ = [
    "BANDING_SCHEMA",
    "CHICK_WEIGHTS_SCHEMA",
    "EVENTS_SCHEMA",
    "NEST_SHEET_SCHEMA",
    "SEX_RESULTS_SCHEMA",
    "TABLE_SCHEMAS",
    "TAGGING_SCHEMA",
    "read_table",
    "table_path",
]
