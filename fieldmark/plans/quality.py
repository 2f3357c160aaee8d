"""Snapshot checks over all five monitoring logs: coded values, column profiles, copies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmark.operators.summaries import repeated_rows, table_profile, union_all, value_domains

# Coded columns reviewed before cleaning, per table.
CODED_COLUMNS = {
    "banding": [
        "species",
        "sex",
        "capture_type",
        "age_class",
        "blood_sample_taken",
        "feather_sample_taken",
        "fecal_sample_taken",
        "tests_performed_desc",
    ],
    "sex_results": ["sex", "method"],
    "tagging": ["tag_model", "time_local_retrieve", "data_downloaded"],
    "nest_sheet": ["species", "plot", "chamber", "nest_type", "exclude"],
    "chick_weights": ["species", "plot"],
}

# Columns that only record a row's position and are left out when looking for copies.
POSITION_COLUMNS = {"nest_sheet": ["sheet_id", "line_no"], "chick_weights": ["row_seq"]}


def coded_value_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every value of the coded columns with its row count (nest sheets: nest lines only)."""
    frames = []
    for name, cols in CODED_COLUMNS.items():
        df = tables[name]
        if name == "nest_sheet":
            df = df.where(F.col("line_no") > 1)
        frames.append(value_domains(df, cols, name))
    return union_all(frames)


def snapshot_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Position, type, row count and null count of every column of every table."""
    return union_all([table_profile(df, name) for name, df in tables.items()])


def repeated_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table, rows that are exact copies of another row (position columns ignored)."""
    return union_all([repeated_rows(df, name, POSITION_COLUMNS.get(name, ())) for name, df in tables.items()])
