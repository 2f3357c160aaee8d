"""Reference SQL (DuckDB dialect) for the snapshot checks in :mod:`fieldmark.plans.quality`."""

from fieldmark.plans.quality import CODED_COLUMNS, POSITION_COLUMNS
from fieldmark.sources.tables import TABLE_SCHEMAS

_TABLES = ["banding", "sex_results", "tagging", "nest_sheet", "chick_weights"]

VALUE_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n_rows "
    f"FROM {t}{' WHERE line_no > 1' if t == 'nest_sheet' else ''} GROUP BY {c}"
    for t, cols in CODED_COLUMNS.items()
    for c in cols
)

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {i + 1} AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, count(*) AS n_rows, count(*) - count({f.name}) AS n_nulls FROM {t}"
    for t in _TABLES
    for i, f in enumerate(TABLE_SCHEMAS[t].fields)
)

REPEATED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT *{' EXCLUDE (' + ', '.join(POSITION_COLUMNS[t]) + ')' if t in POSITION_COLUMNS else ''} FROM {t})) AS n_distinct, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT *{' EXCLUDE (' + ', '.join(POSITION_COLUMNS[t]) + ')' if t in POSITION_COLUMNS else ''} FROM {t})) AS n_repeated"
    for t in _TABLES
)
