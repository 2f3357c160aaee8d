"""Text cleaning expressions for hand-entered spreadsheet cells."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Exactly ``''`` becomes null; any other text, whitespace included, stays."""
    return F.nullif(_col(c), F.lit(""))


def is_blank(c) -> Column:
    """True for null or ``''`` (never null itself)."""
    col = _col(c)
    return col.isNull() | (col == F.lit(""))


def trim_whitespace(c, chars: str = WHITESPACE) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(_col(c), F.lit(chars))


def recode(c, mapping: Mapping[str, str]) -> Column:
    """Replace exact aliases (``{'colony': 'MAIN'}``); other values pass through."""
    col = _col(c)
    if not mapping:
        return col
    expr = None
    for old, new in mapping.items():
        expr = (F.when(col == F.lit(old), F.lit(new))) if expr is None else expr.when(col == F.lit(old), F.lit(new))
    return expr.otherwise(col)


def composite_label(*cols, sep: str = "_", missing: str = "NA") -> Column:
    """Join parts with ``sep``; a missing part prints as ``missing``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit(missing)) for c in cols])


def whole_number(c, strip: str = " ") -> Column:
    """Text read as a non-negative whole number after trimming ``strip``; else null."""
    trimmed = F.btrim(_col(c), F.lit(strip))
    return F.when(trimmed.rlike(r"^[0-9]{1,9}$"), trimmed.try_cast("int"))
