"""Membership and code-set expressions with explicit null handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_codes(c, codes: Iterable[str]) -> Column:
    """Exact membership; null for a null value (filters drop it)."""
    return _col(c).isin(list(codes))


def not_in(c, codes: Iterable[str]) -> Column:
    """True when the value is not in ``codes``; a null value counts as not in."""
    return ~F.coalesce(_col(c).isin(list(codes)), F.lit(False))


def code_group(c, groups: Mapping[str, Iterable[str]]) -> Column:
    """Name of the first group whose codes contain the value, else null.

    A CASE expression over literal sets: no lookup table, no join.
    """
    col = _col(c)
    expr = None
    for name, codes in groups.items():
        cond = col.isin(list(codes))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def code_sets_containing(c, groups: Mapping[str, Iterable[str]]) -> Column:
    """Sorted names of every group whose codes contain the value (maybe empty)."""
    col = _col(c)
    names = [F.when(col.isin(list(codes)), F.lit(name)) for name, codes in groups.items()]
    return F.array_sort(F.array_compact(F.array(*names)))
