"""Date expressions for field-written dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmark.functions.text import WHITESPACE, trim_whitespace

MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$"


def parse_month_day_year(c, pivot: int = 69) -> Column:
    """Parse ``m/d/yy`` or ``m/d/yyyy`` text after trimming whitespace.

    Two-digit years ``pivot``-99 are 19xx and 00-(pivot-1) are 20xx; four-digit
    years are taken as written. Other text, trailing text or an impossible day
    (``2/30/23``) gives null.

    One regular-expression match validates the text; the parts then come from
    a plain split on ``/``, which is about twice as fast as extracting each
    group with its own match.
    """
    text = trim_whitespace(c, WHITESPACE)
    ok = text.rlike(MDY_PATTERN)
    parts = F.split(text, "/")
    month = F.try_element_at(parts, F.lit(1)).try_cast("int")
    day = F.try_element_at(parts, F.lit(2)).try_cast("int")
    year_text = F.try_element_at(parts, F.lit(3))
    year_num = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) == 4, year_num)
        .when(year_num >= pivot, year_num + 1900)
        .otherwise(year_num + 2000)
    )
    iso = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month.cast("string"), day.cast("string"))
    return F.when(ok, F.try_to_date(iso, "yyyy-M-d"))


def day_of_year(c) -> Column:
    """Day of year, 1 to 366."""
    return F.dayofyear(c if isinstance(c, Column) else F.col(c))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    col = ts if isinstance(ts, Column) else F.col(ts)
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))
