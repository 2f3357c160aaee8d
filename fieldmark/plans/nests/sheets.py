"""Wide nest-check sheets to long observations, with day-label validation.

A sheet's first line holds, under each visit column ``vNN``, the day of year of
that visit. Each sheet is reduced to one row of day labels and filled-cell
counts, which is joined back to the nest lines by sheet id instead of relying
on file order, so any number of sheets with different visit days load in one
job. A sheet with a missing or non-numeric label above a filled cell is rejected whole; a
non-numeric label above empty cells only drops that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmark.config import NestSheetLayout
from fieldmark.functions.logic import not_in
from fieldmark.functions.text import blank_to_null, composite_label, is_blank, recode, whole_number
from fieldmark.operators.clean import blanks_to_null
from fieldmark.operators.reshape import wide_to_long

NEST_KEY = ["year", "species", "plot", "nest_id", "chamber"]
ID_TEXT = ["species", "plot", "nest_id", "chamber", "nest_type"]
OBSERVATION_COLUMNS = [
    "sheet_id",
    "line_no",
    "visit",
    "year",
    "species",
    "plot",
    "nest_id",
    "chamber",
    "nest_type",
    "nest_unique",
    "doy",
    "stage",
]


def _cells(df: DataFrame, ids: list[str], layout: NestSheetLayout) -> DataFrame:
    return wide_to_long(df, ids, layout.visits_in(df.columns), value_col="cell", position_col="visit")


def sheet_days(sheet: DataFrame, layout: NestSheetLayout = NestSheetLayout()) -> DataFrame:
    """One row per sheet with a label line: ``labels``, ``doys`` and ``filled`` arrays
    indexed by visit column, and ``rejected`` (an unreadable label above a filled cell).

    Two aggregates per sheet, both combined map-side: the label text over label
    lines only (a text maximum needs a sort-based aggregate, so it sees one line
    per sheet rather than every line), and a fixed-width count of filled cells
    per column over the nest lines. The checks are expressions over arrays of at
    most ``n_visits`` entries. A sheet without a label line has no day numbers
    and is left out.
    """
    sid = layout.sheet_col
    line = F.col(layout.line_col)
    vcols = layout.visits_in(sheet.columns)
    labels = sheet.where(line == layout.label_line).groupBy(sid).agg(*[F.max(v).alias(f"__l_{v}") for v in vcols])
    counts = sheet.where(line > layout.label_line).groupBy(sid).agg(*[F.count_if(~is_blank(v)).alias(f"__f_{v}") for v in vcols])
    per_sheet = labels.join(counts, sid, "left").select(
        sid,
        F.array(*[F.col(f"__l_{v}") for v in vcols]).alias("labels"),
        F.array(*[F.coalesce(F.col(f"__f_{v}"), F.lit(0)) for v in vcols]).alias("filled"),
    )
    per_sheet = per_sheet.withColumn("doys", F.transform("labels", lambda x: whole_number(x)))
    cells = F.arrays_zip(F.col("labels").alias("label"), F.col("doys").alias("doy"), F.col("filled").alias("n"))
    rejected = F.exists(cells, lambda c: c["doy"].isNull() & (c["n"] > 0))
    return per_sheet.withColumn("rejected", rejected)


def sheet_day_labels(sheet: DataFrame, layout: NestSheetLayout = NestSheetLayout(), days: DataFrame | None = None) -> DataFrame:
    """Per sheet and labelled visit column: label text, parsed day, filled cells and status.

    status is ``rejected`` (unreadable label over filled cells: the whole sheet
    is rejected), ``unreadable`` (unreadable label, empty column), ``repeated``
    (another column of the sheet has the same day) or ``ok``. ``days`` may be a
    stored :func:`sheet_days` table.
    """
    sid = layout.sheet_col
    days = days if days is not None else sheet_days(sheet, layout)
    repeats = F.transform("doys", lambda d: F.size(F.filter("doys", lambda e: e == d)))
    entries = F.arrays_zip(
        F.col("labels").alias("label"), F.col("doys").alias("doy"), F.col("filled").alias("n_filled"), repeats.alias("same")
    )
    rows = days.select(sid, F.posexplode(entries).alias("pos", "e")).where(F.col("e.label").isNotNull() | (F.col("e.n_filled") > 0))
    doy, n = F.col("e.doy"), F.col("e.n_filled")
    status = (
        F.when(doy.isNull() & (n > 0), F.lit("rejected"))
        .when(doy.isNull(), F.lit("unreadable"))
        .when(F.col("e.same") > 1, F.lit("repeated"))
        .otherwise(F.lit("ok"))
    )
    return rows.select(
        sid,
        (F.col("pos") + 1).alias("visit"),
        F.col("e.label").alias("label"),
        doy.alias("doy"),
        n.alias("n_filled"),
        status.alias("status"),
    )


def rejected_sheets(sheet: DataFrame, layout: NestSheetLayout = NestSheetLayout(), days: DataFrame | None = None) -> DataFrame:
    """Quarantine list: (sheet_id, visit, label, n_filled, reason) for each label that rejects a sheet."""
    return (
        sheet_day_labels(sheet, layout, days)
        .where(F.col("status") == "rejected")
        .select(
            layout.sheet_col,
            "visit",
            "label",
            "n_filled",
            F.lit("label is not a day number but cells below it are filled").alias("reason"),
        )
    )


def nest_lines(sheet: DataFrame, layout: NestSheetLayout = NestSheetLayout(), species: str | None = None) -> DataFrame:
    """Nest lines of one species (default: the layout's) and usable nest types, id text cleaned.

    Blank id text becomes null and plot aliases are recoded to canonical plots.
    """
    sp = layout.species if species is None else species
    lines = sheet.where(
        (F.col(layout.line_col) > layout.label_line) & (F.col("species") == sp) & not_in("nest_type", [layout.not_used_type])
    )
    lines = lines.withColumns({c: blank_to_null(c) for c in ID_TEXT})
    return lines.withColumn("plot", recode("plot", layout.plot_aliases))


def nest_unique(layout_cols=("nest_id", "chamber", "plot")):
    """Display label ``nest_id_chamber_plot``; missing parts print as ``NA``."""
    return composite_label(*layout_cols)


def nest_observations(sheet: DataFrame, layout: NestSheetLayout = NestSheetLayout(), days: DataFrame | None = None) -> DataFrame:
    """One row per nest line and visit with a recorded stage (text as written) and its day of year.

    Nest lines are joined to their sheet's day array before they are unpivoted,
    so the join moves lines, not cells, and the day of a cell is an array lookup.
    """
    sid = layout.sheet_col
    lines = nest_lines(sheet, layout)
    days = days if days is not None else sheet_days(sheet, layout)
    days = days.where(~F.col("rejected")).select(sid, "doys")
    ids = [sid, layout.line_col, "year", "species", "plot", "nest_id", "chamber", "nest_type"]
    dated = lines.select(*ids, *layout.visits_in(lines.columns)).join(days, sid, "inner")
    cells = _cells(dated, [*ids, "doys"], layout).where(~is_blank("cell"))
    obs = cells.withColumn("doy", F.element_at("doys", F.col("visit"))).where(F.col("doy").isNotNull())
    return obs.select(
        sid,
        F.col(layout.line_col).alias("line_no"),
        "visit",
        "year",
        "species",
        "plot",
        "nest_id",
        "chamber",
        "nest_type",
        nest_unique().alias("nest_unique"),
        "doy",
        F.col("cell").alias("stage"),
    )


def store_observations(sheet: DataFrame, out: str) -> DataFrame:
    """Write ``rejected_sheets`` and ``nest_observations`` under ``out``; return the stored observations.

    The day labels are validated once and stored (``_sheet_days``) for both.
    """
    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return sheet.sparkSession.read.schema(df.schema).parquet(f"{out}/{name}")

    days = written(sheet_days(sheet), "_sheet_days")
    written(rejected_sheets(sheet, days=days), "rejected_sheets")
    return written(nest_observations(sheet, days=days), "nest_observations")


def cleaned_lines(sheet: DataFrame, layout: NestSheetLayout = NestSheetLayout()) -> DataFrame:
    """All nest lines (every species and type), blank text as null, plot aliases recoded."""
    lines = blanks_to_null(sheet.where(F.col(layout.line_col) > layout.label_line))
    return lines.withColumn("plot", recode("plot", layout.plot_aliases))
