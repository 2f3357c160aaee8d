"""End-to-end runs that read the logs and write the outputs a field team uses.

``bird_registry_run`` writes the core bird table and the logger retrieval list
(both the full list and the sorted de-duplicated working copy) as headed CSV.
``nest_success_run`` validates the sheets' day labels, writes the rejected-sheet
quarantine and the long observations, and writes the nest classification as
headed CSV. ``ingest_log_exports`` turns exported banding and deployment logs
into typed tables. Each output replaces the previous one at its path.

Command line::

    python -m fieldmark.runs registry --root /data/snapshot --out /shared/outputs
    python -m fieldmark.runs nests --root /data/snapshot --out /shared/outputs
    python -m fieldmark.runs nests --root /data/exports --format csv

With ``--format csv`` the logs are spreadsheet exports: ``banding.csv``,
``sex_results.csv``, ``tagging.csv``, ``chick_weights.csv`` and a folder
``nest_sheet/`` of exported nest sheets.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmark.operators.clean import blanks_to_null, write_with_quarantine
from fieldmark.plans.nests import milestones as ms
from fieldmark.plans.nests import outcome as oc
from fieldmark.plans.nests import sheets as sh
from fieldmark.plans.nests import weights as wt
from fieldmark.plans.registry import core as rc
from fieldmark.session import build_session, new_run_dir
from fieldmark.sources.csv import read_csv, write_csv
from fieldmark.sources.sheets import EXPORT_RENAMES, conform, read_log, read_nest_sheets
from fieldmark.sources.tables import TABLE_SCHEMAS


def _written(spark: SparkSession, outputs: dict[str, tuple[str, str]]) -> DataFrame:
    """(output, path, n_rows) of each written output, counted from the stored files."""
    frames = []
    for name, (path, fmt) in outputs.items():
        df = read_csv(spark, path) if fmt == "csv" else spark.read.parquet(path)
        frames.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("output"), F.lit(path).alias("path"), "n_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bird_registry_run(spark: SparkSession, root: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read banding, sex results and tagging; write both registry outputs; return what was written."""
    out = out_dir or new_run_dir(spark, "bird_registry_run")
    banding = read_log(spark, root, "banding", fmt)
    sex = read_log(spark, root, "sex_results", fmt)
    tagging = read_log(spark, root, "tagging", fmt)
    outputs = {
        "core_bird_table": (f"{out}/core_bird_table", "csv"),
        "tags_to_retrieve": (f"{out}/tags_to_retrieve", "csv"),
        "tags_to_retrieve_distinct": (f"{out}/tags_to_retrieve_distinct", "csv"),
    }
    # Per-band facts are aggregated once and stored in the run folder; the three
    # outputs read the stored table instead of re-aggregating the logs.
    rc.bird_facts(banding, sex, tagging).write.mode("overwrite").parquet(f"{out}/_bird_facts")
    facts = spark.read.parquet(f"{out}/_bird_facts")
    write_csv(rc.core_bird_table(banding, sex, tagging, facts), outputs["core_bird_table"][0])
    write_csv(rc.tags_to_retrieve(banding, sex, tagging, facts), outputs["tags_to_retrieve"][0])
    write_csv(rc.tags_to_retrieve_distinct(banding, sex, tagging, facts), outputs["tags_to_retrieve_distinct"][0])
    return _written(spark, outputs)


def nest_success_run(spark: SparkSession, root: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the sheets and weighings; quarantine rejected sheets; write observations and the classification."""
    out = out_dir or new_run_dir(spark, "nest_success_run")
    sheet = read_nest_sheets(spark, root, fmt, out)
    weights = read_log(spark, root, "chick_weights", fmt)
    outputs = {
        "rejected_sheets": (f"{out}/rejected_sheets", "parquet"),
        "nest_observations": (f"{out}/nest_observations", "parquet"),
        "nest_success": (f"{out}/nest_success", "csv"),
    }
    obs = sh.store_observations(sheet, out)
    fledge = wt.fledge_weight_summary(wt.clean_weights(weights))
    classified = oc.nest_success(ms.nest_summary(obs, fledge))
    write_csv(classified, outputs["nest_success"][0])
    return _written(spark, outputs)


def ingest_log_exports(spark: SparkSession, exports: str, out_dir: str | None = None, missing: str = "") -> DataFrame:
    """Read ``banding.csv`` and ``tagging.csv``, write both logs typed, and return who was handled or tagged, where and when.

    Rows with a date that is not written month/day/year go to each log's
    quarantine, with the reason. Blank cells are null, and so are those of the text
    ``missing``; by default ``NA`` is text like any other, as a species or colony
    may be coded so.
    """
    out = out_dir or new_run_dir(spark, "log_exports_ingest")
    columns = ["species", "prefix", "suffix", "year", "colony"]
    rows = []
    for name, ring, day in (("banding", "band_number", "handling_date"), ("tagging", "band", "deploy_date")):
        exported = read_csv(spark, f"{exports}/{name}.csv", missing=missing)
        typed = blanks_to_null(conform(exported, TABLE_SCHEMAS[name], EXPORT_RENAMES.get(name), "quarantine_reason"))
        stored = write_with_quarantine(typed, f"{out}/{name}")
        back = F.col("retrieve_date") if name == "tagging" else F.lit(None).cast("date")
        dates = [F.col(day).alias("field_date"), back.alias("retrieve_date")]
        rows.append(stored.select(F.lit(name).alias("log"), F.col(ring).alias("band_number"), *columns, *dates))
    return rows[0].union(rows[1])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("run", choices=["registry", "nests"])
    parser.add_argument("--root", required=True, help="folder holding the logs as <table>.parquet")
    parser.add_argument("--out", default=None, help="output folder (default: a new folder under spark.checkpoint.dir)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="parquet tables or spreadsheet exports")
    args = parser.parse_args(argv)
    spark = build_session("fieldmark-" + args.run)
    fn = bird_registry_run if args.run == "registry" else nest_success_run
    fn(spark, args.root, args.out, args.format).show(truncate=False)


if __name__ == "__main__":
    main()
