"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldmark.session import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` of a snapshot folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage, so that a lost executor costs one scan and not the
    work before it. It also gives joins the table's real size, by which Spark
    decides on a broadcast, and an exchange of its own for each side, without
    which hot keys cannot be split.

    Where the other side holds whole texts, callers ask for a merge join: a job
    then has one plan, and one need for memory and disk per row, at every size.
    """
    path = new_run_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
