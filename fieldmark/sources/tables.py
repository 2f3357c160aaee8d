"""Declared schemas of the five monitoring logs and a schema-checked parquet reader.

Reading with a declared schema (instead of inferring one per file) keeps types
stable across snapshots and lets the scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

BANDING_SCHEMA = T.StructType(
    [
        T.StructField("band_number", S),
        T.StructField("species", S),
        T.StructField("prefix", S),
        T.StructField("suffix", S),
        T.StructField("year", T.IntegerType()),
        T.StructField("handling_date", T.DateType()),
        T.StructField("colony", S),
        T.StructField("burrow_id", S),
        T.StructField("capture_type", S),
        T.StructField("age_class", S),
        T.StructField("sex", S),
        T.StructField("mass_g", T.DoubleType()),
        T.StructField("wing_mm", T.DoubleType()),
        T.StructField("blood_sample_taken", S),
        T.StructField("feather_sample_taken", S),
        T.StructField("fecal_sample_taken", S),
        T.StructField("tests_performed_desc", S),
        T.StructField("bander", S),
        T.StructField("notes", S),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

SEX_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("band_number", S),
        T.StructField("species", S),
        T.StructField("prefix", S),
        T.StructField("suffix", S),
        T.StructField("sex", S),
        T.StructField("method", S),
        T.StructField("lab_sample_id", S),
        T.StructField("result_date", T.DateType()),
    ]
)

TAGGING_SCHEMA = T.StructType(
    [
        T.StructField("band", S),
        T.StructField("species", S),
        T.StructField("prefix", S),
        T.StructField("suffix", S),
        T.StructField("year", T.IntegerType()),
        T.StructField("colony", S),
        T.StructField("burrow_id", S),
        T.StructField("bird_field_id", S),
        T.StructField("tag_id", S),
        T.StructField("tag_model", S),
        T.StructField("deploy_date", T.DateType()),
        T.StructField("time_utc_deploy", S),
        T.StructField("time_local_deploy", S),
        T.StructField("retrieve_date", T.DateType()),
        T.StructField("time_local_retrieve", S),
        T.StructField("data_downloaded", S),
        T.StructField("notes", S),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

NEST_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("species", S),
        T.StructField("plot", S),
        T.StructField("nest_id", S),
        T.StructField("chamber", S),
        T.StructField("nest_type", S),
        T.StructField("exclude", S),
        *[T.StructField(f"v{i:02d}", S) for i in range(1, 31)],
        T.StructField("field_comment", S),
        T.StructField("notes", S),
    ]
)

CHICK_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("species", S),
        T.StructField("nest_id", S),
        T.StructField("plot", S),
        T.StructField("chamber", S),
        T.StructField("date_clean", S),
        T.StructField("chick_weight", T.DoubleType()),
        T.StructField("observer", S),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", S),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", S),
    ]
)

TABLE_SCHEMAS = {
    "banding": BANDING_SCHEMA,
    "sex_results": SEX_RESULTS_SCHEMA,
    "tagging": TAGGING_SCHEMA,
    "nest_sheet": NEST_SHEET_SCHEMA,
    "chick_weights": CHICK_WEIGHTS_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
