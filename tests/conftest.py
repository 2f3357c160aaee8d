import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fieldmark.session import JOB_CONF
from fieldmark.sources.tables import TABLE_SCHEMAS

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("fieldmark-tests").config("spark.sql.shuffle.partitions", "8")
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="fieldmark-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def tables(spark, tmp_path):
    """Write small hand-built tables as parquet with the declared schemas; returns the folder."""

    def write(**rows_by_table):
        for name, rows in rows_by_table.items():
            schema = TABLE_SCHEMAS[name]
            full = [tuple(r) + (None,) * (len(schema.fields) - len(r)) for r in rows]
            spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
