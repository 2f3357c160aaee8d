"""Changelog folders: per-key latest batch, and compactions that readers start from."""

import os

from pyspark.sql import types as T

from fieldmark.streaming.changelog import (
    compact_changes,
    compacted_path,
    latest_batch_rows,
    latest_by_key,
    read_changes,
    write_changes,
)

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _batches(spark, path):
    # Every stored batch read straight from its folder, ignoring compactions.
    full = T.StructType(list(SCHEMA.fields)).add("batch_id", "long")
    return spark.read.schema(full).parquet(path)


def _rows(df):
    return sorted(map(tuple, df.select("k", "v", "batch_id").collect()), key=repr)


def test_compaction_keeps_each_keys_latest_batch(spark, tmp_path):
    path = str(tmp_path / "changes")
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), ("a", 3), (None, 2)],  # two rows for one key in one batch
        [("b", 4)],
        [("c", 5), ("a", 6)],
    ]
    for i, rows in enumerate(batches[:3]):
        write_changes(spark.createDataFrame(rows, SCHEMA), path, i)
    assert compact_changes(spark, path, SCHEMA, ["k"], upto=1) == 1
    assert compact_changes(spark, path, SCHEMA, ["k"], upto=0) == 1  # older than the newest compaction: nothing written
    assert not os.path.exists(f"{compacted_path(path)}/upto=0")
    write_changes(spark.createDataFrame(batches[3], SCHEMA), path, 3)

    expected = _rows(latest_batch_rows(_batches(spark, path), ["k"]))
    assert expected == sorted([("a", 6, 3), ("b", 4, 2), ("c", 5, 3), (None, 2, 1)], key=repr)
    assert _rows(latest_batch_rows(read_changes(spark, path, SCHEMA), ["k"])) == expected
    # The reader skips the batches the compaction covers.
    assert read_changes(spark, path, SCHEMA).count() == 4 + 1 + 2

    assert compact_changes(spark, path, SCHEMA, ["k"]) == 3
    assert _rows(read_changes(spark, path, SCHEMA)) == expected
    one_per_key = {r.k: r.v for r in latest_by_key(read_changes(spark, path, SCHEMA).where("k <> 'a' OR k IS NULL"), ["k"]).collect()}
    assert one_per_key == {"b": 4, "c": 5, None: 2}


def test_incomplete_compaction_is_ignored(spark, tmp_path):
    path = str(tmp_path / "changes")
    write_changes(spark.createDataFrame([("a", 1)], SCHEMA), path, 0)
    write_changes(spark.createDataFrame([("a", 2)], SCHEMA), path, 1)
    # A compaction interrupted before it finished: its folder has no _SUCCESS marker.
    partial = f"{compacted_path(path)}/upto=1"
    spark.createDataFrame([("a", 99, 1)], "k string, v long, batch_id long").write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert _rows(latest_batch_rows(read_changes(spark, path, SCHEMA), ["k"])) == [("a", 2, 1)]
