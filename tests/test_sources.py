"""CSV ingest: exported sheets with a date header and a label row, headers, and the CSV sink."""

from pyspark.sql import functions as F

from fieldmark.operators.clean import open_writers, tag_quarantine, write_with_quarantine
from fieldmark.plans.nests.sheets import nest_observations

SHEET = """Year,Species,Plot,Nest ID,Chamber,Control / Experiment / Not Used,Exclude?,19-Jun,23-Jun,29-Jun,Field Comment #,Notes
,,,,,,,170,174,180,,
2023,RAZO,RAZO colony,1,A,Control,,E,D,FE,,"deep, ""wet""
crevice"
2023,RAZO,RAZO Jumble,1,A,,Y,A*E,,N,,
2023,RAZO,colony,2,A,Not Used,,E,E,E,,
2023,ATPU,colony,3,A,Control,,E,E,D,,
2023,RAZO,colony,4,A,Control,,,,,,
"""


def test_quarantine_of_an_earlier_run_is_replaced(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = lambda *keys: tag_quarantine(spark.createDataFrame([(k,) for k in keys], "band string"), "band")
    assert write_with_quarantine(rows("a", None), out).count() == 1
    assert write_with_quarantine(rows("a", "b"), out).count() == 2
    assert not (tmp_path / "out" / "part=quarantine").exists()
    assert write_with_quarantine(rows(None, ""), out).count() == 0
    assert write_with_quarantine(rows("a").limit(0), out).count() == 0


def test_log_exports_report_unreadable_dates(spark, tmp_path):
    from fieldmark.runs import ingest_log_exports

    (tmp_path / "banding.csv").write_text(
        'Band Number,Species,Handling Date,Notes\n0001-00001, RAZO,7/4/2023,"a, ""b""\nc"\n0001-00002,,2023-07-05,\n0001-00003,,2/30/23,\n0001-00004,,,\n0001-00005,NA,7/8/23,\n'
    )
    (tmp_path / "tagging.csv").write_text("Band,Deploy Date,Retrieve Date\n0001-00001,7/5/23,soon\n0001-00001,7/6/23,8/1/23\n")
    out = str(tmp_path / "out")
    rows = {(r.log, r.band_number, r.species, str(r.field_date), str(r.retrieve_date)) for r in ingest_log_exports(spark, str(tmp_path), out).collect()}
    assert rows == {
        ("banding", "0001-00001", " RAZO", "2023-07-04", "None"),
        ("banding", "0001-00004", None, "None", "None"),
        ("banding", "0001-00005", "NA", "2023-07-08", "None"),
        ("tagging", "0001-00001", None, "2023-07-06", "2023-08-01"),
    }
    reasons = lambda log: [r.quarantine_reason for r in spark.read.parquet(f"{out}/{log}").where("part = 'quarantine'").collect()]
    assert reasons("banding") == ["unreadable handling_date"] * 2
    assert reasons("tagging") == ["unreadable retrieve_date"]


def test_rows_are_not_sorted_to_part_the_quarantine(spark, tmp_path):
    # Without a sort the tasks' rows keep their order, and the session its setting.
    name, before = "spark.sql.maxConcurrentOutputFileWriters", spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    with open_writers(spark, 2):
        assert spark.conf.get(name) == "2"
    assert spark.conf.get(name) == before
    keys = spark.range(6).select(F.when(F.col("id") % 2 == 0, F.col("id").cast("string")).alias("band"))
    assert write_with_quarantine(tag_quarantine(keys, "band"), str(tmp_path / "out")).count() == 3
    assert spark.conf.get(name) == before
