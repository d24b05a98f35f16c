"""Loads that go on after a first sync, and values that once stopped or changed a job."""

import json
import os
from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from keelson.functions.parsing import day_of_seconds, parse_timestamp
from keelson.session import dataset_root
from keelson.sources.bulk_csv import FIELDS_AT_ONCE, _make_split_udf, split_csv_page

PAGE = "organisation_id string, object_name string, load_id string, page_no int, cursor string, next_cursor string, fetched_at timestamp, error string, body string"
RUN = ("load_id string, service string, object_name string, organisation_id string, status string, cursor string, row_count int, "
       "retry_count int, error string, created_at timestamp, updated_at timestamp")


def _capture(spark, base, n_pages, status):
    """Write captured pages with one made-up deal each, and their run."""
    def body(k):
        return json.dumps({"results": [{"id": str(k), "properties": {"deal_name": f"deal {k}", "hs_lastmodifieddate": f"2026-01-0{k + 1}T00:00:00Z"}}]})

    at = datetime(2026, 1, 9)
    pages = [("org", "Deals", "load", k, None, None, at.replace(minute=k), None, body(k)) for k in range(n_pages)]
    spark.createDataFrame(pages, PAGE).write.mode("overwrite").parquet(f"{base}/crm_pages.parquet")
    spark.createDataFrame([("load", "hubspot", "Deals", "org", status, None, None, 0, None, at, at)], RUN).write.mode("overwrite").parquet(f"{base}/load_runs.parquet")


def test_only_points_in_time_are_parsed(spark):
    texts = ["12:30:00", "2026-03", "2026-03-04 05:06:07 Europe/Paris", "2026-03-04T05:06:07+02:00", "2026-03-04", "0001745465229157"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t").alias("p")).collect()
    assert [r.p for r in rows] == [None, None, None, datetime(2026, 3, 4, 3, 6, 7), datetime(2026, 3, 4), datetime(2025, 4, 24, 3, 27, 9, 157000)]


def test_day_of_a_time_beyond_the_calendar_is_null(spark):
    row = spark.sql("select cast('99999999999999.0' as decimal(20,6)) a, cast('1745465229.5' as decimal(20,6)) b").select(
        day_of_seconds("a").alias("a"), day_of_seconds("b").cast("string").alias("b")).first()
    assert (row.a, row.b) == (None, "2025-04-24")


def test_a_csv_field_may_be_longer_than_the_usual_limit(spark):
    page = spark.range(1).select(F.concat(F.lit("Id,Name\n1,"), F.repeat(F.lit("x"), 200_000)).alias("t"))
    assert page.select(F.length(split_csv_page(F.col("t"))[1][1])).first()[0] == 200_000


def test_csv_pages_that_arrive_together_are_handed_on_in_pieces(spark):
    text = "Id,Name\n" + "1,x\n" * FIELDS_AT_ONCE
    pieces = list(_make_split_udf().func(iter([pa.array([text] * 3 + ["Id\n2"])])))
    assert [len(piece) for piece in pieces] == [1, 1, 1, 1]
    assert pieces[3].to_pylist() == [[["Id"], ["2"]]]


def test_storage_root_does_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    spark.conf.set("keelson.warehouse.dir", str(tmp_path))
    try:
        roots = set()
        for folder in ("/", str(tmp_path)):
            monkeypatch.chdir(folder)
            roots.add(dataset_root(spark, "file:///data/captured"))
            roots.add(dataset_root(spark, os.path.abspath("/data/captured")))
        assert len(roots) == 1
    finally:
        spark.conf.unset("keelson.warehouse.dir")
