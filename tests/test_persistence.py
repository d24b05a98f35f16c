"""Persisting jobs: replays change nothing visible, compaction keeps the latest rows, stream equals batch."""

import os

import pytest
from pyspark.sql import functions as F

import compare
from keelson.catalog import HUBSPOT
from keelson.operators.ranking import global_position, position_within
from keelson.plans import storage
from keelson.plans.crm_records import latest_table


@pytest.fixture()
def warehouse(spark, tmp_path):
    spark.conf.set("keelson.warehouse.dir", str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset("keelson.warehouse.dir")


def test_compaction_keeps_latest_rows_sorted(spark, small, warehouse):
    compacted = storage.compact_table(spark, small)
    assert compare.spark_rows(compacted)[1] == compare.spark_rows(latest_table(spark, small, HUBSPOT, "Deals"))[1]
    files = compacted.select(F.input_file_name().alias("f"), "organisation_id", "id").collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r.f, []).append((r.organisation_id, r.id))
    assert all(rows == sorted(rows) for rows in by_file.values())


def test_global_position_equals_row_number(spark):
    from pyspark.sql import Window
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id").alias("u"))
    order = [F.col("k").desc(), F.col("u").asc()]
    got = {(r.u, r.position) for r in global_position(df, order, partitions=5).collect()}
    want = {(r.u, r.p) for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_position_within_equals_row_number_with_a_huge_group(spark):
    from pyspark.sql import Window
    # one group holds most rows, so it spans several ranges
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string")).alias("g"),
        (F.col("id") * 7919 % 500).alias("k"), F.col("id").alias("u"))
    order = [F.col("k").asc(), F.col("u").asc()]
    got = {(r.u, r.position) for r in position_within(df, ["g"], order, partitions=6).collect()}
    want = {(r.u, r.p) for r in df.withColumn("p", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
            .collect()}
    assert got == want
