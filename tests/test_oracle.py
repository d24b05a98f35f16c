"""Each job against its DuckDB statement, on the smallest tables and on the odd-rows tables."""

import os

import pytest

import compare
from keelson.plans import  crm, crm_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hubspot_dead_letters_match_sql(spark, data_dir, folder):
    from pyspark.sql import functions as F
    base = os.path.join(data_dir, folder)
    report = crm.dead_letter_report(spark, base).filter(F.col("service") == "hubspot").drop("record")
    cols, got = compare.spark_rows(report)
    expected = compare.duck_rows(compare.duck(base), crm_sql.HUBSPOT_REJECTED_OCCURRENCES_SQL, cols)
    assert got == expected, compare.diff(got, expected)
    assert report.count() == report.select("load_id", "object_name", "page_no", "position").distinct().count()
