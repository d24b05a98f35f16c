"""Repeated page captures count once, without moving page bodies; rejects need one read of a service's pages."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from keelson.catalog import HUBSPOT, SALESFORCE, crm_object
from keelson.plans import crm, runs, storage
from keelson.plans.crm_records import records_of_pages
from keelson.sources.raw import RAW_SCHEMAS

AT = dt.datetime(2026, 1, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_identical_captures_count_once(spark):
    # Pages made up for the test: the second repeats the first, the third differs from it in its next cursor only, the fourth in its body.
    def page(name, cursor, next_cursor):
        return ("t1", "Companies", "L1", 0, cursor, next_cursor, AT, None, json.dumps({"results": [{"id": "1", "properties": {"name": name}}]}))

    pages = spark.createDataFrame([page("a", "c", None), page("a", "c", None), page("a", None, "c"), page("b", "c", None)], RAW_SCHEMAS["crm_pages"])
    obj = crm_object(HUBSPOT, "Companies")
    assert sorted(r.name for r in records_of_pages(pages, obj).collect()) == ["a", "a", "b"]
    assert records_of_pages(pages, obj, distinct=False).count() == 4
    assert records_of_pages(pages.limit(0), obj).count() == 0
    bulk = spark.createDataFrame([("t1", "Contracts", "J1", 0, None, None, AT, "Id,Status\n8,Draft\n")] * 2, RAW_SCHEMAS["bulk_pages"])
    assert [r.id for r in records_of_pages(bulk, crm_object(SALESFORCE, "Contracts")).collect()] == ["8"]


def test_no_page_body_is_shuffled(spark, small):
    for job in (runs.load_progress, runs.load_reconciliation, runs.sync_summary, crm.dead_letter_report, crm.rejected_record_summary):
        shuffles = re.findall(r"Exchange hashpartitioning\(.*", _plan(job(spark, small)))
        assert shuffles and not any(re.search(r"\b(body|csv_text)#", line) for line in shuffles), job.__name__


def test_rejects_are_typed_by_their_object_in_one_read_a_service(spark, tmp_path):
    # Pages made up for the test, with records that lack an id.
    crm_rows = [("t1", "Companies", "L1", 0, None, None, AT, None, json.dumps({"results": [{"id": "1"}, {"id": "", "properties": {"name": "Acme", "employee_count": "7"}}]}))] * 2
    bulk_rows = [("t1", "Opportunities", "J1", 0, None, None, AT, "Id,Name,Amount\n,Lost,12.5\n6,Kept,1\n"), ("t1", "Contracts", "J2", 0, None, None, AT, "Id,Status,ContractTerm\n,Draft,12\n")]
    for name, rows in (("crm_pages", crm_rows), ("bulk_pages", bulk_rows)):
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    report = crm.dead_letter_report(spark, str(tmp_path))
    assert _plan(report).count("FileScan") == 2
    found = {(r.load_id, r.position): json.loads(r.record) for r in report.collect()}
    assert set(found) == {("L1", 1), ("J1", 1), ("J2", 1)}
    assert found["L1", 1]["name"] == "Acme" and found["L1", 1]["employee_count"] == 7 and "amount" not in found["L1", 1]
    assert found["J1", 1]["amount"] == 12.5 and found["J1", 1]["id"] is None
    assert found["J2", 1]["status"] == "Draft" and list(found["J2", 1]) == crm_object(SALESFORCE, "Contracts").column_names


def test_preview_ranks_rows_before_the_shuffle(spark, small):
    preview = storage.landing_preview(spark, small, limit=2)
    assert "WindowGroupLimit" in _plan(preview)
    assert preview.where(F.size("first_rows") != F.least("row_count", F.lit(2))).count() == 0
    positions = [tuple(json.loads(row)[k] for k in ("fetched_at", "page_no", "position")) for row in
                 preview.where("path like '%/hubspot/deals/%' and row_count > 1").first().first_rows]
    assert positions == sorted(positions)
