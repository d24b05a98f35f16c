"""CRM record scans on small hand-built pages, including dirty ones."""

import datetime as dt
import json

from pyspark.sql import functions as F

from keelson.catalog import HUBSPOT, SALESFORCE, crm_object
from keelson.operators.latest import latest_loaded
from keelson.operators.normalize import type_hubspot_records, type_salesforce_records, valid
from keelson.sources.bulk_csv import bulk_page_records
from keelson.sources.crm_pages import list_page_records

PAGE_DDL = ("organisation_id string, object_name string, load_id string, page_no int, cursor string, "
            "next_cursor string, fetched_at timestamp, error string, body string")
BULK_DDL = ("organisation_id string, object_name string, load_id string, page_no int, locator string, "
            "next_locator string, fetched_at timestamp, csv_text string")


def _page(org, load, page_no, at, results):
    return (org, "Companies", load, page_no, None, None, at, None, json.dumps({"results": results}))


def test_hubspot_typing_rejects_and_latest(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    # Pages made up for the test, dirty on purpose.
    rows = [
        _page("t1", "L1", 0, t1, [
            {"id": "1", "properties": {"name": "Acme", "employee_count": "12.9",
                                       "hs_lastmodifieddate": "2026-01-01T00:00:00Z"}},
            {"id": "", "properties": {"name": "no id"}},
            {"id": " ", "properties": None, "updatedAt": "1767225600000"},
            {"properties": {"name": "missing id"}},
        ]),
        # loaded later with an older modification time: still wins
        _page("t1", "L2", 0, t2, [{"id": "1", "properties": {"name": "acme old", "employee_count": "n/a",
                                                              "hs_lastmodifieddate": "2025-01-01T00:00:00Z"}}]),
        _page("t2", "L3", 0, t1, [{"id": "1", "properties": {"name": "other tenant", "employee_count": "1,200"}}]),
        ("t3", "Companies", "L4", 0, None, None, t1, "boom", None),
        ("t3", "Companies", "L5", 0, None, None, t1, None, "{not json"),
    ]
    pages = spark.createDataFrame(rows, PAGE_DDL)
    typed = type_hubspot_records(list_page_records(pages), crm_object(HUBSPOT, "Companies"))
    assert typed.filter("reason is not null").count() == 2
    latest = {(r.organisation_id, r.id): r for r in latest_loaded(valid(typed)).collect()}
    assert set(latest) == {("t1", "1"), ("t1", " "), ("t2", "1")}
    assert latest[("t1", "1")].name == "acme old" and latest[("t1", "1")].employee_count is None
    assert latest[("t1", " ")].updated_at == dt.datetime(2026, 1, 1)
    assert latest[("t2", "1")].employee_count is None


def test_bulk_csv_quoting_and_types(spark):
    # A CSV page made up for the test: quoted comma, doubled quotes and a line break in one field.
    csv_text = ('Id,Name,StageName,Amount,Probability,AccountId,CloseDate\n'
                '006A,"Big, ""quoted""\nname",Won, 12.5 ,abc,001A,2026-03-04\n'
                ',No id,Lost,1,2,001B,2026-03-04T05:06:07.000+0000\n'
                '006C,Short row\n')
    pages = spark.createDataFrame([("t1", "Opportunities", "J1", 0, None, None, dt.datetime(2026, 1, 1), csv_text)],
                                  BULK_DDL)
    typed = type_salesforce_records(bulk_page_records(pages), crm_object(SALESFORCE, "Opportunities"))
    rows = {r.position: r for r in typed.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].name == 'Big, "quoted"\nname' and rows[1].amount == 12.5 and rows[1].probability is None
    assert rows[1].close_date == dt.datetime(2026, 3, 4)
    assert rows[2].reason is not None and rows[2].close_date == dt.datetime(2026, 3, 4, 5, 6, 7)
    assert rows[3].name == "Short row" and rows[3].stage_name is None and rows[3].reason is None


def test_contract_term_header_alias(spark):
    csv_text = "Id,AccountId,Status,ContractTerm,StartDate\n800A,001A,Draft,12.9,2026-01-27\n"
    pages = spark.createDataFrame([("t1", "Contracts", "J1", 0, None, None, dt.datetime(2026, 1, 1), csv_text)],
                                  BULK_DDL)
    r = type_salesforce_records(bulk_page_records(pages), crm_object(SALESFORCE, "Contracts")).collect()[0]
    assert r.contract_term_months == 12 and r.start_date == dt.datetime(2026, 1, 27)


def test_splitting_many_csv_pages_holds_few_fields_at_once():
    import tracemalloc

    import pyarrow as pa

    from keelson.sources import bulk_csv
    page = "Id,Name,Status\n" + "".join(f"{n},name {n},open\n" for n in range(2_000)) + "short\n"
    split = bulk_csv._make_split_udf().func
    tracemalloc.start()
    try:
        records = pa.concat_arrays(list(split(iter([pa.array([page, None, "", *[page] * 97])]))))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(records) == 100 and records[1].as_py() is None and records[2].as_py() == []
    assert all(len(records[n]) == 2_002 for n in range(3, 100)) and records[99].as_py()[-1] == ["short", None, None]
    # All 590,000 fields as Python strings would take over 20 MB.
    assert peak < 10_000_000


def test_csv_pages_are_split_without_python_by_the_rules_of_the_csv_module(spark):
    import random

    import pyarrow as pa

    from keelson.sources import bulk_csv
    # Pages made up for the test: quotes, commas and line ends in any order, most of them malformed.
    rng = random.Random(7)
    parts = ['"', '"', '""', ",", ",", "\n", "\r", "\r\n", " ", "a", "é𝒳", "\\", "$1"]
    texts = [None, "", "\n", '"', 'a,"b\n', 'a,b\n"x, ""y""\nz"q",2,3\n\n1']
    texts += ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3_000)]
    expected = pa.concat_arrays(list(bulk_csv._make_split_udf().func(iter([pa.array(texts)])))).to_pylist()
    split = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", bulk_csv.split_csv_page(F.col("t")).alias("records"))
    assert [r.records for r in split.orderBy("n").collect()] == expected
    # A field with very many doubled quotes, and a record with very many fields.
    long = spark.range(1).select(F.concat(F.lit('A\n"'), F.repeat(F.lit('""'), 300_000), F.lit('"\n'), F.repeat(F.lit("b,"), 300_000)).alias("t"))
    assert long.select(F.length(bulk_csv.split_csv_page(F.col("t"))[1][0])).first()[0] == 300_000

    pages = spark.range(1).selectExpr("'t1' organisation_id", "'Contracts' object_name", "'J1' load_id", "0 page_no", "now() fetched_at", "'Id\n1' csv_text")
    assert "Python" not in bulk_page_records(pages)._jdf.queryExecution().executedPlan().toString()


def test_csv_header_is_worked_out_before_the_explode(spark):
    pages = spark.createDataFrame([("t1", "Contracts", "J1", 0, None, None, dt.datetime(2026, 1, 1), "Id,ContractTerm\n1,2\n")], BULK_DDL)
    plan = bulk_page_records(pages)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate", 1)
    assert "contract_term_months" in below and "contract_term_months" not in above
