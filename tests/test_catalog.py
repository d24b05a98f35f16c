"""View catalog, table profiles and view integrity against counts stated in SQL."""

import json
import os

import compare
from keelson.plans import chat_sql, crm_sql, storage


def _count(con, sql, where=""):
    return con.execute(f"SELECT count(*) FROM ({sql}) t {where}").fetchone()[0]


def test_view_catalog_counts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    con = compare.duck(base)
    got = {r.view_name: (list(r.inputs), r.rows) for r in storage.view_catalog(spark, base).collect()}
    assert len(got) == 21
    assert got["v_bronze_hubspot_companies_latest"] == (["bronze_hubspot_companies"],
                                                        _count(con, crm_sql.LATEST_HUBSPOT_COMPANIES_SQL))
    assert got["v_bronze_hubspot_lineitems_latest"][1] == _count(con, crm_sql.LATEST_HUBSPOT_LINE_ITEMS_SQL)
    assert got["v_hubspot_deal_pipeline"] == (
        ["bronze_hubspot_companies", "bronze_hubspot_deals", "bronze_hubspot_pipelines"],
        _count(con, crm_sql.DEAL_VIEW_SQL))
    assert got["v_slack_compliance_timeline"][1] == _count(con, chat_sql.COMPLIANCE_TIMELINE_SQL)
    assert got["v_client_360_deals"][0] == sorted(got["v_client_360_deals"][0])
    assert "v_bronze_salesforce_pricebookentries_latest" in got


def test_table_profile(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    con = compare.duck(base)
    rows = {r.name: r for r in storage.table_profile(spark, base).collect()}
    deals = rows["bronze_hubspot_deals"]
    assert deals.exists and deals.row_count == _count(con, crm_sql.LATEST_HUBSPOT_DEALS_SQL)
    assert deals.column_names[:2] == ["organisation_id", "id"]
    sample = [json.loads(s) for s in deals.sample]
    assert len(sample) == min(10, deals.row_count)
    keys = [(s["organisation_id"], s["id"]) for s in sample]
    assert keys == sorted(keys)
    unknown = rows["bronze_hubspot_unknown"]
    assert unknown.exists is False and unknown.row_count is None and unknown.column_names is None
    one = {r.name: r for r in storage.table_profile(spark, base, ["v_hubspot_deal_pipeline"], tenant="org-main")
           .collect()}
    assert one["v_hubspot_deal_pipeline"].row_count == _count(con, crm_sql.TENANT_DEAL_VIEW_SQL)


def test_view_integrity(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    con = compare.duck(base)
    got = {(r.view, r.check): r.value for r in storage.view_integrity(spark, base).collect()}
    deal_rows = _count(con, crm_sql.DEAL_VIEW_SQL)
    assert got[("deal_view", "rows")] == deal_rows == got[("deal_view", "base_rows")]
    misses = con.execute(f"""WITH {crm_sql.latest_cte('Deals', 'd')}, {crm_sql.latest_cte('Companies', 'c')}
        SELECT count(*) FROM d WHERE company_id IS NULL OR NOT EXISTS (
          SELECT 1 FROM c WHERE c.organisation_id = d.organisation_id AND c.id = d.company_id)""").fetchone()[0]
    assert got[("deal_view", "company_misses")] == misses
    tl = chat_sql.COMPLIANCE_TIMELINE_SQL
    assert got[("compliance_timeline", "rows")] == _count(con, tl) == got[("compliance_timeline", "base_rows")]
    assert got[("compliance_timeline", "replies")] == _count(con, tl, "WHERE message_kind = 'thread_reply'")
    assert got[("compliance_timeline", "channel_misses")] == _count(con, tl, "WHERE channel_name IS NULL")
    assert got[("client_360", "rows")] >= got[("client_360", "opportunities")]
