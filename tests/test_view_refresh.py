"""Stored views after a sync, threads with missing replies, and sources that never ran."""

from collections import Counter, defaultdict

import json

import pytest

from keelson.plans import chat, crm, storage, view_refresh
from keelson.sources.raw import RAW_SCHEMAS, read_raw


@pytest.fixture()
def warehouse(spark, tmp_path):
    spark.conf.set("keelson.warehouse.dir", str(tmp_path / "store"))
    yield
    spark.conf.unset("keelson.warehouse.dir")


def test_refreshed_views_change_once(spark, small, warehouse):
    before = {name: Counter(map(tuple, view(spark, small).collect())) for name, view in view_refresh.CURATED.items()}
    report = {(r.view, r.organisation_id): tuple(r)[2:] for r in view_refresh.refresh_curated_views(spark, small).collect()}
    expected = {}
    for name, old in before.items():
        published = view_refresh.published_view(spark, small, name)
        new, place = Counter(map(tuple, published.collect())), published.columns.index("organisation_id")
        for org in {row[place] for row in old | new}:
            sides = [Counter({row: n for row, n in side.items() if row[place] == org}) for side in (old, new)]
            expected[name, org] = sides[0].total(), sides[1].total(), (sides[0] - sides[1]).total(), (sides[1] - sides[0]).total()
    assert report == expected and any(row[3] for row in expected.values())
    # A further refresh after the same sync leaves the published views as they are.
    old = view_refresh.published_view(spark, small, "deal_view")
    view_refresh.publish_views(spark, small)
    assert all(r.removed == r.added == 0 for r in view_refresh.changes(old, view_refresh.published_view(spark, small, "deal_view")).collect())


def test_incomplete_threads_equal_a_count_one_by_one(spark, small):
    newest = {}
    copies = [(r.organisation_id, r.channel_id, r.fetched_at, r.asDict()) for r in read_raw(spark, small, "chat_messages").drop("files", "reactions").collect()]
    for r in read_raw(spark, small, "source_pages").where("service = 'slack' and body is not null").collect():
        copies += [(r.organisation_id, r.chain, r.answered_at, m) for m in json.loads(r.body)["messages"]]
    for org, channel, at, m in copies:
        if (m.get("reply_count") or 0) > 0 and m.get("thread_ts") in (None, "", m["ts"]):
            key = org, channel, m["ts"]
            newest[key] = max(newest.get(key, (at, 0)), (at, m["reply_count"]))
    stored, replies = set(), defaultdict(int)
    for r in chat.unify_messages(spark, small).collect():
        stored.add((r.organisation_id, r.channel_id, r.message_ts))
        replies[r.organisation_id, r.channel_id, r.thread_ts] += 1
    expected = {(*key, n, replies[key], n - replies[key], key in stored) for key, (_, n) in newest.items() if replies[key] < n}
    found = chat.incomplete_threads(spark, small).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected and expected


def test_catalog_lists_sources_that_never_ran(spark, tmp_path):
    base = str(tmp_path / "captured")
    page = '{"results": [{"id": "1", "properties": {"deal_name": "a"}}]}'
    spark.createDataFrame([("x", "Deals", "L", 0, None, None, None, None, page)], RAW_SCHEMAS["crm_pages"]).write.parquet(f"{base}/crm_pages.parquet")
    rows = {r.view_name: r.rows for r in storage.view_catalog(spark, base).collect()}
    assert len(rows) == 21
    assert {name for name, count in rows.items() if count} == {"v_bronze_hubspot_deals_latest", "v_hubspot_deal_pipeline"}
    assert crm.latest_salesforce_accounts(spark, base).count() == 0


def test_client_view_and_its_totals(spark, tmp_path):
    """Two companies share a name; made-up records."""
    base = str(tmp_path / "captured")

    def page(name, *records):
        body = json.dumps({"results": [{"id": i, "properties": p} for i, p in records]})
        return "x", name, f"L{name}", 0, None, None, None, None, body

    spark.createDataFrame([
        page("Companies", ("c1", {"name": "Acme"}), ("c2", {"name": "ACME"}), ("c3", {"name": "Other"})),
        page("Deals", ("d1", {"company_id": "c1", "amount": "10"}), ("d2", {"company_id": "c1", "amount": "5"}), ("d3", {"company_id": "c3"}))],
        RAW_SCHEMAS["crm_pages"]).write.parquet(f"{base}/crm_pages.parquet")
    spark.createDataFrame([
        ("x", "Accounts", "A", 0, None, None, None, "Id,Name\na1,acme\na2,Nobody\n"),
        ("x", "Opportunities", "O", 0, None, None, None, "Id,Amount,AccountId\no1,100,a1\no2,7,a2\no3,8,gone\n")],
        RAW_SCHEMAS["bulk_pages"]).write.parquet(f"{base}/bulk_pages.parquet")
    view = crm.client_360(spark, base).collect()
    assert sorted((r.salesforce_opportunity_id, r.account_name or "", r.hubspot_deal_id or "") for r in view) == [
        ("o1", "acme", ""), ("o1", "acme", "d1"), ("o1", "acme", "d2"), ("o2", "Nobody", ""), ("o3", "", "")]
    totals = {r.salesforce_opportunity_id: tuple(r)[2:] for r in crm.client_360_rollup(spark, base).collect()}
    assert totals == {"o1": (100.0, 2, 15.0, 3), "o2": (7.0, 0, None, 1), "o3": (8.0, 0, None, 1)}
    names = crm.ambiguous_company_names(spark, base).collect()
    assert len(names) == 1 and {"c1", "c2"} <= {v for value in names[0] if isinstance(value, list) for v in value}
