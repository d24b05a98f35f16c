"""Conversation export, name fan-out and deletions at the source, against rows worked out one by one."""

import json
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pytest

from keelson.catalog import HUBSPOT, SALESFORCE
from keelson.plans import chat, crm, source_round
from keelson.plans.crm_records import latest_table
from keelson.sources.raw import RAW_SCHEMAS


def _seconds(ts):
    try:
        return 0, Decimal((ts or "").strip())
    except InvalidOperation:
        return 1, Decimal(0)


def test_conversations_hold_every_timeline_row_once(spark, small):
    expected = defaultdict(list)
    for row in chat.compliance_timeline(spark, small).collect():
        expected[row.organisation_id, row.channel_id, row.thread_ts or row.message_ts].append(row)
    found = chat.conversation_export(spark, small).collect()
    assert len(found) == len(expected)
    for talk in found:
        rows = sorted(expected[talk.organisation_id, talk.channel_id, talk.root_ts], key=lambda r: (_seconds(r.message_ts), r.message_id))
        assert [tuple(m) for m in talk.messages] == [(r.message_id, r.message_ts, r.user_id, r.user_name, r.text, r.attached_files) for r in rows]
        assert talk.message_count == len(rows)
        assert talk.participants == sorted({r.user_id for r in rows if r.user_id is not None})
        assert talk.parent_stored == any(r.message_ts == talk.root_ts for r in rows)
        assert talk.channel_name == rows[0].channel_name


def test_name_fan_out_equals_the_pairs_of_the_view(spark, small):
    companies, accounts, opportunities, deals = (
        latest_table(spark, small, service, name).collect()
        for service, name in ((HUBSPOT, "Companies"), (SALESFORCE, "Accounts"), (SALESFORCE, "Opportunities"), (HUBSPOT, "Deals")))
    deals_of = Counter((d.organisation_id, d.company_id) for d in deals)
    chances_of = Counter((o.organisation_id, o.account_id) for o in opportunities)
    expected = {}
    for c in companies:
        if c.name is not None:
            same = [a for a in accounts if a.organisation_id == c.organisation_id and a.name is not None and a.name.lower() == c.name.lower()]
            chances = sum(chances_of[a.organisation_id, a.id] for a in same)
            old = expected.get((c.organisation_id, c.name.lower()), (0, 0, 0, 0))
            expected[c.organisation_id, c.name.lower()] = (old[0] + 1, len(same), chances, old[3] + chances * max(1, deals_of[c.organisation_id, c.id]))
    found = crm.client_360_fan_out_by_name(spark, small).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def _page(*ids):
    """Body of a list page with made-up records."""
    return json.dumps({"results": [{"id": i, "properties": {"deal_name": "made up"}} for i in ids]})


def test_deleted_records_need_a_whole_listing(spark, tmp_path):
    at, later = datetime(2026, 1, 20), datetime(2026, 1, 21)
    tables = {
        "crm_pages": [(org, "Deals", f"old-{org}", 0, None, None, at, None, _page("1", "2", "")) for org in ("x", "y", "z")],
        # Extract b2 is the newest completed one; b3 failed.
        "bulk_pages": [("x", "Accounts", load, 0, None, None, when, f"Id,Name\n{ids}\n")
                       for load, when, ids in (("b1", at, "7,a\n8,b"), ("b2", later, "8,b"), ("b3", later, "9,c"))],
        "load_runs": [(load, SALESFORCE, "Accounts", "x", status, None, 2, 0, None, when, when)
                      for load, status, when in (("b1", "COMPLETED", at), ("b2", "COMPLETED", later), ("b3", "FAILED", datetime(2026, 1, 22)))],
        "source_pages": [
            (1, "new-x", "x", HUBSPOT, "Deals", None, "c1", at, None, _page("1")),
            (2, "new-x", "x", HUBSPOT, "Deals", "c1", None, at, None, _page("3")),
            # A listing that ends in an error proves nothing; tenant z has none.
            (3, "new-y", "y", HUBSPOT, "Deals", None, "c1", at, None, _page("1")),
            (4, "new-y", "y", HUBSPOT, "Deals", "c1", None, at, "gone", None)],
    }
    base = str(tmp_path / "captured")
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    found = {tuple(r) for r in source_round.deleted_at_source(spark, base).select("service", "organisation_id", "object_name", "id", "last_seen").collect()}
    assert found == {(HUBSPOT, "x", "Deals", "2", at), (SALESFORCE, "x", "Accounts", "7", at), (SALESFORCE, "x", "Accounts", "9", later)}


def test_webhooks_are_not_verified_without_a_key(spark, small, monkeypatch):
    monkeypatch.delenv(chat.SIGNING_SECRET_VARIABLE, raising=False)
    key = spark.conf.get(chat.SIGNING_SECRET_CONF)
    spark.conf.unset(chat.SIGNING_SECRET_CONF)
    try:
        with pytest.raises(RuntimeError, match="signingSecret"):
            chat.accepted(spark, small)
    finally:
        spark.conf.set(chat.SIGNING_SECRET_CONF, key)
