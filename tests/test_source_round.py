"""The next sync round, stage histories and lost messages, each against rows worked out by hand or one by one."""

import json
from collections import defaultdict
from datetime import datetime

from keelson.catalog import HUBSPOT, crm_object
from keelson.plans import chat, crm, source_round
from keelson.plans.crm_records import typed_records
from keelson.sources.raw import RAW_SCHEMAS, read_raw


def _page(*deals):
    """Body of a list page with made-up deals ``(id, name, day of January)``."""
    return json.dumps({"results": [{"id": i, "properties": {"deal_name": n, "hs_lastmodifieddate": f"2026-01-{d:02}T00:00:00Z"}} for i, n, d in deals]})


def test_incremental_sync_reads_changes_and_merges_them(spark, tmp_path):
    at = datetime(2026, 1, 20)
    base = str(tmp_path / "captured")
    tables = {
        "crm_pages": [(org, "Deals", f"old-{org}", 0, None, None, at, None, _page(("1", "a", 1), ("2", "b", 10))) for org in ("x", "y")],
        "load_runs": [(f"old-{org}", HUBSPOT, "Deals", org, "COMPLETED", None, 2, 0, None, at, at) for org in ("x", "y")],
        "mark_resets": [],
        "source_pages": [
            # A first request that fails and then succeeds, and a last page that points back.
            (1, "new-x", "x", HUBSPOT, "Deals", None, None, at, "busy", None),
            (2, "new-x", "x", HUBSPOT, "Deals", None, "c1", at, None, _page(("1", "a", 1), ("2", "B", 12))),
            (3, "new-x", "x", HUBSPOT, "Deals", "c1", "c1", at, None, _page(("3", "c", 13), ("", "no id", 14), ("2", "BB", 11))),
            # A chain that ends in an error, one that never starts, and a page that no link leads to.
            (4, "new-y", "y", HUBSPOT, "Deals", None, "c1", at, None, _page(("4", "d", 15))),
            (5, "new-y", "y", HUBSPOT, "Deals", "c1", None, at, "gone", None),
            (6, "new-y", "y", HUBSPOT, "Deals", "c7", None, at, None, _page(("5", "e", 16))),
            (7, "new-z", "z", HUBSPOT, "Deals", None, None, at, "gone", None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    spark.conf.set("keelson.warehouse.dir", str(tmp_path / "store"))
    try:
        for _ in range(2):
            found = {r.organisation_id: r for r in source_round.incremental_sync(spark, base).collect()}
            assert set(found) == {"x", "y"}
            assert tuple(found["x"])[2:] == ("incremental", datetime(2026, 1, 9, 23, 59), "COMPLETED", 4, 1, 1, 1, 3, datetime(2026, 1, 14))
            assert tuple(found["y"])[2:] == ("incremental", datetime(2026, 1, 9, 23, 59), "FAILED", 1, 0, 1, 0, 3, datetime(2026, 1, 10))
        # A further run starts from the merged tables and the advanced mark: it reads the last minute again and adds nothing.
        again = {r.organisation_id: r for r in source_round.run_next_sync(spark, base).collect()}
        assert tuple(again["x"])[2:] == ("incremental", datetime(2026, 1, 13, 23, 59), "COMPLETED", 1, 1, 0, 0, 3, datetime(2026, 1, 14))
        assert tuple(again["y"])[2:] == ("incremental", datetime(2026, 1, 9, 23, 59), "FAILED", 1, 0, 0, 1, 3, datetime(2026, 1, 10))
        store = source_round.next_round_store(spark, base)
        deals = source_round.merged_table(spark, base, crm_object(HUBSPOT, "Deals")).collect()
        assert sorted((r.organisation_id, r.id, r.deal_name) for r in deals) == [
            ("x", "1", "a"), ("x", "2", "BB"), ("x", "3", "c"), ("y", "1", "a"), ("y", "2", "b"), ("y", "4", "d")]
        assert spark.read.parquet(store.dead_letters(HUBSPOT, "Deals")).count() == 1
        assert {m.organisation_id for m in spark.read.parquet(store.marks(HUBSPOT)).collect()} == {"x"}
    finally:
        spark.conf.unset("keelson.warehouse.dir")


def test_stage_history_equals_a_walk_over_each_deal(spark, small):
    versions = defaultdict(dict)
    rows = typed_records(spark, small, crm_object(HUBSPOT, "Deals")).where("reason is null and updated_at is not null").collect()
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.page_no, r.position)):
        versions[r.organisation_id, r.id][r.updated_at] = r
    expected = set()
    for key, of_deal in versions.items():
        stays = []
        for r in (of_deal[t] for t in sorted(of_deal)):
            if not stays or stays[-1][-1].stage != r.stage:
                stays.append([])
            stays[-1].append(r)
        for k, stay in enumerate(stays):
            end = stays[k + 1][0].updated_at if k + 1 < len(stays) else None
            expected.add((*key, k + 1, stay[0].stage, stay[0].updated_at, end, len(stay), stay[-1].amount))
    found = crm.deal_stage_history(spark, small).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_lost_messages_equal_a_search_one_by_one(spark, small):
    live = chat.accepted(spark, small).select("organisation_id", "channel_id", "message_id", "ts_dec").collect()
    taken = {(r.organisation_id, r.message_id) for r in live}
    taken |= {(r.organisation_id, r.message_id) for r in chat.chat_catch_up(spark, small).collect()}
    feed_from = {}
    for r in live:
        key = r.organisation_id, r.channel_id
        feed_from[key] = min(r.ts_dec, feed_from.get(key, r.ts_dec))
    last = {}
    for r in sorted(read_raw(spark, small, "chat_messages").drop("files", "reactions").collect(), key=lambda r: (r.fetched_at, r.page_no, r.row_no)):
        if r.api_call != "replies" or r.ts != r.thread_ts:
            last[r.organisation_id, f"{r.channel_id}:{r.ts}"] = r
    expected = {key for key, r in last.items() if r.type == "message" and not r.subtype and not r.bot_id and key not in taken
                and (key[0], r.channel_id) in feed_from and float(r.ts) > feed_from[key[0], r.channel_id]}
    found = [(r.organisation_id, r.message_id) for r in chat.lost_live_messages(spark, small).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected
