"""Physical-plan properties: pushed-down tenant filters, no Python or cartesian products in views."""

import io
from contextlib import redirect_stdout

from keelson.plans import chat, crm


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_tenant_filter_reaches_every_scan(spark, small):
    plan = _plan(crm.tenant_scope(spark, small, "org-main"))
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(scans) == 3
    assert all("EqualTo(organisation_id,org-main)" in s for s in scans)


def test_views_are_jvm_only(spark, small):
    for df in (crm.deal_view(spark, small), crm.client_360(spark, small), chat.compliance_timeline(spark, small)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in _plan(crm.deal_view(spark, small))
    assert "ArrowEvalPython" not in _plan(chat.compliance_timeline(spark, small))
    # The cross-CRM view splits CSV pages without Python, and once per Salesforce object scanned.
    plan = _plan(crm.client_360(spark, small))
    assert "ArrowEvalPython" not in plan and plan.count(r"regexp_extract_all(csv_text") == 2


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(crm.deal_view(spark, small))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("cursor" not in s and "error" not in s for s in schemas)


def test_message_windows_share_one_shuffle(spark, small):
    plan = _plan(chat.chat_history_backfill(spark, small))
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]
    keyed = [line for line in exchanges if "message_id" in line]
    assert len(keyed) == 1, exchanges


def _read_only_jobs():
    import inspect

    from keelson.plans import runs, storage
    skip = {"compact_table", "landing_inventory", "landing_preview", "register_views"}
    for module in (crm, chat, runs, storage):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "base"] and not name.startswith("_") \
                    and name not in skip:
                yield name, fn


def test_no_cartesian_products_or_row_udfs_anywhere(spark, small):
    checked = 0
    for name, fn in _read_only_jobs():
        if name in ("cursor_chain_audit", "paged_extract_replay"):
            continue  # these checkpoint while planning; covered by their own tests
        plan = _plan(fn(spark, small))
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan, name
        checked += 1
    assert checked > 50
