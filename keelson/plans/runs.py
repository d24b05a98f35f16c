"""Run ledger, high-water marks, load progress and reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.catalog import HUBSPOT, SALESFORCE
from keelson.functions import blank_to_null, page_label, parse_timestamp
from keelson.operators.chains import longest_chain, successors, visit_chains, walk_chains
from keelson.operators.marks import counted_loads, marks_from_records, plan_sync_window
from keelson.operators.ranking import global_position, position_within
from keelson.plans.crm_records import crm_pages, generic_records
from keelson.session import use_utc
from keelson.sources.crm_pages import LIST_PAGE_SCHEMA, PAGE_PRINT, with_page_print
from keelson.sources.raw import read_raw


def _runs(spark, base):
    use_utc(spark)
    return read_raw(spark, base, "load_runs")


# ---------------------------------------------------------------- ledger reports

def run_stats(spark: SparkSession, base: str) -> DataFrame:
    """Runs and reported rows overall, per service and per status; the overall row exists on empty input."""
    runs = _runs(spark, base)
    overall = runs.agg(F.count(F.lit(1)).alias("runs"), F.coalesce(F.sum("row_count"), F.lit(0)).alias("rows"))
    overall = overall.select(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("value"),
                             "runs", F.col("rows").cast("bigint").alias("rows"))
    sets = runs.groupingSets([["service"], ["status"]], "service", "status").agg(
        F.count(F.lit(1)).alias("runs"), F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows"),
        F.grouping("service").alias("_gs"))
    sets = sets.select(
        F.when(F.col("_gs") == 0, F.lit("service")).otherwise(F.lit("status")).alias("grouping"),
        F.when(F.col("_gs") == 0, F.col("service")).otherwise(F.col("status")).alias("value"), "runs", "rows")
    return overall.unionByName(sets)


def run_history(spark: SparkSession, base: str, service: str | None = None) -> DataFrame:
    """Runs newest first (optionally of one service) with duration in seconds, rounded and floored at 0."""
    runs = _runs(spark, base)
    if service is not None:
        runs = runs.filter(F.col("service") == F.lit(service))
    micros = F.unix_micros("updated_at") - F.unix_micros("created_at")
    secs = F.round((micros / F.lit(1_000_000)).cast("decimal(38,6)"), 2).cast("double")
    runs = runs.withColumn("duration_seconds", F.when(F.col("updated_at").isNull(), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), secs)))
    ranked = global_position(runs, [F.col("created_at").desc(), F.col("load_id").asc()])
    return ranked.select("position", "load_id", "service", "object_name", "organisation_id", "status", "row_count",
                         "retry_count", "error", "created_at", "updated_at", "duration_seconds")


def audit_trail(spark: SparkSession, base: str, load_id: str | None = None) -> DataFrame:
    """Each run's audit events, oldest first, with their position within the run."""
    use_utc(spark)
    ev = read_raw(spark, base, "run_events")
    if load_id is not None:
        ev = ev.filter(F.col("load_id") == F.lit(load_id))
    # Positions within a run are computed by range pieces, so one enormous run is not one task's sort.
    ranked = position_within(ev, ["load_id"], [F.col("created_at").asc(), F.col("event_id").asc()])
    return ranked.select("load_id", "position", "event_id", "event", "detail", "created_at")


def failed_runs(spark: SparkSession, base: str) -> DataFrame:
    """Failed or stuck runs with their error, retries and last audit event."""
    runs = _runs(spark, base)
    bad = runs.filter((F.col("status") == "FAILED")
                      | (F.col("status").isin("RUNNING", "PAUSED") & F.col("updated_at").isNull()))
    ev = read_raw(spark, base, "run_events")
    last = ev.groupBy(F.col("load_id").alias("e_load")).agg(
        F.max_by(F.struct("event", "created_at"), F.struct("created_at", "event_id")).alias("e"))
    j = bad.join(last, bad.load_id == last.e_load, "left")
    return j.select("load_id", "service", "object_name", "organisation_id", "status",
                    F.col("retry_count").alias("retries"), "error", F.col("e.event").alias("last_event"),
                    F.col("e.created_at").alias("last_event_at"))


def load_volume_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per service and creation day: runs, failed runs, rows reported and open runs."""
    runs = _runs(spark, base)
    return runs.groupBy("service", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows_reported"),
        F.count_if(F.col("updated_at").isNull()).alias("open"))


# ---------------------------------------------------------------- marks

def _page_updates(spark, base) -> DataFrame:
    """One row per record of every CRM page (one row with NULL for a page without records).

    Identical page captures are kept: the marks are maxima and distinct load
    counts, which repeated rows cannot change.
    """
    pages = crm_pages(spark, base)
    results = F.from_json("body", LIST_PAGE_SCHEMA)["results"]
    raw = F.transform(results, lambda r: F.when(
        blank_to_null(F.try_element_at(r["properties"], F.lit("hs_lastmodifieddate"))).isNull(), r["updatedAt"])
        .otherwise(F.try_element_at(r["properties"], F.lit("hs_lastmodifieddate"))))
    rows = pages.select("organisation_id", "object_name", "load_id", F.explode_outer(raw).alias("updated_raw"))
    return rows.select("organisation_id", "object_name", "load_id",
                       parse_timestamp(blank_to_null(F.col("updated_raw"))).alias("updated_at"))


def _marks(spark, base, honour_resets: bool) -> DataFrame:
    resets = read_raw(spark, base, "mark_resets") if honour_resets else None
    loads = counted_loads(_runs(spark, base), resets, HUBSPOT)
    return marks_from_records(_page_updates(spark, base), loads)


def current_marks(spark: SparkSession, base: str) -> DataFrame:
    """The marks that the next sync starts from: those of completed loads since the last request to forget them."""
    return _marks(spark, base, honour_resets=True)


def high_water_marks(spark: SparkSession, base: str) -> DataFrame:
    """Newest record modification time per tenant and object over completed loads (rejects included)."""
    m = _marks(spark, base, honour_resets=False)
    return m.select(F.lit(HUBSPOT).alias("service"), "organisation_id", "object_name", "high_water_mark",
                    "completed_loads")


def sync_state_report(spark: SparkSession, base: str) -> DataFrame:
    """Current marks by service, tenant and object, forgetting marks older than a reset request."""
    m = _marks(spark, base, honour_resets=True).filter(F.col("high_water_mark").isNotNull())
    return m.select(F.lit(HUBSPOT).alias("service"), "organisation_id", "object_name", "high_water_mark",
                    "last_advanced_at").orderBy("service", "organisation_id", "object_name")


def sync_window(spark: SparkSession, base: str, full_refresh: bool = False, overlap_seconds: int = 60
                ) -> DataFrame:
    """The next sync per tenant and object: full or incremental, and its modified-since cut-off."""
    keys = read_raw(spark, base, "crm_pages").select("organisation_id", "object_name").distinct()
    marks = _marks(spark, base, honour_resets=True)
    return plan_sync_window(keys, marks, full_refresh, overlap_seconds)


# ---------------------------------------------------------------- load chains

def hubspot_sync_resume(spark: SparkSession, base: str) -> DataFrame:
    """CRM loads that stopped part-way, with what they committed and the cursor to resume from."""
    pages = with_page_print(crm_pages(spark, base))
    results = F.from_json("body", LIST_PAGE_SCHEMA)["results"]
    p = pages.select("organisation_id", "object_name", "load_id", "page_no", "next_cursor", "error", F.col("body").isNotNull().alias("has_body"),
                     F.coalesce(F.size(results), F.lit(0)).alias("n"), PAGE_PRINT).distinct()
    has_body = F.col("has_body")
    stop_flag = F.col("error").isNotNull() | F.col("next_cursor").isNotNull()
    per_load = p.groupBy("organisation_id", "object_name", "load_id").agg(
        F.max_by(stop_flag, F.struct("page_no", stop_flag)).alias("open_end"),
        F.count_distinct(F.when(has_body, F.col("page_no"))).cast("int").alias("pages_committed"),
        F.sum(F.when(has_body, F.greatest(F.col("n"), F.lit(0))).otherwise(0)).cast("bigint").alias(
            "records_committed"),
        F.max_by(F.col("next_cursor"), F.when(has_body, F.struct("page_no", F.col("next_cursor").isNotNull())))
        .alias("resume_cursor"))
    failed = _runs(spark, base).filter(F.col("status") == "FAILED").select(F.col("load_id").alias("f_load"))
    j = per_load.join(failed, per_load.load_id == failed.f_load, "left")
    stopped = j.filter(F.col("open_end") | F.col("f_load").isNotNull())
    return stopped.select("organisation_id", "object_name", "load_id", "pages_committed", "records_committed",
                          "resume_cursor")


def _chat_chain_rows(spark, base):
    rows = read_raw(spark, base, "chat_messages").distinct()
    echo = (F.col("api_call") == "replies") & F.col("ts").eqNullSafe(F.col("thread_ts"))
    return rows.select(F.lit("slack").alias("service"), "load_id", F.col("channel_id").alias("chain"),
                       "organisation_id", "page_no", "cursor", "next_cursor", (~echo).alias("counts"))


def load_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per run and chain: pages, valid and rejected records, last cursor, completion and page label."""
    pages = with_page_print(crm_pages(spark, base))
    results = F.from_json("body", LIST_PAGE_SCHEMA)["results"]
    invalid = F.aggregate(results, F.lit(0), lambda acc, r: acc + F.when(
        r["id"].isNull() | (r["id"] == "") | F.col("organisation_id").isNull() | (F.col("organisation_id") == ""),
        1).otherwise(0))
    crm = pages.select(
        F.lit(HUBSPOT).alias("service"), "load_id", F.col("object_name").alias("chain"), "organisation_id",
        "page_no", "next_cursor", F.col("body").isNotNull().alias("content"), F.col("error").isNotNull().alias("err"),
        F.coalesce(F.size(results), F.lit(0)).alias("n"), F.coalesce(invalid, F.lit(0)).alias("bad"), PAGE_PRINT).distinct().drop(PAGE_PRINT)
    crm = crm.withColumn("n", F.greatest(F.col("n"), F.lit(0)))
    chat = _chat_chain_rows(spark, base).select(
        "service", "load_id", "chain", "organisation_id", "page_no", "next_cursor", F.lit(True).alias("content"),
        F.lit(False).alias("err"), F.when(F.col("counts"), 1).otherwise(0).alias("n"), F.lit(0).alias("bad"))
    allp = crm.unionByName(chat)
    agg = allp.groupBy("service", "load_id", "chain").agg(
        F.max("organisation_id").alias("organisation_id"),
        F.count_distinct(F.when(F.col("content"), F.col("page_no"))).cast("int").alias("pages"),
        F.sum(F.col("n") - F.col("bad")).cast("bigint").alias("valid_rows"),
        F.sum("bad").cast("bigint").alias("rejected_rows"),
        F.max_by(F.col("next_cursor"), F.when(F.col("content"), F.struct("page_no", F.col("next_cursor").isNotNull())))
        .alias("last_cursor"),
        F.bool_or("err").alias("any_error"))
    return agg.select("service", "load_id", "chain", "organisation_id", "pages", "valid_rows", "rejected_rows",
                      "last_cursor", (F.col("last_cursor").isNull() & ~F.col("any_error")).alias("completed"),
                      page_label(F.col("last_cursor")).alias("page_label"))


def load_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Completed CRM runs: reported rows versus records in their pages, and the tenant table's key count."""
    runs = _runs(spark, base).filter(F.col("service").isin(HUBSPOT, SALESFORCE) & (F.col("status") == "COMPLETED"))
    recs = generic_records(spark, base, HUBSPOT).unionByName(generic_records(spark, base, SALESFORCE))
    per_load = recs.groupBy(F.col("load_id").alias("p_load")).agg(F.count(F.lit(1)).alias("page_records"))
    keys = recs.filter(F.col("reason").isNull()).groupBy(
        F.col("service").alias("t_service"), F.col("organisation_id").alias("t_org"),
        F.col("object_name").alias("t_obj")).agg(F.count_distinct("id").alias("table_rows"))
    j = runs.join(per_load, runs.load_id == per_load.p_load, "left").join(
        keys, (runs.service == keys.t_service) & (runs.organisation_id == keys.t_org)
        & (runs.object_name == keys.t_obj), "left")
    page_records = F.coalesce("page_records", F.lit(0)).cast("bigint")
    return j.select("load_id", "service", "organisation_id", "object_name", F.col("row_count").alias("reported"),
                    page_records.alias("page_records"),
                    F.coalesce(F.col("row_count").cast("bigint") == page_records, F.lit(False)).alias("matches"),
                    F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows"))


def sync_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per service, tenant and object: loads, records, rejects, latest rows and current mark."""
    recs = generic_records(spark, base, HUBSPOT).unionByName(generic_records(spark, base, SALESFORCE))
    pages = crm_pages(spark, base).select(F.lit(HUBSPOT).alias("service"), "organisation_id", "object_name",
                                          "load_id").unionByName(
        read_raw(spark, base, "bulk_pages").select(F.lit(SALESFORCE).alias("service"), "organisation_id",
                                                   "object_name", "load_id"))
    loads = pages.groupBy("service", "organisation_id", "object_name").agg(
        F.count_distinct("load_id").alias("loads"))
    counts = recs.groupBy(F.col("service").alias("c_s"), F.col("organisation_id").alias("c_o"),
                          F.col("object_name").alias("c_n")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("id"))).alias("latest_rows"))
    marks = _marks(spark, base, honour_resets=True).select(
        F.col("organisation_id").alias("m_o"), F.col("object_name").alias("m_n"), "high_water_mark")
    j = loads.join(counts, (loads.service == counts.c_s) & (loads.organisation_id == counts.c_o)
                   & (loads.object_name == counts.c_n), "left").join(
        marks, (loads.service == F.lit(HUBSPOT)) & (loads.organisation_id == marks.m_o)
        & (loads.object_name == marks.m_n), "left")
    return j.select("service", "organisation_id", "object_name", "loads",
                    F.coalesce("records", F.lit(0)).alias("records"),
                    F.coalesce("rejected", F.lit(0)).alias("rejected"),
                    F.coalesce("latest_rows", F.lit(0)).alias("latest_rows"), "high_water_mark")




# ---------------------------------------------------------------- cursor chains

def cursor_chain_audit(spark: SparkSession, base: str) -> DataFrame:
    """Follow every captured cursor chain from its first page; report unreachable pages and dead links.

    Pages are reduced to one row per (chain, page) with its cursor and next
    cursor (page bodies are never carried), then walked by pointer doubling.
    """
    crm = read_raw(spark, base, "crm_pages").select(
        F.lit(HUBSPOT).alias("service"), "load_id", F.col("object_name").alias("chain"), "page_no", "cursor",
        "next_cursor")
    chat_pages = read_raw(spark, base, "chat_messages").select(
        F.lit("slack").alias("service"), "load_id", F.col("channel_id").alias("chain"), "page_no", "cursor",
        "next_cursor")
    # A page's cursors are the same on all its rows; a missing (NULL) value never overrides a present one.
    pages = crm.unionByName(chat_pages).groupBy("service", "load_id", "chain", "page_no").agg(
        F.min("cursor").alias("cursor"), F.min("next_cursor").alias("next_cursor"))
    return walk_chains(pages, ["service", "load_id", "chain"])


def paged_extract_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replay extraction of every HubSpot run from its saved cursor over the captured pages.

    The captured pages stand in for the source API: each run's chain is
    walked from the page its saved ``after`` cursor points at (the first page
    when there is none), by pointer doubling over the page index, and the
    reached pages are emitted in the raw page envelope.
    """
    use_utc(spark)
    keys = ["load_id", "chain"]
    pages = read_raw(spark, base, "crm_pages").select(
        "organisation_id", "load_id", F.col("object_name").alias("chain"), "page_no", "cursor", "next_cursor",
        "body", "error", "fetched_at")
    index = pages.groupBy(*keys, "page_no").agg(F.min("cursor").alias("cursor"),
                                                F.min("next_cursor").alias("next_cursor"))
    # The run is identified by its load id; its chain (object) is the one its pages carry.
    runs = _runs(spark, base).filter(F.col("service") == HUBSPOT).groupBy("load_id").agg(
        F.max(F.get_json_object("cursor", "$.after")).alias("saved"))
    first = index.groupBy(*keys).agg(F.min("page_no").alias("first_page"))
    at_saved = index.filter(F.col("cursor").isNotNull()).groupBy(*keys, F.col("cursor").alias("saved")).agg(
        F.min("page_no").alias("saved_page"))
    starts = first.join(runs, "load_id").join(at_saved, keys + ["saved"], "left").select(
        *keys, F.coalesce("saved_page", "first_page").alias("page_no"))
    visited = visit_chains(successors(index, keys).checkpoint(), starts, keys, longest_chain(index, keys))
    # One captured copy per page: the latest fetch of it.
    latest = pages.withColumn("_r", F.row_number().over(
        Window.partitionBy(*keys, "page_no").orderBy(F.col("fetched_at").desc(), F.col("body").desc_nulls_last())))
    out = visited.join(latest.filter(F.col("_r") == 1), keys + ["page_no"])
    return out.select("organisation_id", F.lit(HUBSPOT).alias("service"), "chain", "load_id", "page_no", "cursor",
                      "next_cursor", "body", "error")
