"""Finish an interrupted sync round: every chain goes on from its saved cursor.

A chain is one CRM object or chat channel of one load. What it fetches is stored
under a load id of its own, made of the load and the page it went on from, so a
run that dies half-way writes over its own files when it is repeated. Cursors are
saved last: a chain whose cursor is not saved is simply continued again.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.catalog import CRM_LINEAGE, HUBSPOT, HUBSPOT_OBJECTS, SLACK, CrmObject
from keelson.functions import message_id
from keelson.operators.chains import longest_chain, successors, visit_chains
from keelson.operators.latest import first_by
from keelson.operators.messages import file_rows, page_candidates, reaction_rows
from keelson.operators.normalize import conform, reject_reason, rejected, type_hubspot_records, valid
from keelson.plans.chat import chat_backfill_resume
from keelson.plans.runs import hubspot_sync_resume
from keelson.session import use_utc
from keelson.sinks import Store, empty_if_missing, overwrite_partitions
from keelson.sources.chat_pages import history_page_messages, shaped_messages
from keelson.sources.crm_pages import list_page_records
from keelson.sources.raw import read_raw

CHAIN = ["load_id", "organisation_id", "service", "chain"]
# What each run did for each chain that was not complete, and where the chain stands since.
PROGRESS_DDL = (
    "load_id string, organisation_id string, service string, chain string, first_page int, pages_fetched int, records bigint, "
    "rejected bigint, error string, failed boolean, next_page int, cursor string, completed boolean, saved_at timestamp, run string"
)


def _same(left: DataFrame, right: DataFrame, *more: str):
    """Equal chains, and equal further columns where null equals null."""
    condition = F.lit(True)
    for name in [*CHAIN, *more]:
        condition &= left[name].eqNullSafe(right[name]) if name in more else left[name] == right[name]
    return condition


def chain_positions(spark: SparkSession, base: str, store: Store) -> DataFrame:
    """Every saved position of every chain: those captured with the round and those of earlier runs here."""
    captured = read_raw(spark, base, "saved_cursors").select(*CHAIN, "page_no", "cursor", "completed", "saved_at")
    earlier = empty_if_missing(spark, store.resumed_chains(), PROGRESS_DDL).select(
        *CHAIN, F.col("next_page").alias("page_no"), "cursor", "completed", "saved_at")
    return captured.unionByName(earlier)


def continued_pages(spark: SparkSession, base: str, positions: DataFrame) -> DataFrame:
    """The pages that unfinished chains fetch from their saved cursor on, an error page included.

    Of repeated answers to one request the last success counts, else the last
    failure. A page that points back to one fetched before, in this run or an
    earlier one, ends its chain. So does a page without a body, error or not: its
    records are missing, so it has to be fetched again.
    """
    newest = first_by(positions, CHAIN, [F.col("page_no").desc(), F.col("completed").desc(), F.col("saved_at").desc()])
    unfinished = newest.where("not coalesce(completed, false)").select(*CHAIN, "cursor", F.col("page_no").alias("first_page"))
    answers = first_by(read_raw(spark, base, "source_pages").join(unfinished.select(*CHAIN), CHAIN, "left_semi"), [*CHAIN, "cursor"],
                       [F.col("body").isNull().asc(), F.col("answer_id").desc()])
    before = positions.join(unfinished.select(*CHAIN, "first_page"), CHAIN).where("page_no < first_page").select(*CHAIN, "cursor").distinct()
    # A failed request leads nowhere, whatever its row says.
    answers = answers.withColumn("next_cursor", F.when(F.col("body").isNotNull(), F.nullif("next_cursor", F.lit(""))))
    links = answers.select(*CHAIN, F.col("answer_id").alias("page_no"), "cursor", "next_cursor")
    links = links.join(before, _same(links, before, "cursor"), "left_anti").checkpoint()
    starts = links.join(unfinished, _same(links, unfinished, "cursor"), "left_semi")
    reached = visit_chains(successors(links, CHAIN).checkpoint(), starts, CHAIN, longest_chain(links, CHAIN))
    # Answers of a chain are numbered in the order in which it asked.
    place = F.row_number().over(Window.partitionBy(*CHAIN).orderBy("page_no")) - 1
    numbered = reached.withColumn("place", place).join(unfinished.drop("cursor"), CHAIN).select(
        *CHAIN, F.col("page_no").alias("answer_id"), "first_page", (F.col("first_page") + F.col("place")).cast("int").alias("page_no"))
    return answers.join(numbered, [*CHAIN, "answer_id"]).select(
        *CHAIN, "first_page", "page_no", "cursor", F.col("answered_at").alias("fetched_at"), "error", "body")


def finish_interrupted_syncs(spark: SparkSession, base: str, store: Store | None = None, service: str | None = None) -> DataFrame:
    """Continue every chain of ``saved_cursors`` (or those of one service) that is not complete, load what it fetches and report each chain.

    The report adds up all runs over this store: a second run fetches nothing
    that was loaded, tries failed chains again at the page that failed, and
    otherwise leaves the report as it is. Without a ``store`` the round has a
    folder of its own, so that tables built from captured pages alone stay as
    they are; with the store of the object syncs, their tables are completed.
    """
    use_utc(spark)
    store = store or Store(f"{Store.for_input(spark, base).root}/resumed_round")
    positions = chain_positions(spark, base, store)
    if service is not None:
        positions = positions.where(F.col("service") == service)
    pages = continued_pages(spark, base, positions).checkpoint()
    loaded = pages.where("body is not null").withColumn("source_load", F.col("load_id")).withColumn(
        "load_id", F.concat_ws("-from-page-", "load_id", "first_page"))

    crm_pages = loaded.where(F.col("service") == HUBSPOT).withColumnRenamed("chain", "object_name")
    messages = history_page_messages(loaded.where(F.col("service") == SLACK)).persist()
    try:
        with ThreadPoolExecutor(len(HUBSPOT_OBJECTS)) as pool:
            jobs = [pool.submit(_load_object, store, obj, crm_pages) for obj in HUBSPOT_OBJECTS.values()]
            _load_messages(store, messages)
            for job in jobs:
                job.result()
        counts = list_page_records(crm_pages).withColumn("reason", reject_reason()).select(
            "load_id", F.col("object_name").alias("chain"), "organisation_id", "reason").unionByName(
            messages.select("load_id", "chain", "organisation_id", F.lit(None).cast("string").alias("reason")))
        counts = counts.groupBy("load_id", "organisation_id", "chain").agg(F.count("*").alias("records"), F.count("reason").alias("rejected"))
        _save_progress(store, pages, counts)
    finally:
        messages.unpersist()
    return chain_report(spark, base, store)


def resume_crm_loads(spark: SparkSession, base: str) -> DataFrame:
    """Finish the CRM loads that stopped part-way and list them as they stood: pages and records committed, and the cursor."""
    finish_interrupted_syncs(spark, base, service=HUBSPOT)
    return hubspot_sync_resume(spark, base)


def resume_chat_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Finish the chat channels that stopped part-way and list the unfinished chains of the captured history."""
    finish_interrupted_syncs(spark, base, service=SLACK)
    return chat_backfill_resume(spark, base)


def _load_object(store: Store, obj: CrmObject, pages: DataFrame) -> None:
    """Add the records of one object to its keyed table and keep those rejected."""
    records = type_hubspot_records(list_page_records(pages.where(F.col("object_name") == obj.name)), obj)
    record = F.to_json(F.struct(*obj.column_names), {"ignoreNullFields": "false"})
    overwrite_partitions(rejected(records).select(
        F.lit(HUBSPOT).alias("service"), "organisation_id", "object_name", "page_no", F.col("position").cast("int").alias("position"),
        "reason", record.alias("record"), "fetched_at", "load_id"), store.dead_letters(HUBSPOT, obj.name), ["load_id"])
    overwrite_partitions(conform(valid(records), obj.ddl(), keep=CRM_LINEAGE), store.table(obj.table), ["organisation_id", "load_id"])


def _load_messages(store: Store, messages: DataFrame) -> None:
    """Add fetched history to the landed messages, and its files and reactions to tables kept by load."""
    rows = messages.withColumn("channel_id", F.col("chain")).withColumn("mode", F.lit("backfill")).withColumn("api_call", F.lit("history"))
    shaped = page_candidates(shaped_messages(rows)).withColumn("landing_date", F.col("processing_date"))
    overwrite_partitions(shaped, store.landing(SLACK, "messages"), ["organisation_id", "channel_id", "landing_date", "load_id"])
    loads = rows.select("organisation_id", "channel_id", message_id(F.col("channel_id"), F.col("ts")).alias("message_id"), "load_id").distinct()
    for side, name in ((file_rows(rows), "slack_files_by_load"), (reaction_rows(rows), "slack_reactions_by_load")):
        overwrite_partitions(side.join(loads, ["organisation_id", "channel_id", "message_id"]), store.table(name), ["load_id"])


def _save_progress(store: Store, pages: DataFrame, counts: DataFrame) -> None:
    """Save where each chain stands now; its data is stored by then."""
    last = F.max_by(F.struct("page_no", "cursor", "error", F.col("body").isNull().alias("failed")), "page_no")
    chains = pages.groupBy(*CHAIN, "first_page").agg(last.alias("last"), F.count("body").cast("int").alias("pages_fetched"))
    chains = chains.withColumn("loaded_as", F.concat_ws("-from-page-", "load_id", "first_page"))
    counts = counts.withColumnRenamed("load_id", "loaded_as")
    failed = F.col("last.failed")
    progress = chains.join(counts, ["loaded_as", "organisation_id", "chain"], "left").select(
        *CHAIN, "first_page", "pages_fetched", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("rejected", F.lit(0)).alias("rejected"),
        F.when(failed, F.col("last.error")).alias("error"), failed.alias("failed"),
        (F.col("last.page_no") + F.when(failed, 0).otherwise(1)).alias("next_page"), F.when(failed, F.col("last.cursor")).alias("cursor"),
        (~failed).alias("completed"), F.current_timestamp().alias("saved_at"), F.lit(uuid.uuid4().hex).alias("run"))
    progress.write.mode("append").partitionBy("run").parquet(store.resumed_chains())


def chain_report(spark: SparkSession, base: str, store: Store) -> DataFrame:
    """One row per chain: pages saved before the first run, what all runs fetched, and how the chain ended."""
    saved = read_raw(spark, base, "saved_cursors").groupBy(*CHAIN).agg(F.max("page_no").alias("pages_before"))
    newest = F.max_by(F.struct("failed", "error", "cursor"), F.struct("next_page", "saved_at"))
    done = empty_if_missing(spark, store.resumed_chains(), PROGRESS_DDL).groupBy(*CHAIN).agg(
        *(F.sum(name).alias(name) for name in ("pages_fetched", "records", "rejected")), newest.alias("end"))
    failed = F.coalesce("end.failed", F.lit(False))
    return saved.join(done, CHAIN, "left").select(
        *CHAIN, "pages_before", F.coalesce("pages_fetched", F.lit(0)).cast("int").alias("pages_fetched"),
        F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("rejected", F.lit(0)).alias("rejected"),
        F.when(failed, "FAILED").otherwise("COMPLETED").alias("status"), F.col("end.error").alias("error"), F.col("end.cursor").alias("resume_cursor"))
