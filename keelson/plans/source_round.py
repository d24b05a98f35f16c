"""The sync round in progress: what the source APIs answer now, merged into the stored CRM tables."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.catalog import HUBSPOT, HUBSPOT_OBJECTS, SALESFORCE, CrmObject
from keelson.operators.chains import longest_chain, successors, visit_chains
from keelson.operators.latest import CRM_KEY, first_by
from keelson.operators.marks import plan_sync_window
from keelson.operators.normalize import rejected, type_hubspot_records, valid
from keelson.plans.crm_records import bulk_pages, generic_records, latest_table
from keelson.plans.runs import current_marks
from keelson.session import use_utc
from keelson.sinks import Store, empty_if_missing, overwrite_partitions, path_exists, read_table
from keelson.sources.crm_pages import list_page_records
from keelson.sources.raw import read_raw

CHAIN = ["load_id", "chain"]
OBJECT = ["organisation_id", "object_name"]


def source_answers(spark: SparkSession, base: str, service: str) -> DataFrame:
    """One answer per request of a service: of repeated answers the last success counts, else the last failure."""
    use_utc(spark)
    answers = read_raw(spark, base, "source_pages").where(F.col("service") == service)
    return first_by(answers, [*CHAIN, "cursor"], [F.col("body").isNull().asc(), F.col("answer_id").desc()])


def reached_answers(answers: DataFrame) -> DataFrame:
    """The chain and ``answer_id`` of every answer that a walk from the chain's first page reaches.

    Chains whose first request never succeeded are left out. A page that points
    back to an earlier one ends its chain.
    """
    links = answers.select(*CHAIN, F.col("answer_id").alias("page_no"), "cursor", F.nullif("next_cursor", F.lit("")).alias("next_cursor"),
                           (F.col("cursor").isNull() & F.col("body").isNotNull()).alias("starts")).checkpoint()
    reached = visit_chains(successors(links, CHAIN).checkpoint(), links.where("starts"), CHAIN, longest_chain(links, CHAIN))
    return reached.withColumnRenamed("page_no", "answer_id")


def reached_crm_pages(spark: SparkSession, base: str) -> DataFrame:
    """CRM pages of the round that a walk from each chain's first page reaches; an error page has no body."""
    answers = source_answers(spark, base, HUBSPOT)
    return answers.join(reached_answers(answers), [*CHAIN, "answer_id"], "left_semi").select(
        "organisation_id", F.col("chain").alias("object_name"), "load_id", F.col("answer_id").alias("page_no"),
        F.col("answered_at").alias("fetched_at"), "body").checkpoint()


def deleted_at_source(spark: SparkSession, base: str) -> DataFrame:
    """Stored CRM records that the source no longer holds, with the time they were last seen there.

    HubSpot is compared with the round's full listing, Salesforce with the
    newest completed extract. A tenant and object without one, or with a
    listing that ends in an error, gives no rows, as absence proves nothing.
    """
    pages = reached_crm_pages(spark, base)
    listed = pages.groupBy(*OBJECT).agg(F.bool_or(F.col("body").isNull()).alias("failed")).where("not failed").select(*OBJECT)
    key = ["service", *OBJECT, "id"]
    stored = generic_records(spark, base, HUBSPOT, distinct=False).where("reason is null").select(*key, "fetched_at", F.lit(False).alias("held"))
    now = list_page_records(pages).select(F.lit(HUBSPOT).alias("service"), *OBJECT, "id", F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(True).alias("held"))

    completed = read_raw(spark, base, "load_runs").where("status = 'COMPLETED'").select("load_id", "created_at")
    newest = bulk_pages(spark, base).select(*OBJECT, "load_id").distinct().join(completed, "load_id").groupBy(*OBJECT).agg(
        F.max(F.struct("created_at", "load_id"))["load_id"].alias("newest"))
    extracts = generic_records(spark, base, SALESFORCE, distinct=False).where("reason is null").join(newest, OBJECT)
    extracts = extracts.select(*key, "fetched_at", (F.col("load_id") == F.col("newest")).alias("held"))

    seen = stored.unionByName(now).join(listed, OBJECT, "left_semi").unionByName(extracts)
    return seen.groupBy(*key).agg(F.max("fetched_at").alias("last_seen"), F.bool_or("held").alias("held")).where(
        "not held and last_seen is not null").drop("held")


# Rows of a keyed table for each part that a merge can rewrite alone.
ROWS_PER_PART = 2_000_000
MARKS_DDL = "organisation_id string, object_name string, high_water_mark timestamp, read_at timestamp, run string"
REPORT_DDL = (
    "organisation_id string, object_name string, mode string, since timestamp, status string, records_read bigint, rejected bigint, "
    "inserted bigint, replaced bigint, table_rows bigint, high_water_mark timestamp, newest_answer bigint, saved_at timestamp, run string"
)


def next_round_store(spark: SparkSession, base: str) -> Store:
    """Where incremental syncs keep their tables, apart from those built from captured pages alone."""
    return Store(f"{Store.for_input(spark, base).root}/next_round")


def merged_table(spark: SparkSession, base: str, obj: CrmObject) -> DataFrame:
    """The keyed table of one HubSpot object as the incremental syncs left it; before the first one, that of the captured pages."""
    path = next_round_store(spark, base).table(obj.table)
    if not path_exists(spark, path):
        return latest_table(spark, base, HUBSPOT, obj.name)
    return read_table(spark, path, obj.ddl())


def _stored_marks(spark: SparkSession, base: str, store: Store) -> DataFrame:
    """The later of the captured and the advanced marks; a request to forget a mark also forgets what was advanced before it."""
    resets = read_raw(spark, base, "mark_resets").where(F.col("service") == HUBSPOT).groupBy(*OBJECT).agg(F.max("reset_at").alias("reset_at"))
    advanced = empty_if_missing(spark, store.marks(HUBSPOT), MARKS_DDL).join(resets, OBJECT, "left").where("reset_at is null or read_at > reset_at")
    columns = [*OBJECT, "high_water_mark"]
    return current_marks(spark, base).select(*columns).unionByName(advanced.select(*columns)).groupBy(*OBJECT).agg(
        F.max("high_water_mark").alias("high_water_mark"))


def run_next_sync(spark: SparkSession, base: str) -> DataFrame:
    """Read what changed at the source since the marks, merge it into the stored tables and report this run per tenant and object.

    A tenant and object without a mark is read in full, any other from its mark
    less the overlap of a minute. Records read replace the stored row of their
    id or add one; nothing is deleted. The run starts from the tables and marks
    that the last one left, so repeating it over the same source inserts
    nothing. Dead letters, merged tables, report and marks are written in this
    order; a run that stops before its marks are written is simply repeated.
    """
    use_utc(spark)
    store, run = next_round_store(spark, base), uuid.uuid4().hex
    pages = reached_crm_pages(spark, base)
    chains = pages.groupBy(*OBJECT).agg(F.bool_or(F.col("body").isNull()).alias("failed"), F.max("page_no").alias("newest_answer"),
                                        F.max("fetched_at").alias("read_at"))
    marks = _stored_marks(spark, base, store)
    plan = plan_sync_window(chains, marks, False, overlap_seconds=60).join(chains, OBJECT).join(
        marks.select(*OBJECT, F.col("high_water_mark").alias("old_mark")), OBJECT, "left").drop("since_epoch_ms").checkpoint()

    with ThreadPoolExecutor(len(HUBSPOT_OBJECTS)) as pool:
        merged = list(pool.map(lambda obj: _merge(spark, base, store, obj, pages, plan), HUBSPOT_OBJECTS.values()))
    counts = merged[0]
    for more in merged[1:]:
        counts = counts.unionByName(more)
    zero = F.lit(0).cast("bigint")
    report = plan.join(counts, OBJECT, "left").select(
        *OBJECT, "mode", "since", F.when(F.col("failed"), "FAILED").otherwise("COMPLETED").alias("status"),
        *(F.coalesce(name, zero).alias(name) for name in ("records_read", "rejected", "inserted", "replaced", "table_rows")),
        F.when(F.col("failed"), F.col("old_mark")).otherwise(F.greatest("old_mark", "newest")).alias("high_water_mark"),
        "newest_answer", "read_at", F.current_timestamp().alias("saved_at"), F.lit(run).alias("run")).checkpoint()
    report.drop("read_at").write.mode("append").partitionBy("run").parquet(store.ledger())
    report.where("status = 'COMPLETED'").select(*OBJECT, "high_water_mark", "read_at", "run").write.mode("append").partitionBy("run").parquet(
        store.marks(HUBSPOT))
    return report.drop("newest_answer", "read_at", "saved_at", "run")


def incremental_sync(spark: SparkSession, base: str) -> DataFrame:
    """Run the next CRM sync and report, per tenant and object, what the source's present answers changed.

    Answers that an earlier run merged change nothing any more; for them the
    report is that of the run which merged them.
    """
    run_next_sync(spark, base)
    ledger = read_table(spark, next_round_store(spark, base).ledger(), REPORT_DDL)
    newest = ledger.groupBy(*OBJECT).agg(F.max("newest_answer").alias("newest_answer"))
    return first_by(ledger.join(newest, [*OBJECT, "newest_answer"]), OBJECT, [F.col("saved_at").asc()]).select(
        *(column.split()[0] for column in REPORT_DDL.split(", ")[:11]))


def _merge(spark: SparkSession, base: str, store: Store, obj: CrmObject, pages: DataFrame, plan: DataFrame) -> DataFrame:
    """Merge what was read of one object into its stored table; returns the counts of each tenant.

    The table is divided by a hash of the key. Only parts that hold a record
    just read are read and rewritten, so the cost follows the changes.
    """
    typed = type_hubspot_records(list_page_records(pages.where(F.col("object_name") == obj.name)), obj)
    read = typed.join(plan.select(*OBJECT, "mode", "since"), OBJECT).where("mode = 'full' or updated_at >= since").select(typed.columns).checkpoint()
    overwrite_partitions(rejected(read), store.dead_letters(HUBSPOT, obj.name), ["load_id"])

    path, key_hash = store.table(obj.table), F.xxhash64(*CRM_KEY)
    ddl = f"{obj.ddl()}, parts int, part int"
    if not path_exists(spark, path):
        first = latest_table(spark, base, HUBSPOT, obj.name).checkpoint()
        parts = first.count() // ROWS_PER_PART + 1
        overwrite_partitions(first.withColumn("parts", F.lit(parts)).withColumn("part", F.pmod(key_hash, F.lit(parts)).cast("int")), path, ["parts", "part"])
    stored = empty_if_missing(spark, path, ddl)
    parts = (stored.select("parts").first() or [1])[0]

    new = first_by(valid(read), CRM_KEY, [F.col("page_no").desc(), F.col("position").desc()]).select(*obj.column_names).withColumn(
        "parts", F.lit(parts)).withColumn("part", F.pmod(key_hash, F.lit(parts)).cast("int"))
    touched = [row.part for row in new.select("part").distinct().collect()]
    old = stored.where(F.col("part").isin(touched))
    known = old.select(*CRM_KEY, F.lit(True).alias("known"))
    changes = new.select(*CRM_KEY).join(known, CRM_KEY, "left").groupBy("organisation_id").agg(
        F.count_if("known").alias("replaced"), F.count_if(F.col("known").isNull()).alias("inserted")).checkpoint()
    overwrite_partitions(old.join(new, CRM_KEY, "left_anti").select(new.columns).unionByName(new), path, ["parts", "part"])

    rows = empty_if_missing(spark, path, ddl).groupBy("organisation_id").agg(F.count("*").alias("table_rows"))
    of_read = read.groupBy("organisation_id").agg(F.count("*").alias("records_read"), F.count("reason").alias("rejected"), F.max("updated_at").alias("newest"))
    return rows.join(of_read, "organisation_id", "full").join(changes, "organisation_id", "left").withColumn("object_name", F.lit(obj.name))
