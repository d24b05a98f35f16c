"""Storage jobs: compaction, the view catalog, table profiles, view integrity and landed-file listings."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.catalog import HUBSPOT, SALESFORCE, all_crm_objects, crm_object
from keelson.operators.latest import latest_loaded
from keelson.plans import chat, crm
from keelson.plans.crm_records import generic_records, latest_table
from keelson.plans.sync import MESSAGE_LANDING_DDL, chat_history_backfill, hubspot_object_sync, salesforce_object_sync
from keelson.session import use_utc
from keelson.sinks import Store, path_exists, read_table

DEALS = crm_object(HUBSPOT, "Deals")
STORED_LINEAGE_DDL = "object_name string, fetched_at timestamp, page_no int, position int, load_id string"


# ---------------------------------------------------------------- compaction

def compact_crm_table(spark: SparkSession, store: Store, obj, generation: str | None = None) -> str:
    """Rewrite a keyed table holding every loaded version into its current rows, clustered by key.

    The copy goes to a new location; lineage columns are kept so that later
    loads still win against compacted rows. Returns the new location.
    """
    ddl = f"{obj.ddl()}, {STORED_LINEAGE_DDL}"
    stored = read_table(spark, store.table(obj.table), ddl)
    current = latest_loaded(stored)
    out = store.compacted(obj.table, generation or uuid.uuid4().hex)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (current.repartitionByRange(n, "organisation_id", "id").sortWithinPartitions("organisation_id", "id")
     .write.mode("errorifexists").parquet(out))
    return out


def compact_table(spark: SparkSession, base: str) -> DataFrame:
    """Compact the stored Deals table (written by the Deals sync) and read the copy back without lineage."""
    use_utc(spark)
    store = Store.for_input(spark, base)
    hubspot_object_sync(spark, base, "Deals")  # new and changed loads only
    out = compact_crm_table(spark, store, DEALS)
    return read_table(spark, out, f"{DEALS.ddl()}, {STORED_LINEAGE_DDL}").select(*DEALS.column_names)


# ---------------------------------------------------------------- catalog

CURATED_INPUTS = {
    "v_hubspot_deal_pipeline": ["bronze_hubspot_deals", "bronze_hubspot_companies", "bronze_hubspot_pipelines"],
    "v_client_360_deals": ["bronze_salesforce_opportunities", "bronze_salesforce_accounts",
                           "bronze_hubspot_companies", "bronze_hubspot_deals"],
    "v_slack_compliance_timeline": ["bronze_slack_messages", "slack_channels", "slack_users", "slack_files",
                                    "slack_reactions"],
}


def register_views(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Register the 18 latest CRM views and the three curated views as temporary views."""
    views = {}
    for obj in all_crm_objects():
        views[obj.latest_view] = latest_table(spark, base, obj.service, obj.name)
    views["v_hubspot_deal_pipeline"] = crm.deal_view(spark, base)
    views["v_client_360_deals"] = crm.client_360(spark, base)
    views["v_slack_compliance_timeline"] = chat.compliance_timeline(spark, base)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def view_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every latest and curated view with its sorted inputs and row count (0 when its source is empty).

    Latest-view counts come from one aggregation per service (a latest view
    has one row per valid key), not from 18 separate window plans.
    """
    register_views(spark, base)
    keys = generic_records(spark, base, HUBSPOT, distinct=False).unionByName(
        generic_records(spark, base, SALESFORCE, distinct=False)).filter(
        F.col("reason").isNull()).groupBy("service", "object_name").agg(
        F.count_distinct("organisation_id", "id").alias("rows"))
    catalog = spark.createDataFrame(
        [(o.latest_view, [o.table], o.service, o.name) for o in all_crm_objects()],
        "view_name string, inputs array<string>, service string, object_name string")
    latest = catalog.join(keys, ["service", "object_name"], "left").select(
        "view_name", "inputs", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    curated_counts = [
        ("v_hubspot_deal_pipeline", crm.deal_view(spark, base)),
        ("v_client_360_deals", crm.client_360(spark, base)),
        ("v_slack_compliance_timeline", chat.unify_messages(spark, base)),
    ]
    out = latest
    for name, df in curated_counts:
        out = out.unionByName(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view_name"), F.array(*[F.lit(x) for x in sorted(CURATED_INPUTS[name])]).alias("inputs"),
            "rows"))
    return out


PROFILE_NAMES = [
    "bronze_hubspot_deals", "bronze_salesforce_opportunities", "bronze_slack_messages", "v_hubspot_deal_pipeline",
    "v_client_360_deals", "v_slack_compliance_timeline", "bronze_hubspot_unknown",
]


def _profiled(spark, base, name):
    """(DataFrame, key columns) of a stored table or view, or None when it does not exist."""
    for obj in all_crm_objects():
        if name == obj.table:
            return latest_table(spark, base, obj.service, obj.name), ["organisation_id", "id"]
    if name == "bronze_slack_messages":
        return chat.unify_messages(spark, base), ["organisation_id", "message_id"]
    if name == "v_hubspot_deal_pipeline":
        return crm.deal_view(spark, base), ["organisation_id", "deal_id"]
    if name == "v_client_360_deals":
        return crm.client_360(spark, base), ["organisation_id", "salesforce_opportunity_id", "hubspot_deal_id"]
    if name == "v_slack_compliance_timeline":
        return chat.compliance_timeline(spark, base), ["organisation_id", "message_id"]
    return None


def table_profile(spark: SparkSession, base: str, names: list[str] | None = None, tenant: str | None = None,
                  sample_size: int = 10) -> DataFrame:
    """Existence, columns, deduplicated row count and a sample of rows of each named table or view."""
    use_utc(spark)
    parts = []
    for name in names or PROFILE_NAMES:
        found = _profiled(spark, base, name)
        if found is None:
            parts.append(spark.createDataFrame(
                [(name, False, None, None, None)],
                "name string, exists boolean, column_names array<string>, row_count bigint, sample array<string>"))
            continue
        df, key = found
        if tenant is not None:
            df = df.filter(F.col("organisation_id") == F.lit(tenant))
        cols = F.array(*[F.lit(c) for c in df.columns])
        count = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            "row_count", F.lit(None).cast("array<string>").alias("sample"))
        order = [F.col(k).asc_nulls_first() for k in key]
        rows = df.orderBy(*order).limit(sample_size).select(
            F.struct(*[F.col(k) for k in key], F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("j"))
            .alias("s"))
        sample = rows.agg(F.transform(F.sort_array(F.collect_list("s")), lambda s: s["j"]).alias("sample")).select(
            F.lit(None).cast("bigint").alias("row_count"), "sample")
        merged = count.unionByName(sample).agg(
            F.max("row_count").alias("row_count"), F.max("sample").alias("sample"))
        parts.append(merged.select(F.lit(name).alias("name"), F.lit(True).alias("exists"),
                                   cols.alias("column_names"), "row_count",
                                   F.coalesce("sample", F.array().cast("array<string>")).alias("sample")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def view_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Row counts, fan-out and unmatched lookups of each curated view against its driving table."""
    deals = latest_table(spark, base, HUBSPOT, "Deals")
    comp_keys = latest_table(spark, base, HUBSPOT, "Companies").select(
        F.col("organisation_id").alias("c_org"), F.col("id").alias("c_id"), F.lit(True).alias("c_hit"))
    pipe_keys = latest_table(spark, base, HUBSPOT, "Pipelines").select(
        F.col("organisation_id").alias("p_org"), F.col("id").alias("p_id"), F.lit(True).alias("p_hit"))
    d = deals.join(comp_keys, (deals.organisation_id == comp_keys.c_org) & (deals.company_id == comp_keys.c_id),
                   "left").join(pipe_keys, (deals.organisation_id == pipe_keys.p_org)
                                & (deals.pipeline == pipe_keys.p_id), "left")
    deal_checks = d.agg(
        F.count(F.lit(1)).alias("base_rows"),
        F.count_if(F.col("c_hit").isNull()).alias("company_misses"),
        F.count_if(F.col("p_hit").isNull()).alias("pipeline_misses"))
    deal_rows = crm.deal_view(spark, base).agg(F.count(F.lit(1)).alias("rows"))

    view = crm.client_360(spark, base)
    opps = latest_table(spark, base, SALESFORCE, "Opportunities")
    acc_keys = latest_table(spark, base, SALESFORCE, "Accounts").select(
        F.col("organisation_id").alias("a_org"), F.col("id").alias("a_id"), F.lit(True).alias("a_hit"))
    o = opps.join(acc_keys, (opps.organisation_id == acc_keys.a_org) & (opps.account_id == acc_keys.a_id), "left")
    opp_checks = o.agg(F.count(F.lit(1)).alias("base_rows"), F.count_if(F.col("a_hit").isNull()).alias(
        "account_misses"))
    view_checks = view.agg(F.count(F.lit(1)).alias("rows"),
                           F.count_distinct("salesforce_opportunity_id").alias("opportunities"),
                           F.count_if(F.col("hubspot_deal_id").isNotNull()).alias("deal_rows"))

    tl = chat.compliance_timeline(spark, base)
    ch = chat.channel_dimension(spark, base).select(F.col("organisation_id").alias("h_org"),
                                                    F.col("channel_id").alias("h_ch"), F.lit(True).alias("h_hit"))
    us = chat.user_dimension(spark, base).select(F.col("organisation_id").alias("u_org"),
                                                 F.col("user_id").alias("u_id"), F.lit(True).alias("u_hit"))
    t = tl.join(ch, (tl.organisation_id == ch.h_org) & (tl.channel_id == ch.h_ch), "left").join(
        us, (tl.organisation_id == us.u_org) & (tl.user_id == us.u_id), "left")
    tl_checks = t.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("h_hit").isNull()).alias("channel_misses"),
                      F.count_if(F.col("u_hit").isNull()).alias("user_misses"),
                      F.count_if(F.col("message_kind") == "thread_reply").alias("replies"))
    tl_base = chat.unify_messages(spark, base).agg(F.count(F.lit(1)).alias("base_rows"))

    def unpivot(df, view_name, checks):
        stack = ", ".join(f"'{c}', cast({c} as bigint)" for c in checks)
        return df.selectExpr(f"'{view_name}' as view", f"stack({len(checks)}, {stack}) as (check, value)")

    # Each aggregate is one row; they are unpivoted and unioned, never joined to each other.
    return (unpivot(deal_rows, "deal_view", ["rows"])
            .unionByName(unpivot(deal_checks, "deal_view", ["base_rows", "company_misses", "pipeline_misses"]))
            .unionByName(unpivot(view_checks, "client_360", ["rows", "opportunities", "deal_rows"]))
            .unionByName(unpivot(opp_checks, "client_360", ["base_rows", "account_misses"]))
            .unionByName(unpivot(tl_checks, "compliance_timeline", ["rows", "channel_misses", "user_misses",
                                                                     "replies"]))
            .unionByName(unpivot(tl_base, "compliance_timeline", ["base_rows"])))


# ---------------------------------------------------------------- landed files

def _ensure_landed(spark, base, store):
    """Bring the landed files up to date with the captured pages.

    The syncs write to places of their own, so they run at once and one fills
    the cores that another leaves idle.
    """
    syncs = [hubspot_object_sync, salesforce_object_sync, chat_history_backfill]
    with ThreadPoolExecutor(max_workers=len(syncs)) as pool:
        for running in [pool.submit(sync, spark, base) for sync in syncs]:
            running.result()


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Files under a landing root: path, size and modification time; content is never read.

    Spark's file listing already hides temporary and hidden files (names
    starting with ``_`` or ``.``, such as ``_temporary`` and ``_SUCCESS``).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(
        "path", "length", "modificationTime")
    rel = F.regexp_replace("path", r"^.*?/landing/", "")
    parts = F.split(rel, "/")
    return files.select(
        "path", F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"),
        parts[0].alias("service"), parts[1].alias("object"),
        F.lower(F.regexp_extract("path", r"\.([A-Za-z0-9]+)$", 1)).alias("extension"),
        F.regexp_extract("path", r"/organisation_id=([^/]+)/", 1).alias("organisation_id"),
        F.regexp_extract("path", r"/load_id=([^/]+)/", 1).alias("load_id"))


def landing_inventory(spark: SparkSession, base: str, prefix: str | None = None, object_name: str | None = None,
                      extension: str | None = None) -> DataFrame:
    """Landed files of the dataset, filtered by path prefix, object or extension."""
    store = Store.for_input(spark, base)
    _ensure_landed(spark, base, store)
    files = landed_files(spark, f"{store.root}/landing")
    if prefix:
        files = files.filter(F.col("path").startswith(prefix) | F.substring_index("path", "/landing/", -1)
                             .startswith(prefix))
    if object_name:
        files = files.filter(F.col("object") == F.lit(object_name.lower()))
    if extension:
        files = files.filter(F.col("extension") == F.lit(extension.lower().lstrip(".")))
    return files


def landed_datasets(spark: SparkSession, store: Store) -> list[tuple[str, str, str, list[str]]]:
    """Location, format, declared schema and order of "first rows" of every dataset that has landed."""
    datasets = [(store.landing(obj.service, obj.name), "json" if obj.service == SALESFORCE else "parquet",
                 f"{obj.ddl()}, {STORED_LINEAGE_DDL}", ["fetched_at", "page_no", "position"]) for obj in all_crm_objects()]
    datasets.append((store.landing("slack", "messages"), "parquet", MESSAGE_LANDING_DDL, ["received_at", "page_no", "row_no"]))
    return [dataset for dataset in datasets if path_exists(spark, dataset[0])]


def landing_preview(spark: SparkSession, base: str, limit: int = 5) -> DataFrame:
    """Per landed file: format, size, row count, columns and its first rows (default 5).

    Rows are counted where they are read, and each task passes on only the first
    rows that it meets of a file, so little moves however much has landed.
    """
    limit = max(0, int(limit))
    store = Store.for_input(spark, base)
    _ensure_landed(spark, base, store)
    parts = []
    for location, fmt, ddl, order in landed_datasets(spark, store):
        df = spark.read.schema(ddl).format(fmt).load(location)
        cols = [c for c in df.columns]
        rows = df.withColumns({"_path": F.col("_metadata.file_path"), "_size": F.col("_metadata.file_size")})
        counts = rows.groupBy(F.col("_path").alias("path"), F.col("_size").alias("size")).agg(F.count(F.lit(1)).alias("row_count"))
        # The filter right on the rank lets Spark drop later rows before the shuffle.
        in_file = Window.partitionBy("_path").orderBy(*order, *[c for c in cols if c not in order])
        first = rows.withColumn("_n", F.row_number().over(in_file)).where(F.col("_n") <= limit).groupBy(F.col("_path").alias("path")).agg(
            F.sort_array(F.collect_list(F.struct("_n", F.to_json(F.struct(*cols)).alias("row")))).alias("first"))
        parts.append(counts.join(first, "path", "left").select(
            "path", F.lit(fmt).alias("format"), "size", "row_count",
            F.array(*[F.lit(c) for c in cols]).alias("columns"),
            F.coalesce(F.col("first.row"), F.array().cast("array<string>")).alias("first_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
