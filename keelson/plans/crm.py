"""CRM jobs: latest tables, curated views, their roll-ups, rejects and record history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.catalog import HUBSPOT, SALESFORCE, crm_object
from keelson.operators import views
from keelson.operators.latest import crm_load_order_desc, first_by
from keelson.operators.normalize import fill_defaults, valid
from keelson.plans.crm_records import all_typed_rejects, generic_records, latest_table, typed_records


# ---------------------------------------------------------------- latest tables

def latest_hubspot_companies(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every CRM company per tenant, the last loaded record winning."""
    return latest_table(spark, base, HUBSPOT, "Companies")


def latest_hubspot_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every CRM contact per tenant."""
    return latest_table(spark, base, HUBSPOT, "Contacts")


def latest_hubspot_engagements(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every engagement per tenant, long bodies kept whole."""
    return latest_table(spark, base, HUBSPOT, "Engagements")


def latest_hubspot_line_items(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every deal line item per tenant, with typed quantities and prices."""
    return latest_table(spark, base, HUBSPOT, "LineItems")


def latest_hubspot_stage_sets(spark: SparkSession, base: str) -> DataFrame:
    """Current sales stage sets (pipelines) per tenant; always fully refreshed."""
    return latest_table(spark, base, HUBSPOT, "Pipelines")


def latest_salesforce_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every Salesforce account per tenant from full bulk extracts."""
    return latest_table(spark, base, SALESFORCE, "Accounts")


def latest_salesforce_contracts(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every Salesforce contract per tenant, with its term in months."""
    return latest_table(spark, base, SALESFORCE, "Contracts")


def latest_salesforce_products(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every Salesforce product per tenant with its active flag."""
    return latest_table(spark, base, SALESFORCE, "Products")


def deals_with_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse-parity latest Deals: every NULL replaced by its type's default."""
    return fill_defaults(latest_table(spark, base, HUBSPOT, "Deals"))


# ---------------------------------------------------------------- curated views

def deal_view(spark: SparkSession, base: str) -> DataFrame:
    """Each CRM deal with its company and sales stage set; exactly one row per deal."""
    return views.deal_pipeline(
        latest_table(spark, base, HUBSPOT, "Deals"),
        latest_table(spark, base, HUBSPOT, "Companies"),
        latest_table(spark, base, HUBSPOT, "Pipelines"),
    )


def tenant_scope(spark: SparkSession, base: str, tenant: str = "org-main") -> DataFrame:
    """The deal view of one tenant, compared exactly (case, spaces and leading zeros matter).

    The tenant filter is applied on the view; Catalyst pushes it through the
    windows (it is their partition key) and joins down to the page scans.
    """
    return deal_view(spark, base).filter(F.col("organisation_id") == F.lit(tenant))


def client_360(spark: SparkSession, base: str) -> DataFrame:
    """Cross-CRM client view: opportunity, account, same-named companies and their deals."""
    return views.client_360(
        latest_table(spark, base, SALESFORCE, "Opportunities"),
        latest_table(spark, base, SALESFORCE, "Accounts"),
        latest_table(spark, base, HUBSPOT, "Companies"),
        latest_table(spark, base, HUBSPOT, "Deals"),
    )


def deal_stage_summary(spark: SparkSession, base: str) -> DataFrame:
    """Deal count and amount per tenant, stage set label and stage; NULLs form their own group."""
    return deal_view(spark, base).groupBy("organisation_id", "pipeline_label", "deal_stage").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count("deal_amount").alias("priced_deals"),
        F.sum("deal_amount").alias("amount_total"),
    )


def client_360_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per opportunity: matched companies' deals and their amount, without double counting.

    Deals are made distinct per opportunity before summing, so a deal reached
    through two same-named companies is still one deal; ``fan_out`` counts view rows.
    """
    view = client_360(spark, base)
    per_deal = view.filter(F.col("hubspot_deal_id").isNotNull()).groupBy(
        "organisation_id", "salesforce_opportunity_id", "hubspot_deal_id").agg(
        F.first("hubspot_amount", ignorenulls=True).alias("hubspot_amount"))
    deal_totals = per_deal.groupBy("organisation_id", "salesforce_opportunity_id").agg(
        F.count(F.lit(1)).alias("matched_deals"), F.sum("hubspot_amount").alias("hubspot_amount_total"))
    opp = view.groupBy("organisation_id", "salesforce_opportunity_id").agg(
        F.first("salesforce_amount", ignorenulls=True).alias("salesforce_amount"),
        F.count(F.lit(1)).alias("fan_out"))
    out = opp.join(deal_totals, ["organisation_id", "salesforce_opportunity_id"], "left")
    return out.select(
        "organisation_id", "salesforce_opportunity_id", "salesforce_amount",
        F.coalesce("matched_deals", F.lit(0)).alias("matched_deals"), "hubspot_amount_total", "fan_out")


def client_360_fan_out_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant and lower-cased company name, how many ``client_360`` rows the name produces.

    The rows are counted from totals of each side, so the view, which grows with
    their product, is never built.
    """
    deals = latest_table(spark, base, HUBSPOT, "Deals").groupBy("organisation_id", F.col("company_id").alias("id")).agg(F.count("*").alias("deals"))
    opportunities = latest_table(spark, base, SALESFORCE, "Opportunities").groupBy(
        "organisation_id", F.col("account_id").alias("id")).agg(F.count("*").alias("opportunities"))
    key = ["organisation_id", F.lower("name").alias("name_key")]
    # A company without deals still gives one row.
    companies = latest_table(spark, base, HUBSPOT, "Companies").where("name is not null").join(deals, ["organisation_id", "id"], "left").groupBy(*key).agg(
        F.count("*").alias("companies"), F.sum(F.coalesce("deals", F.lit(1))).alias("per_opportunity"))
    accounts = latest_table(spark, base, SALESFORCE, "Accounts").where("name is not null").join(
        opportunities, ["organisation_id", "id"], "left").groupBy(*key).agg(
        F.count("*").alias("accounts"), F.coalesce(F.sum("opportunities"), F.lit(0)).alias("opportunities"))
    found = companies.join(accounts, ["organisation_id", "name_key"], "left").fillna(0, ["accounts", "opportunities"])
    return found.select("organisation_id", "name_key", "companies", "accounts", "opportunities",
                        (F.col("opportunities") * F.col("per_opportunity")).alias("view_rows"))


def ambiguous_company_names(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased company names held by several companies of one tenant, which fan out client_360."""
    companies = latest_table(spark, base, HUBSPOT, "Companies").filter(F.col("name").isNotNull())
    names = companies.groupBy("organisation_id", F.lower("name").alias("name_key")).agg(
        F.count(F.lit(1)).alias("companies"), F.sort_array(F.collect_list("id")).alias("company_ids"))
    ambiguous = names.filter(F.col("companies") > 1)
    accounts = latest_table(spark, base, SALESFORCE, "Accounts").filter(F.col("name").isNotNull()).groupBy(
        F.col("organisation_id").alias("a_org"), F.lower("name").alias("a_key")).agg(
        F.count(F.lit(1)).alias("accounts"))
    out = ambiguous.join(accounts, (ambiguous.organisation_id == accounts.a_org)
                         & (ambiguous.name_key == accounts.a_key), "left")
    return out.select("organisation_id", "name_key", "companies", "company_ids",
                      F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"))


def deal_line_item_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per latest deal: its latest line items, their summed amount and the gap to the deal amount."""
    deals = latest_table(spark, base, HUBSPOT, "Deals")
    items = latest_table(spark, base, HUBSPOT, "LineItems").groupBy(
        F.col("organisation_id").alias("i_org"), F.col("deal_id").alias("i_deal")).agg(
        F.count(F.lit(1)).alias("line_items"), F.sum("amount").alias("items_amount"))
    out = deals.join(items, (deals.organisation_id == items.i_org) & (deals.id == items.i_deal), "left")
    return out.select(
        "organisation_id", F.col("id").alias("deal_id"), F.col("amount").alias("deal_amount"),
        F.coalesce("line_items", F.lit(0)).cast("bigint").alias("line_items"), "items_amount",
        (F.col("amount") - F.col("items_amount")).alias("gap"))


# ---------------------------------------------------------------- history and rejects

def record_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Per CRM record: loads carrying it, distinct versions, first and last seen, out-of-order reloads.

    ``out_of_order`` is true when the last loaded copy is older (by
    ``updated_at``) than some earlier-loaded copy: a reload served stale data.
    """
    recs = generic_records(spark, base, HUBSPOT, distinct=False).filter(F.col("reason").isNull())
    load_order = F.struct("fetched_at", "page_no", "position")
    agg = recs.groupBy("organisation_id", "object_name", "id").agg(
        F.count_distinct("load_id").alias("loads"),
        F.count_distinct("updated_at").alias("versions"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.max_by("updated_at", load_order).alias("_last_updated"),
        F.max("updated_at").alias("_max_updated"),
    )
    return agg.select(
        "organisation_id", "object_name", "id", "loads", "versions", "first_seen", "last_seen",
        F.coalesce(F.col("_last_updated") < F.col("_max_updated"), F.lit(False)).alias("out_of_order"))


def dead_letter_report(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected CRM record occurrence with its load, position, reason and typed record as JSON."""
    return all_typed_rejects(spark, base, HUBSPOT).unionByName(
        all_typed_rejects(spark, base, SALESFORCE)).drop("fetched_at")


def rejected_record_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records per service, tenant, object and reason, with first and last fetch time."""
    rejects = all_typed_rejects(spark, base, HUBSPOT).unionByName(all_typed_rejects(spark, base, SALESFORCE))
    return rejects.groupBy("service", "organisation_id", "object_name", "reason").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.count_distinct("load_id").alias("loads"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def deal_stage_history(spark: SparkSession, base: str) -> DataFrame:
    """How each deal moved through its stages: one row per stay in a stage, with its start and end.

    All loaded versions count, in order of their modification time; of versions
    with one time the last loaded counts. A stage entered again is a new stay.
    """
    deal = ["organisation_id", "id"]
    records = valid(typed_records(spark, base, crm_object(HUBSPOT, "Deals"), distinct=False)).filter(F.col("updated_at").isNotNull())
    versions = first_by(records, [*deal, "updated_at"], crm_load_order_desc())
    in_time = Window.partitionBy(*deal).orderBy("updated_at")
    moved = F.lag(F.lit(True)).over(in_time).isNull() | ~F.col("stage").eqNullSafe(F.lag("stage").over(in_time))
    stays = versions.withColumn("moved", moved.cast("int")).withColumn("stay_no", F.sum("moved").over(in_time).cast("int")).groupBy(*deal, "stay_no").agg(
        F.first("stage").alias("stage"), F.min("updated_at").alias("entered_at"), F.count("*").alias("versions"), F.max_by("amount", "updated_at").alias("amount"))
    left_at = F.lead("entered_at").over(Window.partitionBy(*deal).orderBy("stay_no"))
    return stays.select("organisation_id", F.col("id").alias("deal_id"), "stay_no", "stage", "entered_at", left_at.alias("left_at"), "versions", "amount")
