"""Curated join views over the latest keyed tables.

All joins are left equi-joins that include the tenant. Join strategy is left to
Catalyst and AQE: dimensions measured small at runtime are broadcast, larger
ones sort-merge, skewed partitions are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEAL_VIEW_COLUMNS = [
    "deal_id", "organisation_id", "deal_name", "deal_stage", "deal_amount", "pipeline_id", "pipeline_label",
    "pipeline_active", "company_id", "company_name", "company_industry", "company_domain", "deal_updated_at",
]

CLIENT_360_COLUMNS = [
    "salesforce_opportunity_id", "opportunity_name", "salesforce_stage", "salesforce_amount",
    "salesforce_probability", "salesforce_account_id", "account_name", "account_industry", "hubspot_deal_id",
    "hubspot_deal_name", "hubspot_amount", "hubspot_stage", "organisation_id",
]

TIMELINE_COLUMNS = [
    "message_id", "channel_id", "channel_name", "user_id", "user_name", "text", "message_ts", "thread_ts",
    "message_kind", "attached_files", "reactions", "source", "processing_date", "inserted_at", "organisation_id",
]


def deal_pipeline(deals: DataFrame, companies: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Each latest deal with its company and pipeline; exactly one row per deal.

    ``company_id`` and ``pipeline_id`` are the deal's own values, so they
    survive a miss; a miss or a NULL key gives NULL dimension columns.
    """
    d = deals.select(
        F.col("organisation_id"), F.col("id").alias("deal_id"), F.col("deal_name"),
        F.col("stage").alias("deal_stage"), F.col("amount").alias("deal_amount"),
        F.col("pipeline").alias("pipeline_id"), F.col("company_id"), F.col("updated_at").alias("deal_updated_at"))
    c = companies.select(
        F.col("organisation_id").alias("c_org"), F.col("id").alias("c_id"), F.col("name").alias("company_name"),
        F.col("industry").alias("company_industry"), F.col("domain").alias("company_domain"))
    p = pipelines.select(
        F.col("organisation_id").alias("p_org"), F.col("id").alias("p_id"),
        F.col("label").alias("pipeline_label"), F.col("active").alias("pipeline_active"))
    joined = (
        d.join(c, (d.organisation_id == c.c_org) & (d.company_id == c.c_id), "left")
        .join(p, (d.organisation_id == p.p_org) & (d.pipeline_id == p.p_id), "left")
    )
    return joined.select(*DEAL_VIEW_COLUMNS)


def client_360(opportunities: DataFrame, accounts: DataFrame, companies: DataFrame, deals: DataFrame) -> DataFrame:
    """Opportunity -> account -> same-named companies of the tenant (case-insensitive) -> their deals.

    Fans out: one row per matched deal, one row with NULL deal columns for a
    matched company without deals, one row of NULLs when nothing matches. NULL
    names never match; names are not trimmed.
    """
    o = opportunities.select(
        F.col("organisation_id"), F.col("id").alias("salesforce_opportunity_id"),
        F.col("name").alias("opportunity_name"), F.col("stage_name").alias("salesforce_stage"),
        F.col("amount").alias("salesforce_amount"), F.col("probability").alias("salesforce_probability"),
        F.col("account_id").alias("salesforce_account_id"))
    a = accounts.select(
        F.col("organisation_id").alias("a_org"), F.col("id").alias("a_id"), F.col("name").alias("account_name"),
        F.col("industry").alias("account_industry"), F.lower("name").alias("a_name_key"))
    c = companies.filter(F.col("name").isNotNull()).select(
        F.col("organisation_id").alias("c_org"), F.col("id").alias("c_id"), F.lower("name").alias("c_name_key"))
    d = deals.select(
        F.col("organisation_id").alias("d_org"), F.col("company_id").alias("d_company_id"),
        F.col("id").alias("hubspot_deal_id"), F.col("deal_name").alias("hubspot_deal_name"),
        F.col("amount").alias("hubspot_amount"), F.col("stage").alias("hubspot_stage"))
    joined = (
        o.join(a, (o.organisation_id == a.a_org) & (o.salesforce_account_id == a.a_id), "left")
        .join(c, (o.organisation_id == c.c_org) & (a.a_name_key == c.c_name_key), "left")
        .join(d, (o.organisation_id == d.d_org) & (c.c_id == d.d_company_id), "left")
    )
    return joined.select(*CLIENT_360_COLUMNS)


def compliance_timeline(messages: DataFrame, channels: DataFrame, users: DataFrame,
                        files_per_message: DataFrame, reactions_per_message: DataFrame) -> DataFrame:
    """Every stored message with channel name, author name, attachments, reactions and kind.

    Attachments and reactions are aggregated per message before the join, so
    the view never fans out: exactly one row per message. Misses give NULL
    names and empty lists.
    """
    ch = channels.select(F.col("organisation_id").alias("ch_org"), F.col("channel_id").alias("ch_id"),
                         F.col("name").alias("channel_name"))
    us = users.select(F.col("organisation_id").alias("u_org"), F.col("user_id").alias("u_id"),
                      F.col("real_name").alias("user_name"))
    fm = files_per_message.select(F.col("organisation_id").alias("f_org"), F.col("message_id").alias("f_mid"),
                                  "attached_files")
    rm = reactions_per_message.select(F.col("organisation_id").alias("r_org"),
                                      F.col("message_id").alias("r_mid"), "reactions")
    m = messages
    joined = (
        m.join(ch, (m.organisation_id == ch.ch_org) & (m.channel_id == ch.ch_id), "left")
        .join(us, (m.organisation_id == us.u_org) & (m.user_id == us.u_id), "left")
        .join(fm, (m.organisation_id == fm.f_org) & (m.message_id == fm.f_mid), "left")
        .join(rm, (m.organisation_id == rm.r_org) & (m.message_id == rm.r_mid), "left")
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        "message_id", "channel_id", "channel_name", "user_id", "user_name", "text", "message_ts", "thread_ts",
        F.when(F.col("thread_ts").isNull() | (F.col("thread_ts") == ""), F.lit("message"))
        .otherwise(F.lit("thread_reply")).alias("message_kind"),
        F.coalesce("attached_files", empty).alias("attached_files"),
        F.coalesce("reactions", empty).alias("reactions"),
        "source", "processing_date", "inserted_at", "organisation_id",
    )
