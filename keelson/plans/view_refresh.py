"""Curated views as stored tables, renewed after each incremental CRM sync.

A view is written to a new folder and then published by one small file that
names the folder, so readers see the old or the new view, never a part.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.catalog import HUBSPOT_OBJECTS, SALESFORCE
from keelson.operators import views
from keelson.plans import crm
from keelson.plans.crm_records import latest_table
from keelson.plans.source_round import merged_table, next_round_store, run_next_sync
from keelson.sinks import empty_if_missing

PUBLISHED_DDL = "view string, folder string, published_at timestamp"
CURATED = {"deal_view": crm.deal_view, "client_360": crm.client_360}


def _views_of_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Both views over the CRM tables as the last incremental sync left them."""
    deals, companies, pipelines = (merged_table(spark, base, HUBSPOT_OBJECTS[name]) for name in ("Deals", "Companies", "Pipelines"))
    opportunities, accounts = (latest_table(spark, base, SALESFORCE, name) for name in ("Opportunities", "Accounts"))
    return {"deal_view": views.deal_pipeline(deals, companies, pipelines), "client_360": views.client_360(opportunities, accounts, companies, deals)}


def published_view(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The stored view as last published; before the first refresh, the view over the captured pages."""
    published = empty_if_missing(spark, f"{next_round_store(spark, base).root}/views/published", PUBLISHED_DDL)
    newest = published.where(F.col("view") == name).agg(F.max_by("folder", "published_at")).first()[0]
    return spark.read.parquet(newest) if newest else CURATED[name](spark, base)


def publish_views(spark: SparkSession, base: str) -> None:
    """Write both views anew and publish them together."""
    root = f"{next_round_store(spark, base).root}/views"
    folders = []
    for name, view in _views_of_tables(spark, base).items():
        folder = f"{root}/{name}-{uuid.uuid4().hex}"
        view.hint("rebalance").write.parquet(folder)
        folders.append((name, folder))
    spark.createDataFrame(folders, "view string, folder string").coalesce(1).withColumn("published_at", F.current_timestamp()).write.mode(
        "append").parquet(f"{root}/published")


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per tenant, how many rows two states of a view have, and how many left and came; repeated rows count as often as they occur."""
    sides = before.withColumn("new", F.lit(0)).unionByName(after.withColumn("new", F.lit(1)))
    rows = sides.groupBy(*before.columns).agg(F.count_if(F.col("new") == 0).alias("old_rows"), F.count_if(F.col("new") == 1).alias("new_rows"))
    more = F.col("new_rows") - F.col("old_rows")
    return rows.groupBy("organisation_id").agg(
        F.sum("old_rows").alias("rows_before"), F.sum("new_rows").alias("rows_after"),
        F.sum(F.greatest(-more, F.lit(0))).alias("removed"), F.sum(F.greatest(more, F.lit(0))).alias("added"))


def refresh_curated_views(spark: SparkSession, base: str) -> DataFrame:
    """Run the next incremental sync, renew the stored views and report how they differ from those of the captured pages."""
    run_next_sync(spark, base)
    publish_views(spark, base)
    reports = [changes(view(spark, base), published_view(spark, base, name)).select(F.lit(name).alias("view"), "*") for name, view in CURATED.items()]
    return reduce(DataFrame.unionByName, reports)
