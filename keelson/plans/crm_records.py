"""Typed CRM records from captured pages, shared by the CRM jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.catalog import HUBSPOT, HUBSPOT_OBJECTS, SALESFORCE, SALESFORCE_OBJECTS, CrmObject, crm_object
from keelson.functions import blank_to_null, parse_timestamp
from keelson.operators.latest import latest_loaded
from keelson.operators.normalize import hubspot_columns, reject_reason, salesforce_columns, type_hubspot_records, type_salesforce_records, valid
from keelson.session import use_utc
from keelson.sources.bulk_csv import bulk_page_records, field_value
from keelson.sources.crm_pages import PAGE_LINEAGE, PAGE_PRINT, list_page_records, page_print, with_page_print
from keelson.sources.raw import read_raw


def crm_pages(spark: SparkSession, base: str, object_name: str | None = None, distinct: bool = True,
              tenant: str | None = None) -> DataFrame:
    """Captured CRM list pages, optionally of one object and tenant; repeated captures stay."""
    use_utc(spark)
    pages = read_raw(spark, base, "crm_pages")
    if object_name is not None:
        pages = pages.filter(F.col("object_name") == object_name)
    if tenant is not None:
        pages = pages.filter(F.col("organisation_id") == F.lit(tenant))
    return pages


def bulk_pages(spark: SparkSession, base: str, object_name: str | None = None, distinct: bool = True,
               tenant: str | None = None) -> DataFrame:
    """Captured bulk CSV pages, optionally of one object and tenant; repeated captures stay."""
    use_utc(spark)
    pages = read_raw(spark, base, "bulk_pages")
    if object_name is not None:
        pages = pages.filter(F.col("object_name") == object_name)
    if tenant is not None:
        pages = pages.filter(F.col("organisation_id") == F.lit(tenant))
    return pages


def object_pages(spark: SparkSession, base: str, obj: CrmObject, tenant: str | None = None) -> DataFrame:
    """The captured pages of one object (JSON list pages or CSV pages, by service)."""
    return (crm_pages if obj.service == HUBSPOT else bulk_pages)(spark, base, obj.name, tenant)


def records_of_pages(pages: DataFrame, obj: CrmObject, distinct: bool = True) -> DataFrame:
    """Typed records of one object from its captured pages, with lineage and ``reason``.

    Records of identical captures count once unless ``distinct`` is False.
    """
    pages = with_page_print(pages) if distinct else pages
    if obj.service == HUBSPOT:
        records = type_hubspot_records(list_page_records(pages), obj)
    else:
        records = type_salesforce_records(bulk_page_records(pages), obj)
    return records.distinct().drop(PAGE_PRINT) if distinct else records


def typed_records(spark: SparkSession, base: str, obj: CrmObject, distinct: bool = True, tenant: str | None = None) -> DataFrame:
    """Typed records of one object with lineage and ``reason``."""
    return records_of_pages(object_pages(spark, base, obj, tenant), obj, distinct)


def latest_table(spark: SparkSession, base: str, service: str, object_name: str) -> DataFrame:
    """The keyed table after all loads: one row per ``(organisation_id, id)``, last loaded wins.

    Identical page captures are not removed first: they produce identical
    candidates, and the keyed selection keeps one of them either way.
    """
    obj = crm_object(service, object_name)
    records = typed_records(spark, base, obj, distinct=False)
    return latest_loaded(valid(records)).select(*obj.column_names)


def generic_records(spark: SparkSession, base: str, service: str, distinct: bool = True) -> DataFrame:
    """All records of all objects of one service, untyped except for the key.

    Columns: service, organisation_id, object_name, load_id, page_no, fetched_at,
    position, id, updated_at (HubSpot only; NULL for Salesforce), reason.
    Identical page captures count once unless ``distinct`` is False (for
    callers that only take maxima, minima or distinct counts).
    """
    pages = (crm_pages if service == HUBSPOT else bulk_pages)(spark, base)
    pages = with_page_print(pages) if distinct else pages
    if service == HUBSPOT:
        recs = list_page_records(pages)
        key = [F.col("id"), parse_timestamp(blank_to_null(F.col("updated_raw"))).alias("updated_at")]
    else:
        recs = bulk_page_records(pages)
        key = [blank_to_null(field_value("id")).alias("id"), F.lit(None).cast("timestamp").alias("updated_at")]
    recs = recs.select(F.lit(service).alias("service"), *PAGE_LINEAGE, "position", *key, *page_print(recs))
    return (recs.distinct().drop(PAGE_PRINT) if distinct else recs).withColumn("reason", reject_reason())


def all_typed_rejects(spark: SparkSession, base: str, service: str) -> DataFrame:
    """Rejected records of every object of a service, each with its typed record as JSON.

    The service's pages are read once. Only rejected records are typed, by the
    columns of their object; those of identical captures count once.
    Output: service, load_id, organisation_id, object_name, page_no, position,
    reason, record, fetched_at.
    """
    if service == HUBSPOT:
        objects, columns = HUBSPOT_OBJECTS, hubspot_columns
        records = list_page_records(with_page_print(crm_pages(spark, base)))
    else:
        objects, columns = SALESFORCE_OBJECTS, salesforce_columns
        records = bulk_page_records(with_page_print(bulk_pages(spark, base))).withColumn("id", blank_to_null(field_value("id")))
    rejects = records.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull() & F.col("object_name").isin([obj.name for obj in objects.values()]))
    # The columns of all objects are too much code for one compiled stage; Spark interprets what stands in a lambda, and rejects are rare.
    record = F.transform(F.array("object_name"), lambda name: F.coalesce(*[
        F.when(name == obj.name, F.to_json(F.struct("organisation_id", "id", *columns(obj)), {"ignoreNullFields": "false"})) for obj in objects.values()]))[0]
    return rejects.select(F.lit(service).alias("service"), "load_id", "organisation_id", "object_name", "page_no",
                          F.col("position").cast("int").alias("position"), "reason", record.alias("record"), "fetched_at", PAGE_PRINT).distinct().drop(PAGE_PRINT)
