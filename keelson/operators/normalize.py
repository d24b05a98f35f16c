"""Typing, validation and conforming of CRM records (schema-driven selects)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.catalog import CRM_LINEAGE, HUBSPOT_PROPERTY_ALIASES, REJECT_REASON, CrmObject
from keelson.functions import blank_to_null, parse_bool, parse_double, parse_int, parse_timestamp
from keelson.sources.bulk_csv import field_value
from keelson.sources.crm_pages import page_print, property_value


def typed_value(raw: Column, logical_type: str) -> Column:
    """Text to the column's logical type; empty text is NULL, unreadable values are NULL."""
    text = blank_to_null(raw)
    if logical_type == "string":
        return text
    if logical_type == "double":
        return parse_double(text)
    if logical_type == "int":
        return parse_int(text)
    if logical_type == "bool":
        return parse_bool(raw)
    if logical_type == "timestamp":
        return parse_timestamp(text)
    raise ValueError(f"unknown logical type {logical_type}")


def reject_reason() -> Column:
    """Why a record is rejected: NULL or empty id or tenant; blank text passes."""
    def missing(c):
        return F.col(c).isNull() | (F.col(c) == "")
    return F.when(missing("id") | missing("organisation_id"), F.lit(REJECT_REASON))


def hubspot_columns(obj: CrmObject) -> list[Column]:
    """The typed columns of one HubSpot object after its key, from an exploded list-page record."""
    return [typed_value(F.col("updated_raw") if name == "updated_at" else property_value(HUBSPOT_PROPERTY_ALIASES.get(name, name)), logical).alias(name)
            for name, logical in obj.columns]


def salesforce_columns(obj: CrmObject) -> list[Column]:
    """The typed columns of one Salesforce object after its key, from an exploded bulk CSV record."""
    return [typed_value(field_value(name), logical).alias(name) for name, logical in obj.columns]


def type_hubspot_records(records: DataFrame, obj: CrmObject) -> DataFrame:
    """Typed columns of one HubSpot object from exploded list-page records.

    Keeps the lineage columns and adds ``reason`` (NULL for valid records).
    """
    typed = records.select("organisation_id", "id", *hubspot_columns(obj), *CRM_LINEAGE, *page_print(records))
    return typed.withColumn("reason", reject_reason())


def type_salesforce_records(records: DataFrame, obj: CrmObject) -> DataFrame:
    """Typed columns of one Salesforce object from exploded bulk CSV records.

    ``id`` comes from the ``Id`` column; an empty field is NULL. Adds ``reason``.
    """
    typed = records.select("organisation_id", blank_to_null(field_value("id")).alias("id"), *salesforce_columns(obj), *CRM_LINEAGE, *page_print(records))
    return typed.withColumn("reason", reject_reason())


def valid(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNull()).drop("reason")


def rejected(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNotNull())


def conform(df: DataFrame, ddl: str, keep: list[str] | None = None) -> DataFrame:
    """Project onto a declared table schema: missing columns become typed NULLs,
    extra columns are dropped, rows with a NULL or empty key are dropped."""
    schema = StructType.fromDDL(ddl)
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    out = df.select(*cols, *(keep or []))
    return out.filter(F.col("id").isNotNull() & (F.col("id") != "") & F.col("organisation_id").isNotNull()
                      & (F.col("organisation_id") != ""))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Warehouse-parity form: every NULL replaced by its type's default.

    Text becomes ``''``, numbers 0, booleans false, timestamps the epoch,
    dates 1970-01-01. Non-NULL values are unchanged.
    """
    defaults = {
        "string": F.lit(""), "double": F.lit(0.0), "int": F.lit(0), "bigint": F.lit(0),
        "boolean": F.lit(False), "timestamp": F.lit("1970-01-01 00:00:00").cast("timestamp"),
        "date": F.lit("1970-01-01").cast("date"),
    }
    cols = []
    for f in df.schema.fields:
        default = defaults.get(f.dataType.simpleString())
        c = F.col(f.name) if default is None else F.coalesce(F.col(f.name), default.cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)
