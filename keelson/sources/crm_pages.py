"""CRM list-page scan: one row per record of each captured JSON page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import blank_to_null

# Shape of a captured CRM list page. Every property value is text; `archived`
# is read as text so that an odd value cannot void the whole page.
LIST_PAGE_SCHEMA = (
    "results array<struct<id:string, properties:map<string,string>, createdAt:string, "
    "updatedAt:string, archived:string>>, paging struct<next:struct<after:string>>"
)

PAGE_LINEAGE = ["organisation_id", "object_name", "load_id", "page_no", "fetched_at"]
PAGE_PRINT = "page_print"


def with_page_print(pages: DataFrame) -> DataFrame:
    """Add a hash of the whole captured page.

    Record scans pass it on. Rows made from pages with a print can be reduced by
    ``distinct()`` to those of different pages, without moving any page text.
    """
    return pages.withColumn(PAGE_PRINT, F.xxhash64(*[c for name in pages.columns for c in (F.col(name).isNull(), F.col(name))]))


def page_print(df: DataFrame) -> list[str]:
    """The print column, if the rows have one."""
    return [PAGE_PRINT] if PAGE_PRINT in df.columns else []


def list_page_records(pages: DataFrame) -> DataFrame:
    """Explode captured list pages into one row per ``results`` element.

    Output: the page lineage, ``position`` (0-based index in ``results``), ``id``,
    ``properties`` (map of text) and ``updated_raw``: the ``hs_lastmodifieddate``
    property, else the envelope's ``updatedAt`` when that property is absent,
    null or empty. Pages without a body (failed fetches) contribute nothing.
    """
    lineage = [*PAGE_LINEAGE, *page_print(pages)]
    parsed = pages.filter(F.col("body").isNotNull()).select(
        *lineage, F.from_json("body", LIST_PAGE_SCHEMA).alias("page"))
    # An outer explode keeps Catalyst from inferring a size(results) > 0 filter that would parse
    # every body a second time; pages without records are dropped right after.
    exploded = parsed.select(*lineage, F.posexplode_outer("page.results").alias("position", "r")).filter(
        F.col("position").isNotNull())
    modified = F.try_element_at(F.col("r.properties"), F.lit("hs_lastmodifieddate"))
    return exploded.select(
        *lineage,
        "position",
        F.col("r.id").alias("id"),
        F.col("r.properties").alias("properties"),
        F.when(blank_to_null(modified).isNull(), F.col("r.updatedAt")).otherwise(modified).alias("updated_raw"),
    )


def property_value(name: str):
    """The text value of one record property (NULL when absent)."""
    return F.try_element_at(F.col("properties"), F.lit(name))
