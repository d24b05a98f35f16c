"""Keyed selection: keep one row per key by an explicit ordering.

Replacement by key is expressed as ``row_number() = 1`` over the key, which
Spark plans as a (partial + final) ``WindowGroupLimit``. A winner is never picked
with ``dropDuplicates``: that keeps an arbitrary row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CRM_KEY = ["organisation_id", "id"]


def first_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Rows that come first in ``order`` within each key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_loaded(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The last loaded CRM row per key wins, whole, whatever its ``updated_at``."""
    return first_by(records, keys or CRM_KEY, crm_load_order_desc())


def crm_load_order_desc() -> list[Column]:
    """CRM load order, newest first: fetch time, then page, then position in the page."""
    return [F.col("fetched_at").desc(), F.col("page_no").desc(), F.col("position").desc()]
