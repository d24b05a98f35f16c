"""Incremental sync: read what changed since the mark, merge it into the keyed table.

A merge never deletes: changed keys are replaced by their newer load, new keys
are added, and keys absent from the changes are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.latest import latest_loaded


def modified_since(records: DataFrame, window: DataFrame) -> DataFrame:
    """Records to read for each tenant and object under its sync plan, oldest first.

    ``window`` is a sync plan (organisation_id, object_name, mode, since): full
    syncs read everything, incremental ones read records modified **at or
    after** ``since``. The plan has one row per tenant and object, so the join
    is a small-side lookup that AQE broadcasts when its measured size allows.
    """
    w = window.select(F.col("organisation_id").alias("w_org"), F.col("object_name").alias("w_obj"), "mode", "since")
    j = records.join(w, (records.organisation_id == w.w_org) & (records.object_name == w.w_obj), "left")
    keep = (F.col("mode").isNull() | (F.col("mode") == "full") | (F.col("updated_at") >= F.col("since")))
    return j.filter(keep).drop("w_org", "w_obj", "mode", "since").orderBy("updated_at", "id")


def incremental_merge(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a load's changed and new records into the keyed table (last loaded wins, nothing deleted).

    Both inputs carry the load-order lineage (fetched_at, page_no, position);
    the changes were loaded later, so they win for the keys they contain.
    """
    return latest_loaded(current.unionByName(changes, allowMissingColumns=True))
