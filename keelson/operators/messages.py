"""Chat message operators: keyed selection, side tables and per-message aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import message_id
from keelson.sources.crm_pages import page_print

MESSAGE_KEY = ["organisation_id", "message_id"]
MESSAGE_COLUMNS = [
    "organisation_id", "message_id", "channel_id", "user_id", "text", "message_ts", "thread_ts", "source",
    "processing_date", "inserted_at",
]


def latest_messages(candidates: DataFrame) -> DataFrame:
    """One row per ``(organisation_id, message_id)`` from page rows and deliveries.

    Within one page (load, channel, page) the first copy of a message wins.
    Across copies the greatest ``inserted_at`` wins; on a tie a delivery beats
    a page row, then the greater page and row number win. Both windows share
    one hash partitioning on the message key, so the plan has one shuffle.

    ``candidates`` must have MESSAGE_COLUMNS plus ``kind`` (0 page row,
    1 delivery), ``load_id``, ``page_no``, ``row_no`` and ``received_at``.
    """
    parts = candidates.repartition(*MESSAGE_KEY)
    in_page = Window.partitionBy(*MESSAGE_KEY, "kind", "load_id", "channel_id", "page_no").orderBy(
        F.col("row_no").asc())
    first_in_page = parts.withColumn("_in_page", F.row_number().over(in_page)).filter(
        (F.col("kind") == 1) | (F.col("_in_page") == 1))
    order = [F.col("inserted_at").desc(), F.col("kind").desc(), F.col("page_no").desc_nulls_last(),
             F.col("row_no").desc_nulls_last(), F.col("received_at").desc_nulls_last(),
             F.col("text").desc(), F.col("user_id").desc()]
    latest = Window.partitionBy(*MESSAGE_KEY).orderBy(*order)
    ranked = first_in_page.withColumn("_latest", F.row_number().over(latest)).filter(F.col("_latest") == 1)
    return ranked.withColumn("processing_date", F.to_date("inserted_at")).select(*MESSAGE_COLUMNS)


def page_candidates(shaped: DataFrame) -> DataFrame:
    """Shaped page rows as message candidates (kind 0)."""
    return shaped.select(*MESSAGE_COLUMNS, F.lit(0).alias("kind"), "load_id", "page_no", "row_no",
                         F.lit(None).cast("timestamp").alias("received_at"), *page_print(shaped))


def delivery_candidates(accepted: DataFrame) -> DataFrame:
    """Accepted deliveries as message candidates (kind 1)."""
    return accepted.select(
        "organisation_id", "message_id", "channel_id", "user_id", "text", "message_ts", "thread_ts", "source",
        F.to_date("inserted_at").alias("processing_date"), "inserted_at", F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("load_id"), F.lit(None).cast("int").alias("page_no"),
        F.lit(None).cast("int").alias("row_no"), "received_at")


def file_rows(rows: DataFrame) -> DataFrame:
    """One row per attachment with an id; the last loaded message row wins per tenant, channel and file.

    Missing name or type becomes ``''`` and missing size 0, so a file shared
    twice stays only on its later-loaded message.
    """
    exploded = rows.select(
        "organisation_id", "channel_id", message_id(F.col("channel_id"), F.col("ts")).alias("message_id"),
        "fetched_at", "page_no", "row_no", F.explode("files").alias("f"))
    files = exploded.filter(F.col("f.id").isNotNull() & (F.col("f.id") != "")).select(
        "organisation_id", "channel_id", "message_id", F.col("f.id").alias("file_id"),
        F.coalesce(F.col("f.name"), F.lit("")).alias("file_name"),
        F.coalesce(F.col("f.filetype"), F.lit("")).alias("file_type"),
        F.coalesce(F.col("f.size"), F.lit(0)).alias("size"),
        "fetched_at", "page_no", "row_no")
    w = Window.partitionBy("organisation_id", "channel_id", "file_id").orderBy(
        F.col("fetched_at").desc(), F.col("page_no").desc(), F.col("row_no").desc(), F.col("message_id").desc())
    return files.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "organisation_id", "channel_id", "message_id", "file_id", "file_name", "file_type", "size")


def reaction_rows(rows: DataFrame) -> DataFrame:
    """One row per message, emoji and reacting user, distinct over all loads; payload counts are ignored."""
    per_reaction = rows.select(
        "organisation_id", "channel_id", message_id(F.col("channel_id"), F.col("ts")).alias("message_id"),
        F.explode("reactions").alias("r"))
    per_user = per_reaction.select(
        "organisation_id", "channel_id", "message_id", F.coalesce(F.col("r.name"), F.lit("")).alias("emoji"),
        F.explode("r.users").alias("user_id"))
    return per_user.distinct()


def files_per_message(files: DataFrame) -> DataFrame:
    """Attachment names of each message as one list sorted by code point, duplicates kept."""
    return files.groupBy(*MESSAGE_KEY).agg(
        F.sort_array(F.collect_list("file_name")).alias("attached_files"),
        F.count(F.lit(1)).cast("int").alias("file_count"))


def reactions_per_message(reactions: DataFrame) -> DataFrame:
    """Emoji of each message as one sorted list, one entry per reacting user."""
    return reactions.groupBy(*MESSAGE_KEY).agg(
        F.sort_array(F.collect_list("emoji")).alias("reactions"),
        F.count(F.lit(1)).cast("int").alias("reaction_rows"))


def latest_directory(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Directory dimension: per tenant and id, the row of the latest fetch (then page) wins."""
    w = Window.partitionBy("organisation_id", key).orderBy(
        F.col("fetched_at").desc(), F.col("page_no").desc(), F.col("load_id").desc(),
        *[F.col(c).desc() for c in columns])
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        "organisation_id", key, *columns)
