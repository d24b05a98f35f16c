"""Chat history and replies pages, and directory pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keelson.functions import blank_to_null, message_id
from keelson.sources.crm_pages import PAGE_PRINT, page_print


# Shape of a history page as the chat API answers it; fields are those of a captured message row.
HISTORY_PAGE_SCHEMA = (
    "messages array<struct<type:string, subtype:string, user:string, bot_id:string, text:string, ts:string, "
    "thread_ts:string, reply_count:int, files:array<struct<id:string,name:string,filetype:string,size:bigint>>, "
    "reactions:array<struct<name:string,count:int,users:array<string>>>>>"
)


def history_page_messages(pages: DataFrame) -> DataFrame:
    """One row per message of each history page body, beside the page's other columns, with ``row_no`` from 0.

    A body that is not JSON, or missing, holds no messages.
    """
    kept = [c for c in pages.columns if c != "body"]
    messages = pages.select(*kept, F.posexplode_outer(F.from_json("body", HISTORY_PAGE_SCHEMA)["messages"]).alias("row_no", "m"))
    return messages.where("row_no is not null").select(*kept, "row_no", "m.*")


def with_row_print(messages: DataFrame) -> DataFrame:
    """Add a hash of the whole captured message row.

    Rows shaped from it can be reduced by ``distinct()`` to those of different
    captures, without moving attachments and reactions. These are hashed as
    JSON, because a hash of a nested value does not tell which field is NULL.
    """
    values = [F.to_json(f.name, {"ignoreNullFields": "false"}) if isinstance(f.dataType, ArrayType) else F.col(f.name)
              for f in messages.schema.fields]
    missing = [F.col(name).isNull() for name in messages.columns]
    return messages.withColumn(PAGE_PRINT, F.xxhash64(*missing, *values))


def history_rows(messages: DataFrame, modes: tuple[str, ...] = ("backfill",)) -> DataFrame:
    """Message rows of the given modes, replies-call parent echoes dropped.

    A replies page repeats the thread parent first (its ``ts`` equals
    ``thread_ts``); that echo is not a new message. Identical captured rows
    stay: where a keyed selection or a key-level distinct follows, they give
    identical candidates and a full-row shuffle would buy nothing.
    """
    rows = messages.filter(F.col("mode").isin(*modes))
    echo = (F.col("api_call") == "replies") & F.col("ts").eqNullSafe(F.col("thread_ts"))
    return rows.filter(~echo)


def shaped_messages(rows: DataFrame) -> DataFrame:
    """History rows shaped as stored messages, with page lineage kept.

    ``user_id`` is the user, else the bot, else ``unknown`` (empty counts as
    missing); NULL text is ``''``; ``thread_ts`` survives only on replies;
    source is ``historical`` for backfill and ``realtime`` for catch-up pages.
    """
    ts = F.col("ts")
    return rows.select(
        "organisation_id",
        message_id(F.col("channel_id"), ts).alias("message_id"),
        "channel_id",
        F.coalesce(blank_to_null(F.col("user")), blank_to_null(F.col("bot_id")), F.lit("unknown")).alias("user_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        ts.alias("message_ts"),
        F.when((F.col("thread_ts") != "") & (F.col("thread_ts") != ts), F.col("thread_ts")).alias("thread_ts"),
        F.when(F.col("mode") == "backfill", F.lit("historical")).otherwise(F.lit("realtime")).alias("source"),
        F.to_date("fetched_at").alias("processing_date"),
        F.col("fetched_at").alias("inserted_at"),
        "load_id", "mode", "api_call", "page_no", "row_no", "fetched_at", *page_print(rows),
    )
