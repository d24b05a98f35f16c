"""Declared schemas of the captured raw tables and a reader that applies them.

Schemas are always declared, never inferred: inference would read tenant
``00100`` as the integer 100 and disagree between files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.sinks import is_folder, path_exists

RAW_SCHEMAS: dict[str, str] = {
    # One row per fetched CRM list page; body is the page's JSON text.
    "crm_pages": (
        "organisation_id string, object_name string, load_id string, page_no int, cursor string, "
        "next_cursor string, fetched_at timestamp, error string, body string"
    ),
    # One row per bulk-query CSV result page.
    "bulk_pages": (
        "organisation_id string, object_name string, load_id string, page_no int, locator string, "
        "next_locator string, fetched_at timestamp, csv_text string"
    ),
    # One row per message of a fetched chat history or replies page.
    "chat_messages": (
        "organisation_id string, load_id string, mode string, channel_id string, api_call string, "
        "page_no int, row_no int, cursor string, next_cursor string, fetched_at timestamp, type string, "
        "subtype string, user string, bot_id string, text string, ts string, thread_ts string, "
        "reply_count int, files array<struct<id:string,name:string,filetype:string,size:bigint>>, "
        "reactions array<struct<name:string,count:int,users:array<string>>>"
    ),
    # One row per captured webhook request, body kept byte for byte.
    "chat_deliveries": (
        "organisation_id string, received_at timestamp, request_timestamp string, signature string, body string"
    ),
    "chat_users": (
        "organisation_id string, load_id string, page_no int, fetched_at timestamp, user_id string, "
        "name string, real_name string"
    ),
    "chat_channels": (
        "organisation_id string, load_id string, page_no int, fetched_at timestamp, channel_id string, name string"
    ),
    # Final state of every extract or ingest run.
    "load_runs": (
        "load_id string, service string, object_name string, organisation_id string, status string, "
        "cursor string, row_count int, retry_count int, error string, created_at timestamp, updated_at timestamp"
    ),
    "run_events": "event_id bigint, load_id string, event string, detail string, created_at timestamp",
    "mark_resets": (
        "service string, organisation_id string, object_name string, reset_at timestamp, requested_by string"
    ),
    # One row per answer of a source API in the sync round in progress.
    "source_pages": (
        "answer_id bigint, load_id string, organisation_id string, service string, chain string, cursor string, "
        "next_cursor string, answered_at timestamp, error string, body string"
    ),
    # One row per saved position of a chain of source_pages; page_no pages are committed.
    "saved_cursors": (
        "load_id string, organisation_id string, service string, chain string, page_no int, cursor string, "
        "completed boolean, saved_at timestamp"
    ),
}


def raw_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one captured table from ``base_dir`` under its declared schema; a source that never ran is an empty table."""
    if not path_exists(spark, raw_path(base_dir, name)) and path_exists(spark, base_dir):
        return spark.createDataFrame([], RAW_SCHEMAS[name])
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(base_dir, name))


def watched_files(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """The folder and file pattern by which a stream finds a captured table, be it a single file or a folder of files."""
    path = raw_path(base_dir, name)
    return (path, "*") if is_folder(spark, path) else (base_dir, f"{name}.parquet")
