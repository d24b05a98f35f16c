"""Captured chat webhook deliveries: verification and routing (batch or stream).

The same column expressions serve the batch jobs and the streaming ingest, so
a stream and a batch run over the same rows agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import blank_to_null, hmac_sha256_hex, message_id, slack_ts_decimal

# Shape of a webhook body; only the fields the ingest reads are declared.
EVENT_BODY_SCHEMA = (
    "type string, event_id string, event struct<type:string, subtype:string, bot_id:string, channel:string, "
    "user:string, text:string, ts:string, thread_ts:string>"
)
# Largest distance, in seconds, between a request's timestamp header and its arrival.
MAX_CLOCK_SKEW_SECONDS = 300
# Longest epoch-seconds text (leading zeros removed) that can be within the skew of a real arrival time.
MAX_EPOCH_SECONDS_DIGITS = 12

REJECTION_REASONS = [
    "missing_header", "bad_timestamp", "stale", "bad_signature", "malformed", "url_verification",
    "unsupported_type", "not_plain_message", "missing_fields",
]


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def rejection_reason(signing_secret: bytes, parsed: Column) -> Column:
    """The first check a delivery fails, in order, or NULL when it is accepted.

    ``parsed`` is the body decoded with EVENT_BODY_SCHEMA. Freshness is judged
    against the stored ``received_at``, not the wall clock, so replaying
    captured deliveries gives the same answer every time.
    """
    rt = F.col("request_timestamp")
    sig = F.col("signature")
    digits = F.regexp_replace(rt, r"^0+(?=[0-9])", "")
    skew_micros = F.abs(F.unix_micros("received_at") - digits.try_cast("bigint") * F.lit(1_000_000))
    expected = F.concat(F.lit("v0="), hmac_sha256_hex(signing_secret, F.concat(F.lit("v0:"), rt, F.lit(":"),
                                                                                F.col("body"))))
    p = parsed
    ev = p["event"]
    return (
        F.when(_empty(rt) | _empty(sig), F.lit("missing_header"))
        .when(~rt.rlike(r"^[0-9]+$"), F.lit("bad_timestamp"))
        .when((F.length(digits) > MAX_EPOCH_SECONDS_DIGITS) | (skew_micros > MAX_CLOCK_SKEW_SECONDS * 1_000_000),
              F.lit("stale"))
        .when(sig != expected, F.lit("bad_signature"))
        .when(F.json_object_keys("body").isNull(), F.lit("malformed"))
        .when(F.coalesce(p["type"] == "url_verification", F.lit(False)), F.lit("url_verification"))
        .when(~F.coalesce(p["type"] == "event_callback", F.lit(False)), F.lit("unsupported_type"))
        .when(~F.coalesce(ev["type"] == "message", F.lit(False)) | ~_empty(ev["subtype"]) | ~_empty(ev["bot_id"]),
              F.lit("not_plain_message"))
        .when(_empty(ev["channel"]) | _empty(ev["ts"]), F.lit("missing_fields"))
    )


def classify_deliveries(deliveries: DataFrame, signing_secret: bytes) -> DataFrame:
    """Deliveries with ``reason`` (NULL = accepted), the parsed ``event`` and ``event_id``.

    The body is decoded once, as the output of a one-row outer generator:
    filters on the decoded fields cannot be pushed below it, so Catalyst does
    not re-parse the body inside a pushed-down filter.
    """
    decoded = deliveries.select("*", F.explode_outer(F.array(F.from_json("body", EVENT_BODY_SCHEMA))).alias("_p"))
    p = F.col("_p")
    return decoded.select(
        *deliveries.columns,
        rejection_reason(signing_secret, p).alias("reason"),
        p["event"].alias("event"),
        p["event_id"].alias("event_id"),
    )


def accepted_messages(deliveries: DataFrame, signing_secret: bytes) -> DataFrame:
    """Accepted deliveries shaped as stored messages (source ``realtime``, inserted at arrival).

    Keeps ``received_at``, ``request_timestamp`` and ``body`` for tie-breaking
    and lineage, and ``ts_dec`` for numeric ordering.
    """
    return shape_accepted(classify_deliveries(deliveries, signing_secret))


def shape_accepted(classified: DataFrame) -> DataFrame:
    """Accepted rows of already classified deliveries, shaped as stored messages."""
    c = classified.filter(F.col("reason").isNull())
    ev = F.col("event")
    ts = ev["ts"]
    return c.select(
        "organisation_id",
        message_id(ev["channel"], ts).alias("message_id"),
        ev["channel"].alias("channel_id"),
        F.coalesce(blank_to_null(ev["user"]), blank_to_null(ev["bot_id"]), F.lit("unknown")).alias("user_id"),
        F.coalesce(ev["text"], F.lit("")).alias("text"),
        ts.alias("message_ts"),
        F.when((ev["thread_ts"] != "") & (ev["thread_ts"] != ts), ev["thread_ts"]).alias("thread_ts"),
        F.lit("realtime").alias("source"),
        F.col("received_at").alias("inserted_at"),
        "received_at", "request_timestamp", "body", "event_id",
        slack_ts_decimal(ts).alias("ts_dec"),
    )
