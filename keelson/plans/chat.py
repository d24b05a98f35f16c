"""Chat jobs: message tables, directory, compliance timeline, live-feed marks and delivery reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import message_id, slack_ts_decimal
from keelson.functions.parsing import day_of_seconds
from keelson.operators import messages as msg
from keelson.operators.latest import first_by
from keelson.operators.views import compliance_timeline as timeline_view
from keelson.session import use_utc
from keelson.sources.chat_pages import history_page_messages, history_rows, shaped_messages
from keelson.sources.deliveries import accepted_messages, classify_deliveries
from keelson.sources.raw import read_raw

SIGNING_SECRET_CONF = "keelson.chat.signingSecret"
SIGNING_SECRET_VARIABLE = "CHAT_SIGNING_SECRET"


def signing_secret(spark: SparkSession) -> bytes:
    """The workspaces' webhook key, from the session's settings or the environment; there is no default."""
    secret = spark.conf.get(SIGNING_SECRET_CONF, None) or os.environ.get(SIGNING_SECRET_VARIABLE)
    if not secret:
        raise RuntimeError(f"webhooks cannot be verified: set {SIGNING_SECRET_CONF} or {SIGNING_SECRET_VARIABLE}")
    return secret.encode("utf-8")


def _messages(spark, base):
    use_utc(spark)
    return read_raw(spark, base, "chat_messages")


def accepted(spark: SparkSession, base: str) -> DataFrame:
    """Accepted webhook deliveries shaped as messages."""
    use_utc(spark)
    return accepted_messages(read_raw(spark, base, "chat_deliveries"), signing_secret(spark))


def backfill_rows(spark: SparkSession, base: str) -> DataFrame:
    return history_rows(_messages(spark, base), ("backfill",))


# ---------------------------------------------------------------- message tables

def chat_history_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The keyed message table from backfilled history and replies pages."""
    shaped = shaped_messages(backfill_rows(spark, base))
    return msg.latest_messages(msg.page_candidates(shaped))


def unify_messages(spark: SparkSession, base: str) -> DataFrame:
    """One message table from backfill, catch-up pages and live deliveries; each message once."""
    pages = shaped_messages(history_rows(_messages(spark, base), ("backfill", "catchup")))
    candidates = msg.page_candidates(pages).unionByName(msg.delivery_candidates(accepted(spark, base)))
    return msg.latest_messages(candidates)


def chat_files(spark: SparkSession, base: str) -> DataFrame:
    """The attachment side table (one row per tenant, channel and file id)."""
    return msg.file_rows(backfill_rows(spark, base))


def chat_reactions(spark: SparkSession, base: str) -> DataFrame:
    """The reaction side table (one row per message, emoji and reacting user)."""
    return msg.reaction_rows(backfill_rows(spark, base))


def files_per_message(spark: SparkSession, base: str) -> DataFrame:
    """Attachment names of each chat message as one sorted list."""
    return msg.files_per_message(chat_files(spark, base))


def reactions_per_message(spark: SparkSession, base: str) -> DataFrame:
    """Emoji of each chat message as one sorted list, one entry per reacting user."""
    return msg.reactions_per_message(chat_reactions(spark, base))


def user_dimension(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    users = msg.latest_directory(read_raw(spark, base, "chat_users"), "user_id", ["name", "real_name"])
    return users.select("organisation_id", "user_id", "name",
                        F.coalesce("real_name", F.lit("")).alias("real_name"))


def channel_dimension(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return msg.latest_directory(read_raw(spark, base, "chat_channels"), "channel_id", ["name"])


def chat_directory_sync(spark: SparkSession, base: str) -> DataFrame:
    """The chat user dimension from directory pages, latest fetch winning (channels built alike)."""
    return user_dimension(spark, base)


def compliance_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Every stored message with channel name, author name, attachments, reactions and kind."""
    return timeline_view(
        unify_messages(spark, base), channel_dimension(spark, base), user_dimension(spark, base),
        files_per_message(spark, base), reactions_per_message(spark, base))


def conversation_export(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation as one document: the parent message and all replies in time order.

    Messages whose time cannot be read come last. A conversation is exported
    without its parent when only replies are stored.
    """
    fields = ["message_id", "message_ts", "user_id", "user_name", "text", "attached_files"]
    seconds = slack_ts_decimal(F.col("message_ts"))
    place = F.struct(seconds.isNull().alias("unreadable"), seconds.alias("seconds"), F.col("message_id"), F.struct(*fields).alias("message"))
    root = F.coalesce(F.nullif("thread_ts", F.lit("")), "message_ts")
    return compliance_timeline(spark, base).withColumn("root_ts", root).groupBy("organisation_id", "channel_id", "root_ts").agg(
        F.max("channel_name").alias("channel_name"),
        F.coalesce(F.bool_or(F.col("message_ts") == F.col("root_ts")), F.lit(False)).alias("parent_stored"),
        F.count("*").alias("message_count"), F.sort_array(F.collect_set("user_id")).alias("participants"),
        F.sort_array(F.collect_list(place))["message"].alias("messages"))


# ---------------------------------------------------------------- timeline reports

def message_kind_counts(spark: SparkSession, base: str) -> DataFrame:
    """Top-level messages versus thread replies per tenant."""
    return compliance_timeline(spark, base).groupBy("organisation_id", "message_kind").agg(
        F.count(F.lit(1)).alias("messages"))


def recent_messages(spark: SparkSession, base: str, tenant: str = "org-main", k: int = 100) -> DataFrame:
    """The newest ``k`` messages of one tenant's timeline, newest first (exact decimal order)."""
    tl = compliance_timeline(spark, base).filter(F.col("organisation_id") == F.lit(tenant))
    order = [slack_ts_decimal(F.col("message_ts")).desc_nulls_last(), F.col("message_id").asc()]
    top = tl.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "organisation_id", "message_id", "channel_id", "channel_name", "user_name", "text",
                         "message_ts", "message_kind")


def channel_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant, channel and message day: messages, replies, authors, attachments and reactions."""
    tl = compliance_timeline(spark, base)
    day = day_of_seconds(slack_ts_decimal(F.col("message_ts")))
    return tl.groupBy("organisation_id", "channel_id", day.alias("day")).agg(
        F.first("channel_name", ignorenulls=True).alias("channel_name"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("message_kind") == "thread_reply").alias("replies"),
        F.count_distinct("user_id").alias("authors"),
        F.sum(F.size("attached_files")).cast("bigint").alias("files"),
        F.sum(F.size("reactions")).cast("bigint").alias("reactions"),
    )


def _min_ts(c):
    return F.min(F.struct(slack_ts_decimal(F.col(c)).alias("d"), F.col(c).alias("t")))["t"]


def _max_ts(c):
    return F.max(F.struct(slack_ts_decimal(F.col(c)).alias("d"), F.col(c).alias("t")))["t"]


def thread_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per thread: replies, distinct repliers, first and last reply, and whether the parent is stored."""
    um = unify_messages(spark, base)
    replies = um.filter(F.col("thread_ts").isNotNull()).groupBy("organisation_id", "channel_id", "thread_ts").agg(
        F.count(F.lit(1)).alias("replies"), F.count_distinct("user_id").alias("repliers"),
        _min_ts("message_ts").alias("first_reply_ts"), _max_ts("message_ts").alias("last_reply_ts"))
    parents = um.select(F.col("organisation_id").alias("p_org"), F.col("message_id").alias("p_mid"),
                        F.lit(True).alias("parent_stored"))
    joined = replies.join(parents, (replies.organisation_id == parents.p_org)
                          & (message_id(replies.channel_id, replies.thread_ts) == parents.p_mid), "left")
    return joined.select("organisation_id", "channel_id", "thread_ts", "replies", "repliers", "first_reply_ts",
                         "last_reply_ts", F.coalesce("parent_stored", F.lit(False)).alias("parent_stored"))


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant and author: display name, messages, replies, channels and active period."""
    tl = compliance_timeline(spark, base)
    return tl.groupBy("organisation_id", "user_id").agg(
        F.first("user_name", ignorenulls=True).alias("user_name"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("message_kind") == "thread_reply").alias("replies"),
        F.count_distinct("channel_id").alias("channels"),
        _min_ts("message_ts").alias("first_ts"), _max_ts("message_ts").alias("last_ts"))


def attachments_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Attachments per tenant, channel and file type: count, total and largest size."""
    return chat_files(spark, base).groupBy("organisation_id", "channel_id", "file_type").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("total_bytes"),
        F.max("size").cast("bigint").alias("largest"))


def _top_per_tenant(counts: DataFrame, item: str, measure: str, k: int) -> DataFrame:
    # The window runs over per-item counts (already aggregated), so a large tenant stays cheap.
    w = Window.partitionBy("organisation_id").orderBy(F.col(measure).desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_emoji(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` most used reaction emoji per tenant (ties by emoji)."""
    counts = chat_reactions(spark, base).groupBy("organisation_id", "emoji").agg(F.count(F.lit(1)).alias("uses"))
    return _top_per_tenant(counts, "emoji", "uses", k).select("organisation_id", "rank", "emoji", "uses")


def top_channels(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest channels per tenant by stored messages, with their share of the tenant."""
    counts = unify_messages(spark, base).groupBy("organisation_id", "channel_id").agg(
        F.count(F.lit(1)).alias("messages"))
    totals = counts.groupBy(F.col("organisation_id").alias("t_org")).agg(F.sum("messages").alias("total"))
    top = _top_per_tenant(counts, "channel_id", "messages", k)
    out = top.join(totals, top.organisation_id == totals.t_org)
    return out.select("organisation_id", "rank", "channel_id", "messages",
                      (F.col("messages") / F.col("total")).alias("share"))


# ---------------------------------------------------------------- backfill chains

def chat_backfill_resume(spark: SparkSession, base: str) -> DataFrame:
    """Unfinished history chains, the cursor to resume from, and the later load that resumed each."""
    rows = _messages(spark, base).filter(F.col("mode") == "backfill")
    pages = rows.select("organisation_id", "load_id", "channel_id", "page_no", "cursor", "next_cursor",
                        "fetched_at").distinct()
    chains = pages.groupBy("organisation_id", "load_id", "channel_id").agg(
        F.count_distinct("page_no").cast("int").alias("pages"),
        F.max_by(F.col("next_cursor"), F.struct(F.col("page_no"), F.col("next_cursor").isNotNull())).alias(
            "resume_cursor"))
    unfinished = chains.filter(F.col("resume_cursor").isNotNull())
    starts = pages.filter((F.col("page_no") == 0) & F.col("cursor").isNotNull()).groupBy(
        F.col("organisation_id").alias("s_org"), F.col("channel_id").alias("s_ch"),
        F.col("load_id").alias("resumed_by"), F.col("cursor").alias("s_cursor")).agg(
        F.min("fetched_at").alias("s_at"))
    cand = unfinished.join(starts, (unfinished.organisation_id == starts.s_org)
                           & (unfinished.channel_id == starts.s_ch)
                           & (unfinished.resume_cursor == starts.s_cursor)
                           & (unfinished.load_id != starts.resumed_by), "left")
    w = Window.partitionBy("load_id", "channel_id").orderBy(F.col("s_at").asc_nulls_last(),
                                                            F.col("resumed_by").asc_nulls_last())
    best = cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return best.select("organisation_id", "channel_id", "load_id", "pages", "resume_cursor", "resumed_by")


# ---------------------------------------------------------------- live feed marks

def live_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages that reached the live feed: accepted deliveries and catch-up page rows."""
    dl = accepted(spark, base).select("organisation_id", "channel_id", "message_id", "message_ts")
    cu = shaped_messages(history_rows(_messages(spark, base), ("catchup",))).select(
        "organisation_id", "channel_id", "message_id", "message_ts")
    return dl.unionByName(cu)


def channel_marks(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant and channel, the numerically newest live message timestamp; backfill never moves it."""
    live = live_messages(spark, base)
    return live.groupBy("organisation_id", "channel_id").agg(
        _max_ts("message_ts").alias("mark_ts"), F.count_distinct("message_id").alias("live_messages"))


def mark_freshness(spark: SparkSession, base: str) -> DataFrame:
    """How far each channel's live mark trails the newest stored message of the channel."""
    marks = channel_marks(spark, base)
    newest = unify_messages(spark, base).groupBy(F.col("organisation_id").alias("n_org"),
                                                 F.col("channel_id").alias("n_ch")).agg(
        _max_ts("message_ts").alias("newest_ts"))
    out = marks.join(newest, (marks.organisation_id == newest.n_org) & (marks.channel_id == newest.n_ch), "left")
    lag = (slack_ts_decimal(F.col("newest_ts")) - slack_ts_decimal(F.col("mark_ts"))).cast("decimal(20,6)")
    return out.select("organisation_id", "channel_id", "mark_ts", "newest_ts",
                      F.when(lag > 0, lag).otherwise(F.lit(0).cast("decimal(20,6)")).alias("lag_seconds"))


def catch_up_messages(spark: SparkSession, base: str, delivered: DataFrame | None = None) -> DataFrame:
    """Messages of catch-up loads newer than their channel's live mark at the load's time, shaped for storing, each once.

    The mark is the newest message delivered before the load. Deliveries are
    first reduced to one maximum for each stretch between two loads of their
    channel, so neither a busy channel nor many loads make rows; a running
    maximum over the stretches then gives each load its mark. Channels without
    a mark have no rows. Of several loads with a message the earliest counts.
    ``delivered`` are the accepted deliveries where they are stored already;
    without them the captured ones are verified anew.
    """
    channel = ["organisation_id", "channel_id"]
    rows = history_rows(_messages(spark, base), ("catchup",))
    load_time = rows.groupBy("load_id").agg(F.min("fetched_at").alias("load_at"))
    loads = rows.select(*channel, "load_id").distinct().join(load_time, "load_id")
    times = loads.groupBy(*channel).agg(F.sort_array(F.collect_set("load_at")).alias("times"))

    # A delivery counts for the loads after it: those from this place on in the channel's sorted times.
    stretch = F.size(F.filter("times", lambda t: t <= F.col("received_at")))
    delivered = accepted(spark, base) if delivered is None else delivered
    delivered = delivered.select(*channel, "received_at", "ts_dec").join(times, channel).groupBy(*channel, stretch.alias("place")).agg(
        F.max("ts_dec").alias("ts_dec"))
    places = times.select(*channel, F.posexplode("times").alias("place", "load_at"))
    until = Window.partitionBy(*channel).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marks = places.unionByName(delivered, allowMissingColumns=True).withColumn("mark", F.max("ts_dec").over(until)).where(
        "load_at is not null and mark is not null").select(*channel, "load_at", "mark")

    found = shaped_messages(rows).join(loads.join(marks, [*channel, "load_at"]), [*channel, "load_id"]).withColumn(
        "ts_dec", slack_ts_decimal(F.col("message_ts"))).where("ts_dec > mark")
    return first_by(found, msg.MESSAGE_KEY, [F.col(c).asc() for c in ("load_at", "load_id", "page_no", "row_no")])


def chat_catch_up(spark: SparkSession, base: str) -> DataFrame:
    """What the catch-up loads bring: each message with the load that brought it, and whether the live feed delivers it too."""
    delivered = accepted(spark, base).select(*msg.MESSAGE_KEY).distinct().withColumn("delivered", F.lit(True))
    return catch_up_messages(spark, base).join(delivered, msg.MESSAGE_KEY, "left").select(
        *msg.MESSAGE_KEY, "load_id", "channel_id", "message_ts", F.coalesce("delivered", F.lit(False)).alias("also_delivered"))


def incomplete_threads(spark: SparkSession, base: str) -> DataFrame:
    """Threads with fewer stored replies than the source counts, so that they can be fetched again.

    A parent's own count of replies comes from its newest copy, be it a captured
    page or an answer of the sync round in progress.
    """
    thread = ["organisation_id", "channel_id", "thread_ts"]
    answers = read_raw(spark, base, "source_pages").where("service = 'slack'").select(
        "organisation_id", F.col("chain").alias("channel_id"), F.col("answered_at").alias("fetched_at"), "body")
    copy = ["organisation_id", "channel_id", "fetched_at", "ts", "thread_ts", "reply_count"]
    copies = _messages(spark, base).select(*copy).unionByName(history_page_messages(answers).select(*copy))
    parents = copies.where("reply_count > 0 and (coalesce(thread_ts, '') = '' or thread_ts = ts)").groupBy(
        "organisation_id", "channel_id", F.col("ts").alias("thread_ts")).agg(
        F.max(F.struct("fetched_at", "reply_count"))["reply_count"].cast("bigint").alias("source_replies"))

    # One pass over the stored messages: replies count for their thread, every message also stands for itself.
    stored = unify_messages(spark, base).select("organisation_id", "channel_id", F.explode(F.array(
        F.struct(F.col("thread_ts"), F.lit(1).alias("reply")), F.struct(F.col("message_ts").alias("thread_ts"), F.lit(0).alias("reply")))).alias("m"))
    stored = stored.select("organisation_id", "channel_id", "m.*").where("thread_ts is not null").groupBy(*thread).agg(
        F.sum("reply").alias("stored_replies"), F.bool_or(F.col("reply") == 0).alias("parent_stored"))
    found = parents.join(stored, thread, "left").select(
        *thread, "source_replies", F.coalesce("stored_replies", F.lit(0)).alias("stored_replies"), F.coalesce("parent_stored", F.lit(False)).alias("parent_stored"))
    return found.where("stored_replies < source_replies").select(
        *thread, "source_replies", "stored_replies", (F.col("source_replies") - F.col("stored_replies")).alias("missing"), "parent_stored")


def lost_live_messages(spark: SparkSession, base: str) -> DataFrame:
    """Plain user messages that fetched pages show but neither the live feed nor the catch-up took in.

    Only messages later than the channel's first accepted delivery count, as
    earlier ones predate the feed. The last fetched copy of a message decides.
    """
    rows = history_rows(_messages(spark, base), ("backfill", "catchup")).withColumn(
        "message_id", message_id(F.col("channel_id"), F.col("ts"))).withColumn("ts_dec", slack_ts_decimal(F.col("ts")))
    last = F.max_by(F.struct("channel_id", "ts", "ts_dec", "thread_ts", "type", "subtype", "bot_id"),
                    F.struct("fetched_at", "page_no", "row_no"))
    stored = rows.groupBy(*msg.MESSAGE_KEY).agg(last.alias("m"), F.min("fetched_at").alias("first_fetched_at")).select(
        *msg.MESSAGE_KEY, "m.*", "first_fetched_at")
    live = accepted(spark, base)
    feed = live.groupBy("organisation_id", "channel_id").agg(F.min("ts_dec").alias("feed_from"))
    due = stored.join(feed, ["organisation_id", "channel_id"]).filter(
        (F.col("type") == "message") & (F.coalesce("subtype", F.lit("")) == "") & (F.coalesce("bot_id", F.lit("")) == "")
        & (F.col("ts_dec") > F.col("feed_from")))
    taken = live.select(*msg.MESSAGE_KEY).unionByName(chat_catch_up(spark, base).select(*msg.MESSAGE_KEY))
    return due.join(taken, msg.MESSAGE_KEY, "left_anti").select(
        *msg.MESSAGE_KEY, "channel_id", F.col("ts").alias("message_ts"),
        F.when((F.col("thread_ts") != "") & (F.col("thread_ts") != F.col("ts")), F.col("thread_ts")).alias("thread_ts"),
        "first_fetched_at")


def backlog_report(spark: SparkSession, base: str, processed_until: str = "2026-06-15 00:00:00") -> DataFrame:
    """Per tenant: live messages received but not yet ingested at ``processed_until``, and the marks."""
    cut = F.lit(processed_until).cast("timestamp")
    dl = accepted(spark, base)
    first = dl.groupBy("organisation_id", "message_id").agg(F.min("received_at").alias("first_at"))
    backlog = first.groupBy("organisation_id").agg(F.count_if(F.col("first_at") >= cut).alias("backlog"))
    before = dl.filter(F.col("received_at") < cut).groupBy(F.col("organisation_id").alias("b_org")).agg(
        F.count_distinct("channel_id").alias("marked_channels"), _max_ts("message_ts").alias("newest_mark"))
    out = backlog.join(before, backlog.organisation_id == before.b_org, "left")
    return out.select("organisation_id", "backlog",
                      F.coalesce("marked_channels", F.lit(0)).cast("bigint").alias("marked_channels"),
                      "newest_mark")


# ---------------------------------------------------------------- delivery reports

def delivery_rejections(spark: SparkSession, base: str) -> DataFrame:
    """Every delivery the live ingest does not accept, with the first check it fails."""
    use_utc(spark)
    c = classify_deliveries(read_raw(spark, base, "chat_deliveries"), signing_secret(spark))
    return c.filter(F.col("reason").isNotNull()).select(
        "organisation_id", "received_at", "request_timestamp", "reason", "event_id")


def redelivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant and arrival day: deliveries, accepted, distinct messages and redeliveries."""
    use_utc(spark)
    c = classify_deliveries(read_raw(spark, base, "chat_deliveries"), signing_secret(spark))
    ok = F.col("reason").isNull()
    mid = F.when(ok, message_id(F.col("event.channel"), F.col("event.ts")))
    out = c.groupBy("organisation_id", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(ok).alias("accepted"),
        F.count_distinct(mid).alias("messages"))
    return out.withColumn("redeliveries", F.col("accepted") - F.col("messages"))


def live_message_table(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the live ingest: one row per tenant and message from accepted deliveries.

    Fields come from the latest accepted copy; ``deliveries`` counts accepted
    copies (identical ones included) and ``first_received_at`` is the earliest.
    """
    return live_messages_from(accepted(spark, base))


def live_messages_from(acc: DataFrame) -> DataFrame:
    latest = F.struct("received_at", "request_timestamp", "body")
    fields = ["channel_id", "user_id", "text", "message_ts", "thread_ts", "source", "inserted_at"]
    agg = acc.groupBy("organisation_id", "message_id").agg(
        F.max_by(F.struct(*fields), latest).alias("m"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"))
    return agg.select("organisation_id", "message_id", *[F.col(f"m.{f}").alias(f) for f in fields],
                      "first_received_at", "deliveries")


def _lags(spark, base):
    live = live_message_table(spark, base)
    lag = (F.unix_micros("first_received_at") / F.lit(1_000_000.0)
           - slack_ts_decimal(F.col("message_ts")).cast("double"))
    return live.withColumn("lag", lag)


def delivery_lag_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per tenant: approximate p50/p90/p99 and exact maximum of write-to-receive lag, in seconds.

    ``percentile_approx`` is a mergeable sketch, so a large tenant is
    aggregated map-side instead of gathered in one task.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    out = _lags(spark, base).groupBy("organisation_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("lag").alias("max_lag"))
    return out.select("organisation_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"), "max_lag")


def late_live_messages(spark: SparkSession, base: str, threshold_seconds: float = 600) -> DataFrame:
    """Live messages received more than ``threshold_seconds`` after being written, per channel."""
    late = _lags(spark, base).filter(F.col("lag") > threshold_seconds)
    return late.groupBy("organisation_id", "channel_id").agg(
        F.count(F.lit(1)).alias("late_messages"), F.max("lag").alias("max_lateness_seconds"))
