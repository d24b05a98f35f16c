"""DuckDB SQL stating what the chat jobs return, used to test them.

Webhook verification is written out in SQL too: the HMAC-SHA256 is two
nested SHA-256 calls over the padded key blocks.
"""

from __future__ import annotations

import hashlib

# The key that signed the captured deliveries; live workspaces have their own.
CAPTURED_SIGNING_SECRET = "d1e5c0ffee2b7a9f4c3e6a0f1b2c3d4e"


def _pads(secret: str) -> tuple[str, str]:
    key = secret.encode("utf-8")
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    key = key.ljust(64, b"\0")
    return bytes(b ^ 0x36 for b in key).hex(), bytes(b ^ 0x5C for b in key).hex()


_IPAD, _OPAD = _pads(CAPTURED_SIGNING_SECRET)
_DEC = "TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(20,6))"


def _dec(x: str) -> str:
    return _DEC.format(x=x)


_MESSAGE_FIELDS = """organisation_id, channel_id || ':' || ts AS message_id, channel_id,
    coalesce(nullif("user", ''), nullif(bot_id, ''), 'unknown') AS user_id, coalesce(text, '') AS text,
    ts AS message_ts, CASE WHEN thread_ts <> '' AND thread_ts <> ts THEN thread_ts END AS thread_ts"""

# Page rows of both modes, identical rows once, parent echoes dropped, first copy within a page kept.
PAGE_MESSAGES_CTE = f"""page_rows AS (
  SELECT * FROM (SELECT DISTINCT * FROM chat_messages)
  WHERE NOT (api_call = 'replies' AND thread_ts IS NOT DISTINCT FROM ts)),
page_messages AS (
  SELECT {_MESSAGE_FIELDS},
         CASE WHEN mode = 'backfill' THEN 'historical' ELSE 'realtime' END AS source,
         fetched_at AS inserted_at, mode, load_id, page_no, row_no, fetched_at
  FROM page_rows
  QUALIFY row_number() OVER (PARTITION BY organisation_id, channel_id || ':' || ts, load_id, channel_id, page_no
                             ORDER BY row_no) = 1)"""

# Deliveries with the first failing check (NULL when accepted) and the parsed event.
DELIVERIES_CTE = f"""dl AS (
  SELECT *, json_transform(CASE WHEN json_valid(body) THEN body END,
    '{{"type":"VARCHAR","event_id":"VARCHAR","event":{{"type":"VARCHAR","subtype":"VARCHAR","bot_id":"VARCHAR",
      "channel":"VARCHAR","user":"VARCHAR","text":"VARCHAR","ts":"VARCHAR","thread_ts":"VARCHAR"}}}}') AS p,
    regexp_replace(request_timestamp, '^0+([0-9])', '\\1') AS rt_digits
  FROM chat_deliveries),
checked AS (
  SELECT *, CASE
    WHEN request_timestamp IS NULL OR request_timestamp = '' OR signature IS NULL OR signature = ''
      THEN 'missing_header'
    WHEN NOT regexp_full_match(request_timestamp, '[0-9]+') THEN 'bad_timestamp'
    WHEN length(rt_digits) > 12 OR abs(epoch_us(received_at) - rt_digits::BIGINT * 1000000) > 300000000
      THEN 'stale'
    WHEN signature <> 'v0=' || sha256(unhex('{_OPAD}') || unhex(sha256(unhex('{_IPAD}')
      || encode('v0:' || request_timestamp || ':' || body)))) THEN 'bad_signature'
    WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
    WHEN p.type IS NOT DISTINCT FROM 'url_verification' THEN 'url_verification'
    WHEN p.type IS DISTINCT FROM 'event_callback' THEN 'unsupported_type'
    WHEN p.event.type IS DISTINCT FROM 'message' OR coalesce(p.event.subtype, '') <> ''
      OR coalesce(p.event.bot_id, '') <> '' THEN 'not_plain_message'
    WHEN coalesce(p.event.channel, '') = '' OR coalesce(p.event.ts, '') = '' THEN 'missing_fields'
  END AS reason
  FROM dl),
accepted AS (
  SELECT organisation_id, p.event.channel || ':' || p.event.ts AS message_id, p.event.channel AS channel_id,
         coalesce(nullif(p.event."user", ''), nullif(p.event.bot_id, ''), 'unknown') AS user_id,
         coalesce(p.event.text, '') AS text, p.event.ts AS message_ts,
         CASE WHEN p.event.thread_ts <> '' AND p.event.thread_ts <> p.event.ts THEN p.event.thread_ts END
           AS thread_ts,
         'realtime' AS source, received_at AS inserted_at, received_at, request_timestamp, body
  FROM checked WHERE reason IS NULL)"""

DELIVERY_REJECTIONS_SQL = f"""WITH {DELIVERIES_CTE}
SELECT organisation_id, timezone('UTC', received_at) AS received_at, request_timestamp, reason,
       CASE WHEN json_valid(body) THEN p.event_id END AS event_id
FROM checked WHERE reason IS NOT NULL"""

REDELIVERY_REPORT_SQL = f"""WITH {DELIVERIES_CTE}
SELECT organisation_id, timezone('UTC', received_at)::DATE AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(DISTINCT CASE WHEN reason IS NULL THEN p.event.channel || ':' || p.event.ts END) AS messages,
       count(*) FILTER (WHERE reason IS NULL)
         - count(DISTINCT CASE WHEN reason IS NULL THEN p.event.channel || ':' || p.event.ts END) AS redeliveries
FROM checked GROUP BY ALL"""

_LIVE = f"""{DELIVERIES_CTE},
live AS (
  SELECT organisation_id, message_id,
         arg_max({{'channel_id': channel_id, 'user_id': user_id, 'text': text, 'message_ts': message_ts,
                  'thread_ts': thread_ts, 'source': source, 'inserted_at': inserted_at}},
                 (received_at, request_timestamp, body)) AS m,
         min(received_at) AS first_received_at, count(*) AS deliveries
  FROM accepted GROUP BY ALL)"""

LIVE_MESSAGE_INGEST_SQL = f"""WITH {_LIVE}
SELECT organisation_id, message_id, m.channel_id, m.user_id, m.text, m.message_ts, m.thread_ts, m.source,
       timezone('UTC', m.inserted_at) AS inserted_at, timezone('UTC', first_received_at) AS first_received_at,
       deliveries
FROM live"""

_UNIFIED = f"""{DELIVERIES_CTE},
{PAGE_MESSAGES_CTE},
candidates AS (
  SELECT organisation_id, message_id, channel_id, user_id, text, message_ts, thread_ts, source, inserted_at,
         0 AS kind, page_no, row_no, NULL::TIMESTAMPTZ AS received_at
  FROM page_messages
  UNION ALL
  SELECT organisation_id, message_id, channel_id, user_id, text, message_ts, thread_ts, source, inserted_at,
         1, NULL, NULL, received_at
  FROM accepted),
unified AS (
  SELECT organisation_id, message_id, channel_id, user_id, text, message_ts, thread_ts, source,
         timezone('UTC', inserted_at)::DATE AS processing_date, timezone('UTC', inserted_at) AS inserted_at
  FROM candidates
  QUALIFY row_number() OVER (PARTITION BY organisation_id, message_id
    ORDER BY inserted_at DESC, kind DESC, page_no DESC NULLS LAST, row_no DESC NULLS LAST,
             received_at DESC NULLS LAST, text DESC, user_id DESC) = 1)"""

UNIFY_MESSAGES_SQL = f"WITH {_UNIFIED}\nSELECT * FROM unified"

CHAT_HISTORY_BACKFILL_SQL = f"""WITH {PAGE_MESSAGES_CTE}
SELECT organisation_id, message_id, channel_id, user_id, text, message_ts, thread_ts, source,
       timezone('UTC', inserted_at)::DATE AS processing_date, timezone('UTC', inserted_at) AS inserted_at
FROM page_messages WHERE mode = 'backfill'
QUALIFY row_number() OVER (PARTITION BY organisation_id, message_id
                           ORDER BY inserted_at DESC, page_no DESC, row_no DESC, text DESC, user_id DESC) = 1"""

_DIRECTORY = """users AS (
  SELECT organisation_id, user_id, name, coalesce(real_name, '') AS real_name FROM (SELECT DISTINCT * FROM chat_users)
  QUALIFY row_number() OVER (PARTITION BY organisation_id, user_id
                             ORDER BY fetched_at DESC, page_no DESC, load_id DESC, name DESC, real_name DESC) = 1),
channels AS (
  SELECT organisation_id, channel_id, name FROM (SELECT DISTINCT * FROM chat_channels)
  QUALIFY row_number() OVER (PARTITION BY organisation_id, channel_id
                             ORDER BY fetched_at DESC, page_no DESC, load_id DESC, name DESC) = 1)"""

CHAT_DIRECTORY_SYNC_SQL = f"WITH {_DIRECTORY}\nSELECT * FROM users"

_SIDE_TABLES = """backfill AS (
  SELECT * FROM (SELECT DISTINCT * FROM chat_messages)
  WHERE mode = 'backfill' AND NOT (api_call = 'replies' AND thread_ts IS NOT DISTINCT FROM ts)),
files AS (
  SELECT organisation_id, channel_id, message_id, f.id AS file_id, coalesce(f.name, '') AS file_name,
         coalesce(f.filetype, '') AS file_type, coalesce(f.size, 0) AS size
  FROM (SELECT organisation_id, channel_id, channel_id || ':' || ts AS message_id, fetched_at, page_no, row_no,
               unnest(files) AS f FROM backfill)
  WHERE f.id IS NOT NULL AND f.id <> ''
  QUALIFY row_number() OVER (PARTITION BY organisation_id, channel_id, f.id
                             ORDER BY fetched_at DESC, page_no DESC, row_no DESC, message_id DESC) = 1),
reactions AS (
  SELECT DISTINCT organisation_id, channel_id, message_id, emoji, unnest(users) AS user_id
  FROM (SELECT organisation_id, channel_id, message_id, coalesce(r.name, '') AS emoji, r.users AS users
        FROM (SELECT organisation_id, channel_id, channel_id || ':' || ts AS message_id, unnest(reactions) AS r
              FROM backfill))),
fpm AS (
  SELECT organisation_id, message_id, list_sort(list(file_name)) AS attached_files, count(*)::INTEGER AS file_count
  FROM files GROUP BY ALL),
rpm AS (
  SELECT organisation_id, message_id, list_sort(list(emoji)) AS reactions, count(*)::INTEGER AS reaction_rows
  FROM reactions GROUP BY ALL)"""

FILES_PER_MESSAGE_SQL = f"WITH {_SIDE_TABLES}\nSELECT * FROM fpm"
REACTIONS_PER_MESSAGE_SQL = f"WITH {_SIDE_TABLES}\nSELECT * FROM rpm"

ATTACHMENTS_INVENTORY_SQL = f"""WITH {_SIDE_TABLES}
SELECT organisation_id, channel_id, file_type, count(*) AS files, sum(size)::BIGINT AS total_bytes,
       max(size)::BIGINT AS largest
FROM files GROUP BY ALL"""

TOP_EMOJI_SQL = f"""WITH {_SIDE_TABLES},
uses AS (SELECT organisation_id, emoji, count(*) AS uses FROM reactions GROUP BY ALL)
SELECT organisation_id, rank::INTEGER AS rank, emoji, uses FROM (
  SELECT *, row_number() OVER (PARTITION BY organisation_id ORDER BY uses DESC, emoji) AS rank FROM uses)
WHERE rank <= 5"""

_TIMELINE = f"""{_UNIFIED},
{_DIRECTORY},
{_SIDE_TABLES},
timeline AS (
  SELECT u.message_id, u.channel_id, c.name AS channel_name, u.user_id, us.real_name AS user_name, u.text,
         u.message_ts, u.thread_ts,
         CASE WHEN u.thread_ts IS NULL OR u.thread_ts = '' THEN 'message' ELSE 'thread_reply' END AS message_kind,
         coalesce(f.attached_files, []::VARCHAR[]) AS attached_files,
         coalesce(r.reactions, []::VARCHAR[]) AS reactions, u.source, u.processing_date, u.inserted_at,
         u.organisation_id
  FROM unified u
  LEFT JOIN channels c ON c.organisation_id = u.organisation_id AND c.channel_id = u.channel_id
  LEFT JOIN users us ON us.organisation_id = u.organisation_id AND us.user_id = u.user_id
  LEFT JOIN fpm f ON f.organisation_id = u.organisation_id AND f.message_id = u.message_id
  LEFT JOIN rpm r ON r.organisation_id = u.organisation_id AND r.message_id = u.message_id)"""

COMPLIANCE_TIMELINE_SQL = f"WITH {_TIMELINE}\nSELECT * FROM timeline"

MESSAGE_KIND_COUNTS_SQL = f"""WITH {_TIMELINE}
SELECT organisation_id, message_kind, count(*) AS messages FROM timeline GROUP BY ALL"""

RECENT_MESSAGES_SQL = f"""WITH {_TIMELINE}
SELECT row_number() OVER (ORDER BY {_dec('message_ts')} DESC NULLS LAST, message_id)::INTEGER AS rank,
       organisation_id, message_id, channel_id, channel_name, user_name, text, message_ts, message_kind
FROM timeline WHERE organisation_id = 'org-main'
ORDER BY rank LIMIT 100"""

CHANNEL_DAILY_ACTIVITY_SQL = f"""WITH {_TIMELINE}
SELECT organisation_id, channel_id, to_timestamp({_dec('message_ts')}::DOUBLE)::DATE AS day,
       any_value(channel_name) AS channel_name, count(*) AS messages,
       count(*) FILTER (WHERE message_kind = 'thread_reply') AS replies, count(DISTINCT user_id) AS authors,
       sum(len(attached_files))::BIGINT AS files, sum(len(reactions))::BIGINT AS reactions
FROM timeline GROUP BY ALL"""

USER_ACTIVITY_SQL = f"""WITH {_TIMELINE}
SELECT organisation_id, user_id, any_value(user_name) AS user_name, count(*) AS messages,
       count(*) FILTER (WHERE message_kind = 'thread_reply') AS replies, count(DISTINCT channel_id) AS channels,
       arg_min(message_ts, ({_dec('message_ts')}, message_ts)) AS first_ts,
       arg_max(message_ts, ({_dec('message_ts')}, message_ts)) AS last_ts
FROM timeline GROUP BY ALL"""

THREAD_SUMMARY_SQL = f"""WITH {_UNIFIED}
SELECT organisation_id, channel_id, thread_ts, count(*) AS replies, count(DISTINCT user_id) AS repliers,
       arg_min(message_ts, ({_dec('message_ts')}, message_ts)) AS first_reply_ts,
       arg_max(message_ts, ({_dec('message_ts')}, message_ts)) AS last_reply_ts,
       EXISTS (SELECT 1 FROM unified p WHERE p.organisation_id = t.organisation_id
               AND p.message_id = t.channel_id || ':' || t.thread_ts) AS parent_stored
FROM unified t WHERE thread_ts IS NOT NULL GROUP BY ALL"""

TOP_CHANNELS_SQL = f"""WITH {_UNIFIED},
counts AS (SELECT organisation_id, channel_id, count(*) AS messages FROM unified GROUP BY ALL)
SELECT organisation_id, rank::INTEGER AS rank, channel_id, messages, share FROM (
  SELECT organisation_id, channel_id, messages,
         messages / sum(messages) OVER (PARTITION BY organisation_id) AS share,
         row_number() OVER (PARTITION BY organisation_id ORDER BY messages DESC, channel_id) AS rank
  FROM counts) WHERE rank <= 10"""

_CATCHUP_ROWS = """page_rows_catchup AS (
  SELECT organisation_id, channel_id, channel_id || ':' || ts AS message_id, ts AS message_ts
  FROM page_rows WHERE mode = 'catchup')"""

CHANNEL_MARKS_SQL = f"""WITH {DELIVERIES_CTE},
{PAGE_MESSAGES_CTE},
{_CATCHUP_ROWS},
live_feed AS (
  SELECT organisation_id, channel_id, message_id, message_ts FROM accepted
  UNION ALL
  SELECT organisation_id, channel_id, message_id, message_ts FROM page_rows_catchup)
SELECT organisation_id, channel_id, arg_max(message_ts, ({_dec('message_ts')}, message_ts)) AS mark_ts,
       count(DISTINCT message_id) AS live_messages
FROM live_feed GROUP BY ALL"""

MARK_FRESHNESS_SQL = f"""WITH {_UNIFIED},
{_CATCHUP_ROWS},
live_feed AS (
  SELECT organisation_id, channel_id, message_id, message_ts FROM accepted
  UNION ALL
  SELECT organisation_id, channel_id, message_id, message_ts FROM page_rows_catchup),
marks AS (
  SELECT organisation_id, channel_id, arg_max(message_ts, ({_dec('message_ts')}, message_ts)) AS mark_ts
  FROM live_feed GROUP BY ALL),
newest AS (
  SELECT organisation_id, channel_id, arg_max(message_ts, ({_dec('message_ts')}, message_ts)) AS newest_ts
  FROM unified GROUP BY ALL)
SELECT m.organisation_id, m.channel_id, m.mark_ts, n.newest_ts,
       greatest({_dec('n.newest_ts')} - {_dec('m.mark_ts')}, 0)::DECIMAL(20,6) AS lag_seconds
FROM marks m LEFT JOIN newest n ON n.organisation_id = m.organisation_id AND n.channel_id = m.channel_id"""

BACKLOG_REPORT_SQL = f"""WITH {DELIVERIES_CTE},
firsts AS (SELECT organisation_id, message_id, min(received_at) AS first_at FROM accepted GROUP BY ALL),
backlog AS (
  SELECT organisation_id, count(*) FILTER (WHERE first_at >= TIMESTAMPTZ '2026-06-15 00:00:00+00') AS backlog
  FROM firsts GROUP BY ALL),
before AS (
  SELECT organisation_id, count(DISTINCT channel_id) AS marked_channels,
         arg_max(message_ts, ({_dec('message_ts')}, message_ts)) AS newest_mark
  FROM accepted WHERE received_at < TIMESTAMPTZ '2026-06-15 00:00:00+00' GROUP BY ALL)
SELECT b.organisation_id, b.backlog, coalesce(x.marked_channels, 0) AS marked_channels, x.newest_mark
FROM backlog b LEFT JOIN before x ON x.organisation_id = b.organisation_id"""

_LAGS = f"""{_LIVE},
lags AS (
  SELECT organisation_id, m.channel_id AS channel_id,
         epoch_us(first_received_at) / 1000000.0 - {_dec('m.message_ts')}::DOUBLE AS lag
  FROM live)"""

LATE_LIVE_MESSAGES_SQL = f"""WITH {_LAGS}
SELECT organisation_id, channel_id, count(*) AS late_messages, max(lag) AS max_lateness_seconds
FROM lags WHERE lag > 600 GROUP BY ALL"""

STREAM_CHANNEL_COUNTS_SQL = f"""WITH {DELIVERIES_CTE},
firsts AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY organisation_id, message_id
                                                           ORDER BY received_at) = 1)
SELECT organisation_id, channel_id, count(*) AS messages, count(DISTINCT user_id) AS authors,
       arg_min(message_ts, ({_dec('message_ts')}, message_ts)) AS first_ts,
       arg_max(message_ts, ({_dec('message_ts')}, message_ts)) AS last_ts
FROM firsts GROUP BY ALL"""

CHAT_CATCH_UP_SQL = f"""WITH {DELIVERIES_CTE},
rows AS (
  SELECT * FROM (SELECT DISTINCT * FROM chat_messages)
  WHERE mode = 'catchup' AND NOT (api_call = 'replies' AND thread_ts IS NOT DISTINCT FROM ts)),
load_time AS (SELECT load_id, min(fetched_at) AS load_at FROM rows GROUP BY load_id),
pairs AS (SELECT DISTINCT r.organisation_id, r.channel_id, r.load_id, t.load_at
          FROM rows r JOIN load_time t USING (load_id)),
marks AS (
  SELECT p.load_id, p.organisation_id, p.channel_id, p.load_at, max({_dec('a.message_ts')}) AS mark
  FROM pairs p JOIN accepted a ON a.organisation_id = p.organisation_id AND a.channel_id = p.channel_id
   AND a.received_at < p.load_at GROUP BY ALL),
cand AS (
  SELECT r.organisation_id, r.channel_id || ':' || r.ts AS message_id, r.load_id, r.channel_id,
         r.ts AS message_ts, m.load_at
  FROM rows r JOIN marks m ON m.load_id = r.load_id AND m.organisation_id = r.organisation_id
   AND m.channel_id = r.channel_id
  WHERE {_dec('r.ts')} > m.mark)
SELECT organisation_id, message_id, load_id, channel_id, message_ts,
       EXISTS (SELECT 1 FROM accepted a WHERE a.organisation_id = c.organisation_id
               AND a.message_id = c.message_id) AS also_delivered
FROM cand c
QUALIFY row_number() OVER (PARTITION BY organisation_id, message_id ORDER BY load_at, load_id) = 1"""

CHAT_BACKFILL_RESUME_SQL = """WITH pages AS (
  SELECT DISTINCT organisation_id, load_id, channel_id, page_no, cursor, next_cursor, fetched_at
  FROM chat_messages WHERE mode = 'backfill'),
chains AS (
  SELECT organisation_id, load_id, channel_id, count(DISTINCT page_no)::INTEGER AS pages,
         arg_max_null(next_cursor, (page_no, next_cursor IS NOT NULL)) AS resume_cursor
  FROM pages GROUP BY ALL),
starts AS (
  SELECT organisation_id, channel_id, load_id, cursor, min(fetched_at) AS at
  FROM pages WHERE page_no = 0 AND cursor IS NOT NULL GROUP BY ALL)
SELECT c.organisation_id, c.channel_id, c.load_id, c.pages, c.resume_cursor,
       (SELECT s.load_id FROM starts s WHERE s.organisation_id = c.organisation_id AND s.channel_id = c.channel_id
          AND s.cursor = c.resume_cursor AND s.load_id <> c.load_id ORDER BY s.at, s.load_id LIMIT 1) AS resumed_by
FROM chains c WHERE c.resume_cursor IS NOT NULL"""
