"""DuckDB SQL stating what the feed-based jobs return, over the raw tables registered as views.

These statements are an independent second reading of the same rules (DuckDB's JSON functions
and RE2 patterns instead of Spark's parser), used by the tests to cross-check the Spark jobs.
"""

from __future__ import annotations

_KEYS = "timestamp|channel_name|service_id|team_domain|user_name|text|token|user_id|Content-Type|team_id|channel_id"

# Unicode white space as Python's str.split() sees it.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def _dump(key: str) -> str:
    pattern = r"(?s)(?:^\{ headers:\{|, )" + key + r"=(.*?)(?:, (?:" + _KEYS + r")=|\} body:)"
    return f"nullif(regexp_extract(value, '{pattern}', 1), '')"


def _pairs(key: str) -> str:
    pattern = r'(?s)(?:^|,)"' + key + r'=(.*?)"(?:,"|$)'
    return f"nullif(regexp_extract(value, '{pattern}', 1), '')"


_RAW_TS = r'"timestamp"\s*:\s*(?:"([^"\\]*)"|(-?[0-9][0-9.eE+\-]*))'

_FIELDS = ["channel_name", "service_id", "team_domain", "user_name", "text", "user_id", "team_id", "channel_id"]


def _pick(field: str) -> str:
    return (
        f"CASE form WHEN 'json' THEN json_extract_string(value, '$.{field}') "
        f"WHEN 'envelope' THEN json_extract_string(value, '$.headers.{field}') "
        f"WHEN 'dump' THEN {_dump(field)} WHEN 'pairs' THEN {_pairs(field)} END AS {field}"
    )


# Every feed record classified and parsed, with its reject reason (null when accepted).
CHECKED_RECORDS_CTE = f"""
formed AS (
  SELECT "partition", "offset", arrival_ts, value,
    CASE
      WHEN value IS NULL OR value = '' THEN 'none'
      WHEN starts_with(value, '{{ headers:{{') THEN 'dump'
      WHEN regexp_matches(value, '^"[A-Za-z_][A-Za-z0-9_\\-]*=') THEN 'pairs'
      WHEN json_valid(value) AND json_type(value) = 'OBJECT'
           AND coalesce(json_type(value, '$.headers') = 'OBJECT', false) THEN 'envelope'
      WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN 'json'
      ELSE 'none' END AS form
  FROM feed_records
),
parsed AS (
  SELECT "partition", "offset", arrival_ts, value, form,
    CASE WHEN form IN ('json', 'envelope') THEN coalesce(
           nullif(regexp_extract(value, '{_RAW_TS}', 1), ''),
           nullif(regexp_extract(value, '{_RAW_TS}', 2), ''))
         WHEN form = 'dump' THEN {_dump('timestamp')}
         WHEN form = 'pairs' THEN {_pairs('timestamp')} END AS raw_ts,
    {", ".join(_pick(f) for f in _FIELDS)},
    CASE WHEN form = 'json' THEN json_transform(json_extract(value, '$.reactions'),
         '[{{"name":"VARCHAR","count":"INTEGER"}}]') END AS reactions,
    CASE WHEN form = 'json' THEN json_transform(json_extract(value, '$.files'),
         '[{{"name":"VARCHAR","kind":"VARCHAR"}}]') END AS files
  FROM formed
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(raw_ts, '[0-9]+(\\.[0-9]{{1,6}})?')
         THEN regexp_extract(raw_ts, '^([0-9]+)', 1) || '.'
              || rpad(regexp_extract(raw_ts, '\\.([0-9]+)$', 1), 6, '0') END AS msg_id
  FROM parsed
),
checked AS (
  SELECT *,
    make_timestamp(try_cast(replace(msg_id, '.', '') AS BIGINT)) AS ts,
    CAST(make_timestamp(try_cast(replace(msg_id, '.', '') AS BIGINT)) AS DATE) AS day,
    CASE WHEN form = 'none' THEN 'unparsable'
         WHEN msg_id IS NULL THEN 'bad_timestamp'
         WHEN user_name IS NULL OR user_name = '' THEN 'no_user'
         WHEN channel_id IS NULL OR channel_id = '' THEN 'no_channel' END AS reason
  FROM timed
)"""

# One row per (channel_id, msg_id): the accepted record first in arrival order.
MESSAGES_CTE = (
    CHECKED_RECORDS_CTE
    + """,
messages AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id, msg_id
                                 ORDER BY arrival_ts, "partition", "offset") AS rn
    FROM checked WHERE reason IS NULL) WHERE rn = 1
)"""
)

# The lexicon: one score per term, the later counting line winning.
LEXICON_CTE = f"""
lexicon_parts AS (
  SELECT line_no, string_split(line, chr(9)) AS parts FROM lexicon_lines
),
lexicon AS (
  SELECT term, arg_max(score, line_no) AS score FROM (
    SELECT line_no, parts[1] AS term,
      CAST(regexp_replace(parts[2], '^{_WS}+|{_WS}+$', '', 'g') AS INTEGER) AS score
    FROM lexicon_parts
    WHERE len(parts) = 2 AND parts[1] <> ''
      AND regexp_full_match(regexp_replace(parts[2], '^{_WS}+|{_WS}+$', '', 'g'), '[+-]?[0-9]+'))
  GROUP BY term
)"""

# Each message with its score under the scorer's word rule.
SCORED_CTE = (
    MESSAGES_CTE
    + ","
    + LEXICON_CTE
    + f""",
tokens AS (
  SELECT channel_id, msg_id, unnest(string_split_regex(coalesce(text, ''), '{_WS}+')) AS token
  FROM messages
),
token_scores AS (
  SELECT t.channel_id, t.msg_id, l.score
  FROM tokens t JOIN lexicon l
    ON l.term = lower(regexp_replace(t.token, '[^A-Za-z]', '', 'g'))
  WHERE t.token <> ''
),
scored AS (
  SELECT m.*, CAST(coalesce(s.score, 0) AS BIGINT) AS score
  FROM messages m LEFT JOIN (
    SELECT channel_id, msg_id, sum(score) AS score FROM token_scores GROUP BY ALL) s
  USING (channel_id, msg_id)
)"""
)


FEED_MESSAGES_SQL = f"""WITH {MESSAGES_CTE}
SELECT channel_id, msg_id, ts, day, team_id, team_domain, TRY_CAST(service_id AS BIGINT) AS service_id,
       channel_name, user_id, user_name, text, reactions, files
FROM messages"""

FEED_REJECTS_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT "partition", "offset", value, reason FROM checked WHERE reason IS NOT NULL"""

SENTIMENT_SCORE_SQL = f"""WITH {SCORED_CTE}
SELECT channel_id, msg_id, day, user_name, score FROM scored"""

DAILY_KPIS_SQL = f"""WITH {SCORED_CTE}
SELECT team_id, day, count(*) AS total_msgs, count(DISTINCT user_name) AS unique_users,
       CAST(sum(score) AS BIGINT) AS total_sentiment, max(ts) AS latest_ts
FROM scored GROUP BY team_id, day"""

DAILY_SENTIMENT_SQL = f"""WITH {SCORED_CTE}
SELECT team_id, day, CAST(sum(score) AS BIGINT) AS total_sentiment,
       sum(score) / count(*) AS mean_sentiment
FROM scored GROUP BY team_id, day"""

USER_SENTIMENT_SQL = f"""WITH {SCORED_CTE}
SELECT team_id, user_name, count(*) AS messages, CAST(sum(score) AS BIGINT) AS total_sentiment,
       sum(score) / count(*) AS mean_sentiment
FROM scored GROUP BY team_id, user_name"""


def _bucket_sql(select: str, group: str = "") -> str:
    return f"""WITH {MESSAGES_CTE},
bucketed AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) * 15000000) AS window_start
  FROM messages
)
SELECT window_start, window_start + INTERVAL 15 SECOND AS window_end, {select}
FROM bucketed GROUP BY window_start{group}"""


MESSAGE_COUNT_SQL = _bucket_sql("count(*) AS messages")
MESSAGES_PER_USER_SQL = _bucket_sql("user_name, count(*) AS messages", ", user_name")
ACTIVE_USERS_SQL = _bucket_sql("count(DISTINCT user_name) AS users")
LATEST_MESSAGE_TIME_SQL = _bucket_sql("max(ts) AS latest_ts, CAST(max(ts) AS DATE) AS latest_day")

TEAM_HOURLY_ACTIVITY_SQL = f"""WITH {MESSAGES_CTE}
SELECT team_id, date_trunc('hour', ts) AS hour_start, count(*) AS messages,
       count(DISTINCT user_name) AS users, max(ts) AS latest_ts
FROM messages GROUP BY ALL"""

REACTION_COUNTS_SQL = f"""WITH {MESSAGES_CTE}
SELECT channel_id, msg_id,
  CAST(coalesce(list_sum(list_transform(reactions, lambda r: coalesce(r.count, 0))), 0) AS BIGINT) AS reactions_total,
  CAST(coalesce(len(list_distinct(list_filter(list_transform(reactions, lambda r: r.name), lambda n: n IS NOT NULL))), 0) AS INTEGER) AS reaction_kinds
FROM messages"""

ARRIVAL_LATENESS_SQL = f"""WITH {MESSAGES_CTE},
lags AS (SELECT day, (epoch_us(arrival_ts) - epoch_us(ts)) / 1e6 AS lag FROM messages)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE lag > 600) AS late_10m,
       count(*) FILTER (WHERE lag > 3600) AS late_1h, count(*) FILTER (WHERE lag < 0) AS early,
       max(lag) AS max_lag_s
FROM lags GROUP BY day"""

LEXICON_LOAD_SQL = f"""WITH {LEXICON_CTE}
SELECT term, score FROM lexicon"""




INGEST_JSON_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT "partition", "offset", msg_id, ts, team_id, team_domain, TRY_CAST(service_id AS BIGINT) AS service_id,
       channel_id, channel_name, user_id, user_name, text
FROM checked WHERE form = 'json'"""

INGEST_ENVELOPE_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT "partition", "offset", msg_id, ts, team_id, channel_id, channel_name, user_id, user_name, text
FROM checked WHERE form = 'envelope'"""

INGEST_KEY_VALUE_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT "partition", "offset", form, msg_id, ts, channel_id, channel_name, team_id, user_id, user_name, text
FROM checked WHERE form IN ('dump', 'pairs')"""

INGEST_QUALITY_REPORT_SQL = f"""WITH {CHECKED_RECORDS_CTE},
ranked AS (
  SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (
      PARTITION BY reason IS NULL, CASE WHEN reason IS NULL THEN channel_id END,
                   CASE WHEN reason IS NULL THEN msg_id END,
                   CASE WHEN reason IS NOT NULL THEN "partition" END,
                   CASE WHEN reason IS NOT NULL THEN "offset" END
      ORDER BY arrival_ts, "partition", "offset") END AS rn
  FROM checked
)
SELECT CAST(arrival_ts AS DATE) AS arrival_day, form, count(*) AS records,
       count(*) - count(*) FILTER (WHERE reason IS NOT NULL) - count(*) FILTER (WHERE rn > 1) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE rn > 1) AS repeats
FROM ranked GROUP BY ALL"""

MESSAGE_DAY_KEY_SQL = f"""WITH {MESSAGES_CTE}
SELECT channel_id, msg_id, day, strftime(day, '%Y-%m-%d') AS day_key FROM messages"""

CHANNEL_DAILY_KPIS_SQL = f"""WITH {SCORED_CTE}
SELECT team_id, channel_id, channel_name, day, count(*) AS total_msgs,
       count(DISTINCT user_name) AS unique_users, CAST(sum(score) AS BIGINT) AS total_sentiment,
       max(ts) AS latest_ts
FROM scored GROUP BY team_id, channel_id, channel_name, day"""

WEEKLY_ACTIVE_USERS_SQL = f"""WITH {MESSAGES_CTE}
SELECT team_id, CAST(date_trunc('week', day) AS DATE) AS week_start,
       count(DISTINCT user_name) AS distinct_users,
       count(DISTINCT (day, user_name)) AS user_days
FROM messages GROUP BY ALL"""

ACTIVITY_METRICS_UNION_SQL = f"""WITH {MESSAGES_CTE},
b AS (
  SELECT make_timestamp(CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) * 15000000) AS window_start,
         count(*) AS messages, count(DISTINCT user_name) AS users, epoch_us(max(ts)) AS latest
  FROM messages GROUP BY 1
)
SELECT window_start, 'messages' AS metric, CAST(messages AS BIGINT) AS value FROM b
UNION ALL SELECT window_start, 'users', CAST(users AS BIGINT) FROM b
UNION ALL SELECT window_start, 'latest', CAST(latest AS BIGINT) FROM b"""

_TOKENS_CTE = f"""
toks AS (
  SELECT channel_id, msg_id, day, score, list_filter(string_split_regex(coalesce(text, ''), '{_WS}+'), lambda t: t <> '') AS parts
  FROM scored
),
positioned AS (
  SELECT channel_id, msg_id, day, score, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position, unnest(parts) AS token
  FROM toks
)"""

UNKNOWN_TERMS_SQL = f"""WITH {SCORED_CTE}, {_TOKENS_CTE}
SELECT channel_id, msg_id, position, translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, score
FROM positioned
WHERE translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT IN (SELECT term FROM lexicon)"""

LEARN_LEXICON_SQL = f"""WITH u AS ({UNKNOWN_TERMS_SQL})
SELECT term, CAST(sum(score) AS BIGINT) AS score_sum, count(*) AS occurrences,
       sum(score) / count(*) AS mean_score
FROM u GROUP BY term"""

MERGE_LEARNED_LEXICON_SQL = f"""WITH l AS ({LEARN_LEXICON_SQL}),
both_sides AS (
  SELECT term, score_sum, occurrences FROM learned_state
  UNION ALL SELECT term, score_sum, occurrences FROM l
)
SELECT term, CAST(sum(score_sum) AS BIGINT) AS score_sum, CAST(sum(occurrences) AS BIGINT) AS occurrences,
       sum(score_sum) / sum(occurrences) AS mean_score
FROM both_sides GROUP BY term"""

LEXICON_COVERAGE_SQL = f"""WITH {SCORED_CTE}, {_TOKENS_CTE},
days AS (SELECT DISTINCT day FROM scored),
per_day AS (
  SELECT day, count(*) AS tokens,
    count(*) FILTER (WHERE lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) IN (SELECT term FROM lexicon)) AS matched,
    count(*) FILTER (WHERE translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT IN (SELECT term FROM lexicon)) AS unknown
  FROM positioned GROUP BY day
)
SELECT d.day, coalesce(tokens, 0) AS tokens, coalesce(matched, 0) AS matched, coalesce(unknown, 0) AS unknown,
       CASE WHEN coalesce(tokens, 0) > 0 THEN matched / tokens END AS coverage
FROM days d LEFT JOIN per_day p USING (day)"""

_DAILY_CTE = f"""{SCORED_CTE},
daily AS (
  SELECT team_id, day, count(*) AS total_msgs, count(DISTINCT user_name) AS unique_users,
         CAST(sum(score) AS BIGINT) AS total_sentiment, max(ts) AS latest_ts
  FROM scored GROUP BY team_id, day
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY day DESC) AS k,
         lag(total_msgs) OVER (PARTITION BY team_id ORDER BY day) AS prev_msgs,
         lag(unique_users, 7) OVER (PARTITION BY team_id ORDER BY day) AS users_week_before,
         count(*) OVER (PARTITION BY team_id) AS n
  FROM daily
)"""

DAY_OVER_DAY_SQL = f"""WITH {_DAILY_CTE},
p AS (SELECT team_id, day, total_msgs,
        round(CASE WHEN prev_msgs <> 0 THEN (total_msgs - prev_msgs) * 100.0 / prev_msgs END, 1) AS pct_change
      FROM ranked)
SELECT team_id, day, total_msgs, pct_change,
       CASE WHEN pct_change > 0 THEN 'up' WHEN pct_change < 0 THEN 'down' WHEN pct_change = 0 THEN 'flat' END AS direction
FROM p"""

LATEST_DAY_SUMMARY_SQL = f"""WITH {_DAILY_CTE}
SELECT team_id, day, unique_users, total_msgs, strftime(latest_ts, '%d %b %Y, %-H:%M:%S') AS latest_text
FROM ranked WHERE k = 1"""

WEEK_VS_WEEK_SERIES_SQL = f"""WITH {_DAILY_CTE}
SELECT team_id, CAST(least(n, 7) + 1 - k AS INTEGER) AS position, day, unique_users, users_week_before,
       strftime(day, '%a') AS weekday
FROM ranked WHERE k <= 7"""

WEEK_OVER_WEEK_USERS_SQL = f"""WITH {_DAILY_CTE},
w AS (
  SELECT team_id, CAST(sum(unique_users) FILTER (WHERE k <= 7) AS BIGINT) AS this_week,
         CAST(sum(unique_users) FILTER (WHERE k > 7 AND k <= 14) AS BIGINT) AS last_week
  FROM ranked GROUP BY team_id
),
c AS (SELECT *, CAST(round(CASE WHEN last_week <> 0 THEN (this_week - last_week) * 100.0 / last_week END) AS BIGINT) AS change_pct FROM w)
SELECT team_id, this_week, last_week, change_pct,
       CASE WHEN change_pct IS NULL THEN NULL WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS arrow
FROM c"""

SENTIMENT_MTD_AVG_SQL = f"""WITH {_DAILY_CTE}
SELECT team_id, day,
  sum(total_sentiment) OVER (PARTITION BY team_id, date_trunc('month', day) ORDER BY day ROWS UNBOUNDED PRECEDING)
  / sum(total_msgs) OVER (PARTITION BY team_id, date_trunc('month', day) ORDER BY day ROWS UNBOUNDED PRECEDING) AS mtd_avg
FROM daily"""

SENTIMENT_WTD_AVG_SQL = f"""WITH {_DAILY_CTE}
SELECT team_id, day,
  sum(total_sentiment) OVER (PARTITION BY team_id, date_trunc('week', day) ORDER BY day ROWS UNBOUNDED PRECEDING)
  / sum(total_msgs) OVER (PARTITION BY team_id, date_trunc('week', day) ORDER BY day ROWS UNBOUNDED PRECEDING) AS wtd_avg
FROM daily"""

LAST_N_DAYS_SQL = f"""WITH {_DAILY_CTE},
slots AS (SELECT DISTINCT team_id, unnest(range(1, 8)) AS position FROM daily)
SELECT s.team_id, CAST(s.position AS INTEGER) AS position, r.day, CAST(coalesce(r.total_msgs, 0) AS BIGINT) AS total_msgs
FROM slots s LEFT JOIN ranked r ON r.team_id IS NOT DISTINCT FROM s.team_id AND r.k = 8 - s.position"""

SENTIMENT_TREND_SQL = f"""WITH {_DAILY_CTE},
m AS (SELECT team_id, day, total_sentiment / total_msgs AS mean, k FROM ranked),
d AS (SELECT *, lag(mean) OVER (PARTITION BY team_id ORDER BY day) AS prev FROM m)
SELECT team_id, day, mean,
       CASE WHEN prev IS NULL THEN NULL WHEN mean > prev THEN 'up' WHEN mean < prev THEN 'down' ELSE 'flat' END AS direction
FROM d WHERE k <= 10"""

_PERIODS = """
per AS (SELECT team_id, CAST(date_trunc('{unit}', day) AS DATE) AS p, count(*) AS n FROM messages GROUP BY ALL),
last AS (SELECT team_id, max(p) AS last_p FROM per GROUP BY team_id),
frame AS (
  SELECT team_id, CAST(unnest(generate_series(last_p - INTERVAL {span}, last_p, INTERVAL {step})) AS DATE) AS p
  FROM last
)
SELECT f.team_id, f.p AS {col}, CAST(coalesce(per.n, 0) AS BIGINT) AS total_msgs
FROM frame f LEFT JOIN per ON per.team_id IS NOT DISTINCT FROM f.team_id AND per.p = f.p"""

WEEKLY_MESSAGES_SQL = f"WITH {MESSAGES_CTE}," + _PERIODS.format(unit="week", span="56 DAY", step="7 DAY", col="week_start")
MONTHLY_MESSAGES_SQL = f"WITH {MESSAGES_CTE}," + _PERIODS.format(unit="month", span="8 MONTH", step="1 MONTH", col="month_start")

TIME_TO_RESPONSE_SQL = f"""WITH {MESSAGES_CTE},
o AS (
  SELECT channel_id, msg_id, ts, user_name,
         lag(user_name) OVER (PARTITION BY channel_id ORDER BY ts, msg_id) AS prev_user
  FROM messages
),
s AS (
  SELECT *, CASE WHEN prev_user IS NULL OR prev_user <> user_name THEN ts END AS start_ts,
            CASE WHEN prev_user IS NULL OR prev_user <> user_name THEN user_name END AS start_user
  FROM o
),
n AS (
  SELECT channel_id, msg_id, ts,
    first_value(start_ts IGNORE NULLS) OVER w AS next_ts,
    first_value(start_user IGNORE NULLS) OVER w AS next_user
  FROM s
  WINDOW w AS (PARTITION BY channel_id ORDER BY ts, msg_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT channel_id, msg_id,
  CASE WHEN epoch_us(next_ts) - epoch_us(ts) <= 86400000000 THEN (epoch_us(next_ts) - epoch_us(ts)) / 1e6 END AS response_s,
  CASE WHEN epoch_us(next_ts) - epoch_us(ts) <= 86400000000 THEN next_user END AS responder
FROM n"""

CHANNEL_RESPONSE_SUMMARY_SQL = f"""WITH r AS ({TIME_TO_RESPONSE_SQL}),
m AS ({FEED_MESSAGES_SQL})
SELECT m.channel_id, m.day, count(*) AS messages, count(r.response_s) AS answered,
       count(*) FILTER (WHERE r.response_s <= 300) AS quick, avg(r.response_s) AS mean_response_s
FROM m JOIN r USING (channel_id, msg_id) GROUP BY m.channel_id, m.day"""

ARTEFACT_GALLERY_SQL = f"""WITH {MESSAGES_CTE},
items AS (
  SELECT channel_id, msg_id, ts, user_name,
    list_concat(
      coalesce(list_transform(files, lambda f: {{'kind': f.kind, 'name': f.name}}), []),
      list_transform(regexp_extract_all(coalesce(text, ''), 'https?://[^\\s\\p{{Z}}\\x{{0B}}\\x{{1C}}-\\x{{1F}}\\x{{85}}>|]+'),
                     lambda u: {{'kind': 'link', 'name': u}})) AS arts
  FROM messages
)
SELECT channel_id, msg_id, CAST(generate_subscripts(arts, 1) AS INTEGER) AS ordinal, ts, user_name,
       unnest(arts).kind AS kind, unnest(arts).name AS name
FROM items"""


SCORED_MESSAGES_SQL = f"""WITH {SCORED_CTE}
SELECT channel_id, msg_id, ts, day, team_id, user_name, text, score FROM scored"""


def _windows_sql(length_s: int, slide_s: int, select: str, group: str = "") -> str:
    """Sliding (or, with length == slide, tumbling) event-time windows over all messages."""
    copies = length_s // slide_s
    return f"""WITH {MESSAGES_CTE},
w AS (
  SELECT *, make_timestamp((CAST(floor(epoch_us(ts) / {slide_s * 1_000_000}) AS BIGINT) - k)
                           * {slide_s * 1_000_000}) AS window_start
  FROM messages, range(0, {copies}) t(k)
)
SELECT window_start, window_start + INTERVAL {length_s} SECOND AS window_end, {select}
FROM w GROUP BY window_start{group}"""


STREAM_ACTIVITY_SQL = _windows_sql(
    15, 15, "count(*) AS messages, count(DISTINCT user_name) AS users, max(ts) AS latest_ts"
)
SLIDING_MESSAGE_COUNT_SQL = _windows_sql(20, 10, "count(*) AS messages")
SLIDING_USER_COUNTS_SQL = _windows_sql(20, 10, "user_name, count(*) AS messages", ", user_name")
SLIDING_ACTIVE_USERS_SQL = _windows_sql(20, 10, "count(DISTINCT user_name) AS users")
SLIDING_LATEST_TIME_SQL = _windows_sql(20, 10, "max(ts) AS latest_ts")


_SHORTCODE = r":[a-z0-9_+\-]+:"

# Each message with its score when shortcodes are looked up whole (falling back to the word rule).
EMOJI_SCORED_CTE = (
    MESSAGES_CTE
    + ","
    + LEXICON_CTE
    + f""",
etoks AS (
  SELECT channel_id, msg_id,
    unnest(string_split_regex(regexp_replace(coalesce(text, ''), '{_SHORTCODE}', ' \\0 ', 'g'), '{_WS}+')) AS token
  FROM messages
),
escores AS (
  SELECT e.channel_id, e.msg_id, coalesce(sc.score, w.score) AS score
  FROM etoks e
  LEFT JOIN lexicon sc ON sc.term = e.token AND regexp_full_match(e.token, '{_SHORTCODE}')
  LEFT JOIN lexicon w ON w.term = lower(regexp_replace(e.token, '[^A-Za-z]', '', 'g'))
  WHERE e.token <> ''
),
emoji_scored AS (
  SELECT m.*, CAST(coalesce(s.score, 0) AS BIGINT) AS score
  FROM messages m LEFT JOIN (
    SELECT channel_id, msg_id, sum(score) AS score FROM escores GROUP BY ALL) s
  USING (channel_id, msg_id)
)"""
)

SENTIMENT_SCORE_EMOJI_SQL = f"""WITH {EMOJI_SCORED_CTE}
SELECT channel_id, msg_id, score FROM emoji_scored"""

IMPORTANT_MESSAGES_SQL = f"""WITH r AS ({TIME_TO_RESPONSE_SQL}),
{EMOJI_SCORED_CTE},
imp AS (
  SELECT e.channel_id, e.day, e.msg_id, e.user_name, e.ts,
    CAST(2 * coalesce(list_sum(list_transform(e.reactions, lambda x: coalesce(x.count, 0))), 0)
         + abs(e.score) + CASE WHEN r.response_s <= 300 THEN 3 ELSE 0 END AS BIGINT) AS importance
  FROM emoji_scored e JOIN r USING (channel_id, msg_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id, day ORDER BY importance DESC, ts, msg_id) AS rank
  FROM imp
)
SELECT channel_id, day, CAST(rank AS INTEGER) AS rank, msg_id, user_name, importance
FROM ranked WHERE rank <= 5"""

MESSAGE_TIMELINE_SQL = f"""WITH {EMOJI_SCORED_CTE}
SELECT channel_id, msg_id, day,
  CAST(row_number() OVER (PARTITION BY channel_id, day ORDER BY ts, msg_id) AS INTEGER) AS seq,
  strftime(ts, '%H:%M') AS hhmm,
  CASE WHEN day = DATE '2024-03-31' THEN 'Today'
       WHEN day = DATE '2024-03-30' THEN 'Yesterday'
       ELSE strftime(day, '%Y-%m-%d') END AS day_label,
  CASE WHEN coalesce(ends_with(regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g'), 'has joined the channel'), false) THEN 'info'
       WHEN score < 0 THEN 'down' ELSE 'up' END AS badge,
  user_name, score
FROM emoji_scored WHERE day <= DATE '2024-03-31'"""

HISTORY_CTE = """
hpages AS (
  SELECT page_id, channel_id, fetched_at, payload FROM history_pages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.messages') = 'ARRAY'
),
hmsgs AS (
  SELECT page_id, channel_id, fetched_at, unnest(json_extract(payload, '$.messages[*]')) AS m FROM hpages
),
hflat AS (
  SELECT page_id, fetched_at, channel_id,
    json_extract_string(m, '$.ts') AS ts, json_extract_string(m, '$.type') AS type,
    json_extract_string(m, '$.subtype') AS subtype, json_extract_string(m, '$.user') AS "user",
    json_extract_string(m, '$.username') AS bot_name, json_extract_string(m, '$.text') AS text,
    CAST(coalesce(list_sum(list_transform(json_extract_string(m, '$.reactions[*].count'),
                                          lambda x: TRY_CAST(x AS BIGINT))), 0) AS BIGINT) AS reactions_total
  FROM hmsgs
),
history AS (
  SELECT * EXCLUDE (rn, page_id, fetched_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id, ts ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM hflat) WHERE rn = 1
),
named AS (
  SELECT h.channel_id,
    CASE WHEN regexp_full_match(h.ts, '[0-9]+(\\.[0-9]{1,6})?')
         THEN regexp_extract(h.ts, '^([0-9]+)', 1) || '.' || rpad(regexp_extract(h.ts, '\\.([0-9]+)$', 1), 6, '0') END AS msg_id,
    h."user" AS user_id, coalesce(mb.user_name, h.bot_name, h."user") AS user_name,
    (h."user" IS NULL AND h.bot_name IS NOT NULL) OR coalesce(mb.is_bot, false) AS is_bot,
    h.text
  FROM history h LEFT JOIN members mb ON mb.user_id = h."user"
),
named_ts AS (
  SELECT *, make_timestamp(try_cast(replace(msg_id, '.', '') AS BIGINT)) AS ts_utc FROM named
)"""

HISTORY_MESSAGES_SQL = f"""WITH {HISTORY_CTE}
SELECT channel_id, ts, type, subtype, "user", bot_name, text, reactions_total FROM history"""

HISTORY_NAMED_MESSAGES_SQL = f"""WITH {HISTORY_CTE}
SELECT channel_id, msg_id, ts_utc, user_id, user_name, is_bot, text FROM named_ts"""

HISTORY_FEED_RECONCILE_SQL = f"""WITH {HISTORY_CTE}, {MESSAGES_CTE},
h AS (SELECT DISTINCT channel_id, msg_id FROM named_ts WHERE msg_id IS NOT NULL),
span AS (SELECT channel_id, min(ts_utc) AS lo, max(ts_utc) AS hi FROM named_ts WHERE msg_id IS NOT NULL GROUP BY channel_id),
f AS (SELECT m.channel_id, m.msg_id FROM messages m JOIN span s USING (channel_id) WHERE m.ts BETWEEN s.lo AND s.hi)
SELECT coalesce(h.channel_id, f.channel_id) AS channel_id, coalesce(h.msg_id, f.msg_id) AS msg_id,
       CASE WHEN f.msg_id IS NULL THEN 'history_only' ELSE 'feed_only' END AS side
FROM h FULL OUTER JOIN f ON h.channel_id = f.channel_id AND h.msg_id = f.msg_id
WHERE h.msg_id IS NULL OR f.msg_id IS NULL"""

HISTORY_BACKFILL_JOB_SQL = f"""WITH {HISTORY_CTE}, {MESSAGES_CTE}
SELECT n.channel_id, n.msg_id, n.ts_utc AS ts, n.user_id, n.user_name, n.text
FROM named_ts n WHERE n.msg_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.channel_id = n.channel_id AND m.msg_id = n.msg_id)"""

MESSAGE_ARCHIVE_JOB_SQL = f"""WITH {HISTORY_CTE}, {MESSAGES_CTE},
rows AS (
  SELECT channel_id, msg_id, ts, day, team_id, user_id, user_name, text, 'feed' AS source, 0 AS pri FROM messages
  UNION ALL
  SELECT channel_id, msg_id, ts_utc, CAST(ts_utc AS DATE), NULL, user_id, user_name, text, 'history', 1
  FROM named_ts WHERE msg_id IS NOT NULL
)
SELECT channel_id, msg_id, ts, day, team_id, user_id, user_name, text, source FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id, msg_id ORDER BY pri) AS rn FROM rows) WHERE rn = 1"""

CELL_SCAN_CTE = """
scan_lines AS (SELECT row_key, unnest(string_split(cells, chr(10))) AS line FROM kpi_scan),
scan_ok AS (
  SELECT row_key, line FROM scan_lines
  WHERE regexp_matches(line, '\\S') AND json_valid(line) AND json_type(line) = 'OBJECT'
),
scan_cells AS (
  SELECT row_key, json_extract_string(line, '$.columnFamily') AS family,
         json_extract_string(line, '$.qualifier') AS qualifier,
         json_extract_string(line, '$.timestamp') AS ts_text, json_extract_string(line, '$.value') AS value
  FROM scan_ok
),
cells AS (
  SELECT row_key, family, qualifier, TRY_CAST(ts_text AS BIGINT) AS version, max(value) AS value
  FROM scan_cells WHERE regexp_full_match(ts_text, '-?[0-9]+') AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
  GROUP BY ALL
)"""

CELL_SCAN_SQL = f"""WITH {CELL_SCAN_CTE}
SELECT row_key, family, qualifier, version, value FROM cells"""


def _to_daily(cells_relation: str) -> str:
    return f"""
keyed AS (
  SELECT regexp_extract(row_key, '^(.*)/([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})$', ['t', 'y', 'm', 'd']) AS p,
         regexp_matches(row_key, '/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AS padded,
         row_key, qualifier, version, value
  FROM {cells_relation} WHERE family = 'tsa' AND regexp_matches(row_key, '^(.*)/([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})$')
),
dated AS (
  SELECT p.t AS team_id, TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE) AS day,
         qualifier, version, padded, value
  FROM keyed
),
newest AS (
  SELECT team_id, day, qualifier, arg_max(value, (version, padded, value)) AS value
  FROM dated WHERE day IS NOT NULL GROUP BY ALL
),
wide AS (
  SELECT team_id, day,
    max(value) FILTER (WHERE qualifier = 'totalMsgs') AS m,
    max(value) FILTER (WHERE qualifier = 'uniqueUsers') AS u,
    max(value) FILTER (WHERE qualifier = 'totalSentiment') AS s,
    max(value) FILTER (WHERE qualifier = 'latestTimestamp') AS t
  FROM newest GROUP BY ALL
),
stored_daily AS (
  SELECT team_id, day,
    CASE WHEN regexp_full_match(regexp_replace(m, '^{_WS}+|{_WS}+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(m, '^{_WS}+|{_WS}+$', '', 'g') AS BIGINT) END AS total_msgs,
    CASE WHEN regexp_full_match(regexp_replace(u, '^{_WS}+|{_WS}+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(u, '^{_WS}+|{_WS}+$', '', 'g') AS BIGINT) END AS unique_users,
    CASE WHEN regexp_full_match(regexp_replace(s, '^{_WS}+|{_WS}+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(s, '^{_WS}+|{_WS}+$', '', 'g') AS BIGINT) END AS total_sentiment,
    CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{3}}Z')
         THEN try_strptime(regexp_replace(t, '^(.{{19}}):([0-9]{{3}})Z$', '\\1.\\2'), '%Y-%m-%dT%H:%M:%S.%g') END AS latest_ts
  FROM wide
)"""


CELLS_TO_DAILY_SQL = f"""WITH {CELL_SCAN_CTE}, {_to_daily("cells")}
SELECT team_id, day, total_msgs, unique_users, total_sentiment, latest_ts FROM stored_daily"""

_B64 = "regexp_full_match({x}, '[A-Za-z0-9+/]*={{0,2}}') AND length({x}) % 4 = 0"

CELLSET_IMPORT_CTE = f"""
cs_docs AS (SELECT body FROM cellset_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
cs_rows AS (SELECT unnest(json_extract(body, '$.Row[*]')) AS r FROM cs_docs),
cs_cells AS (SELECT json_extract_string(r, '$.key') AS k, unnest(json_extract(r, '$.Cell[*]')) AS c FROM cs_rows),
cs_raw AS (
  SELECT k, json_extract_string(c, '$.column') AS col, json_extract_string(c, '$.timestamp') AS ts_text,
         json_extract_string(c, '$."$"') AS v
  FROM cs_cells
),
cs_dec AS (
  SELECT CASE WHEN {_B64.format(x="k")} THEN TRY(decode(from_base64(k))) END AS row_key,
         CASE WHEN {_B64.format(x="col")} THEN TRY(decode(from_base64(col))) END AS column_text,
         CASE WHEN regexp_full_match(ts_text, '-?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS version,
         CASE WHEN {_B64.format(x="v")} THEN TRY(decode(from_base64(v))) END AS value
  FROM cs_raw
),
imported AS (
  SELECT DISTINCT row_key,
    CASE WHEN strpos(column_text, ':') > 0 THEN split_part(column_text, ':', 1) END AS family,
    CASE WHEN strpos(column_text, ':') > 0 THEN substr(column_text, strpos(column_text, ':') + 1) ELSE column_text END AS qualifier,
    version, value
  FROM cs_dec WHERE row_key IS NOT NULL AND column_text IS NOT NULL AND value IS NOT NULL
)"""

CELLSET_IMPORT_SQL = f"""WITH {CELLSET_IMPORT_CTE}
SELECT row_key, family, qualifier, version, value FROM imported"""

CELLSET_DAILY_SQL = f"""WITH {CELLSET_IMPORT_CTE}, {_to_daily("imported")}
SELECT team_id, day, total_msgs, unique_users, total_sentiment, latest_ts FROM stored_daily"""

LANDING_CTE = """
lparsed AS (
  SELECT file_name, line_no, line,
    CASE WHEN json_valid('[' || line || ']') AND json_type('[' || line || ']') = 'ARRAY'
              AND len(json_extract('[' || line || ']', '$[*]')) = json_array_length('[' || line || ']')
         THEN json_extract('[' || line || ']', '$[*]') END AS objs
  FROM landing_lines
),
lobjs AS (
  SELECT file_name, line_no, CAST(generate_subscripts(objs, 1) AS INTEGER) AS position, unnest(objs) AS obj
  FROM lparsed WHERE objs IS NOT NULL AND list_bool_and(list_transform(objs, lambda o: json_type(o) = 'OBJECT'))
)"""

EXTRACT_JSON_FIELD_SQL = f"""WITH {LANDING_CTE}
SELECT file_name, line_no, position,
  CASE WHEN json_type(obj, '$.text') = 'VARCHAR' THEN json_extract_string(obj, '$.text')
       WHEN json_type(obj, '$.text') = 'NULL' THEN NULL
       ELSE CAST(json_extract(obj, '$.text') AS VARCHAR) END AS value
FROM lobjs WHERE json_exists(obj, '$.text')"""

RECORD_MATCH_COUNTS_SQL = f"""WITH {LANDING_CTE},
per_file AS (SELECT file_name, count(*) AS lines FROM landing_lines GROUP BY file_name),
objs AS (SELECT file_name, count(*) AS objects, count(*) FILTER (WHERE json_exists(obj, '$.text')) AS matches
         FROM lobjs GROUP BY file_name)
SELECT p.file_name, p.lines, CAST(coalesce(o.objects, 0) AS BIGINT) AS objects,
       CAST(coalesce(o.matches, 0) AS BIGINT) AS matches
FROM per_file p LEFT JOIN objs o USING (file_name)"""

LANDING_FOLDER_STREAM_SQL = f"""WITH {LANDING_CTE},
typed AS (
  SELECT file_name, line_no, position, json_extract_string(obj, '$.channel') AS channel_name,
    json_extract_string(obj, '$.ts') AS raw_ts, json_extract_string(obj, '$.user') AS user_name,
    json_extract_string(obj, '$.text') AS text
  FROM lobjs
),
ided AS (
  SELECT *, CASE WHEN regexp_full_match(raw_ts, '[0-9]+(\\.[0-9]{{1,6}})?')
         THEN regexp_extract(raw_ts, '^([0-9]+)', 1) || '.' || rpad(regexp_extract(raw_ts, '\\.([0-9]+)$', 1), 6, '0') END AS msg_id
  FROM typed
),
ok AS (
  SELECT *, make_timestamp(try_cast(replace(msg_id, '.', '') AS BIGINT)) AS ts FROM ided
  WHERE msg_id IS NOT NULL AND user_name IS NOT NULL AND user_name <> ''
)
SELECT channel_name, msg_id, ts, CAST(ts AS DATE) AS day, user_name, text FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_name, msg_id ORDER BY file_name, line_no, position) AS rn FROM ok
) WHERE rn = 1"""

LEARNED_LEXICON_STORE_SQL = f"""WITH m AS ({MERGE_LEARNED_LEXICON_SQL})
SELECT term, score_sum, occurrences FROM m"""


UPSERT_CTE = f"""{CELL_SCAN_CTE},
puts AS (
  SELECT put_id, row_key, split_part("column", ':', 1) AS family,
         substr("column", strpos("column", ':') + 1) AS qualifier, version, value
  FROM kpi_puts WHERE strpos("column", ':') > 0
),
both_cells AS (
  SELECT row_key, family, qualifier, version, value, 0 AS is_put, CAST(NULL AS BIGINT) AS put_id FROM cells
  UNION ALL SELECT row_key, family, qualifier, version, value, 1, put_id FROM puts
),
upserted AS (
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY version DESC, is_put DESC, put_id DESC NULLS LAST) AS rn
    FROM both_cells) WHERE rn = 1
)"""

CELL_UPSERT_SQL = f"""WITH {UPSERT_CTE}
SELECT row_key, family, qualifier, version, value FROM upserted"""

KPI_STORE_SYNC_JOB_SQL = f"""WITH {UPSERT_CTE}, {_to_daily("upserted")}
SELECT team_id, day, total_msgs, unique_users, total_sentiment, latest_ts FROM stored_daily"""

DAILY_KPI_RECONCILE_SQL = f"""WITH {CELL_SCAN_CTE}, {_to_daily("cells")}, {SCORED_CTE},
computed AS (
  SELECT team_id, day, count(*) AS total_msgs, count(DISTINCT user_name) AS unique_users,
         CAST(sum(score) AS BIGINT) AS total_sentiment
  FROM scored GROUP BY team_id, day
),
pairs AS (
  SELECT coalesce(s.team_id, c.team_id) AS team_id, coalesce(s.day, c.day) AS day,
         s.day IS NOT NULL AS has_s, c.day IS NOT NULL AS has_c,
         s.total_msgs AS s_m, c.total_msgs AS c_m, s.unique_users AS s_u, c.unique_users AS c_u,
         s.total_sentiment AS s_s, c.total_sentiment AS c_s
  FROM stored_daily s FULL OUTER JOIN computed c
    ON s.team_id IS NOT DISTINCT FROM c.team_id AND s.day = c.day
),
long AS (
  SELECT team_id, day, has_s, has_c, 'total_msgs' AS metric, s_m AS stored, c_m AS computed FROM pairs
  UNION ALL SELECT team_id, day, has_s, has_c, 'unique_users', s_u, c_u FROM pairs
  UNION ALL SELECT team_id, day, has_s, has_c, 'total_sentiment', s_s, c_s FROM pairs
)
SELECT team_id, day, metric, stored, computed FROM long
WHERE NOT has_s OR NOT has_c OR stored IS DISTINCT FROM computed"""

DASHBOARD_REPORT_JOB_SQL = f"""WITH {CELLSET_IMPORT_CTE}, {_to_daily("imported")},
series AS (SELECT * FROM stored_daily WHERE total_msgs IS NOT NULL AND unique_users IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY day DESC) AS k,
         lag(total_msgs) OVER (PARTITION BY team_id ORDER BY day) AS prev_msgs
  FROM series
),
w AS (
  SELECT team_id, CAST(sum(unique_users) FILTER (WHERE k <= 7) AS BIGINT) AS this_week,
         CAST(sum(unique_users) FILTER (WHERE k > 7 AND k <= 14) AS BIGINT) AS last_week
  FROM r GROUP BY team_id
),
wc AS (SELECT *, CAST(round(CASE WHEN last_week <> 0 THEN (this_week - last_week) * 100.0 / last_week END) AS BIGINT) AS change_pct FROM w)
SELECT r.team_id, r.day, r.total_msgs, r.unique_users, strftime(r.latest_ts, '%d %b %Y, %-H:%M:%S') AS latest_text,
       round(CASE WHEN r.prev_msgs <> 0 THEN (r.total_msgs - r.prev_msgs) * 100.0 / r.prev_msgs END, 1) AS dod_pct,
       wc.this_week, wc.last_week, wc.change_pct,
       CASE WHEN wc.change_pct IS NULL THEN NULL WHEN wc.change_pct > 0 THEN 'up' ELSE 'down' END AS arrow
FROM r LEFT JOIN wc ON r.team_id IS NOT DISTINCT FROM wc.team_id WHERE r.k = 1"""

RESPONSE_TIME_BY_USER_SQL = f"""WITH r AS ({TIME_TO_RESPONSE_SQL}), {MESSAGES_CTE}
SELECT team_id, CAST(date_trunc('week', day) AS DATE) AS week_start, responder AS user_name, count(*) AS answered,
  quantile_cont(response_s, 0.5) AS p50_s, quantile_cont(response_s, 0.9) AS p90_s
FROM r JOIN messages USING (channel_id, msg_id) WHERE response_s IS NOT NULL GROUP BY ALL"""

LEARNED_TERM_CANDIDATES_SQL = f"""WITH m AS ({MERGE_LEARNED_LEXICON_SQL}),
kept AS (SELECT * FROM m WHERE occurrences >= 5),
pos AS (SELECT *, row_number() OVER (ORDER BY mean_score DESC, occurrences DESC, term) AS rank FROM kept),
neg AS (SELECT *, row_number() OVER (ORDER BY mean_score ASC, occurrences DESC, term) AS rank FROM kept)
SELECT 'positive' AS side, CAST(rank AS INTEGER) AS rank, term, mean_score, occurrences FROM pos WHERE rank <= 50
UNION ALL
SELECT 'negative', CAST(rank AS INTEGER), term, mean_score, occurrences FROM neg WHERE rank <= 50"""

SCORED_MESSAGE_SINK_SQL = f"""WITH {SCORED_CTE}
SELECT channel_id || '/' || msg_id AS row_key, 'sa' AS family, 'message' AS qualifier, coalesce(text, '') AS value FROM scored
UNION ALL SELECT channel_id || '/' || msg_id, 'sa', 'user', user_name FROM scored
UNION ALL SELECT channel_id || '/' || msg_id, 'sa', 'score', CAST(score AS VARCHAR) FROM scored"""


CHANNEL_HEATMAP_SQL = f"""WITH {MESSAGES_CTE}
SELECT channel_id, CAST(isodow(day) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS messages, count(DISTINCT user_name) AS users
FROM messages GROUP BY ALL"""

REACTION_LEADERS_SQL = f"""WITH {MESSAGES_CTE},
per_user AS (
  SELECT team_id, CAST(date_trunc('week', day) AS DATE) AS week_start, user_name, count(*) AS messages,
    CAST(sum(coalesce(list_sum(list_transform(reactions, lambda x: coalesce(x.count, 0))), 0)) AS BIGINT) AS reactions
  FROM messages GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team_id, week_start ORDER BY reactions DESC, messages DESC, user_name) AS rank
  FROM per_user
)
SELECT team_id, week_start, CAST(rank AS INTEGER) AS rank, user_name, reactions, messages FROM ranked WHERE rank <= 10"""

CHANNEL_TOPICS_SQL = f"""WITH {MESSAGES_CTE},
weeks AS (SELECT channel_id, msg_id, text, CAST(date_trunc('week', day) AS DATE) AS week_start FROM messages),
pieces AS (SELECT *, unnest(regexp_split_to_array(coalesce(text, ''), '{_WS}+')) AS token FROM weeks),
terms AS (
  SELECT DISTINCT channel_id, week_start, msg_id,
    translate(regexp_replace(token, '^[^\\p{{L}}\\p{{M}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{M}}\\p{{Nd}}]+$', '', 'g'),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
  FROM pieces WHERE NOT (starts_with(token, '<@') OR starts_with(token, 'http://') OR starts_with(token, 'https://'))
),
counts AS (SELECT channel_id, week_start, term, count(*) AS messages FROM terms WHERE term <> '' GROUP BY ALL),
weighed AS (
  SELECT *, round(messages * ln((SELECT count(*) FROM (SELECT DISTINCT channel_id, week_start FROM weeks))
                                / count(*) OVER (PARTITION BY term)), 6) AS score FROM counts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id, week_start ORDER BY score DESC, messages DESC, term) AS rank FROM weighed
)
SELECT channel_id, week_start, rank, term, messages, score FROM ranked WHERE rank <= 10"""

USER_RETENTION_SQL = f"""WITH {MESSAGES_CTE},
posts AS (
  SELECT DISTINCT team_id, coalesce(user_id, '') <> '' AS by_id,
    CASE WHEN coalesce(user_id, '') <> '' THEN user_id ELSE user_name END AS person,
    CAST(date_trunc('week', day) AS DATE) AS week FROM messages
),
joined AS (
  SELECT *, min(week) OVER (PARTITION BY team_id, by_id, person) AS cohort_week, max(week) OVER (PARTITION BY team_id) AS latest FROM posts
),
cohorts AS (
  SELECT team_id, cohort_week, latest, count(*) FILTER (WHERE week = cohort_week) AS cohort_size FROM joined GROUP BY ALL
),
sizes AS (SELECT *, unnest(range(0, (latest - cohort_week) // 7 + 1)) AS weeks_after FROM cohorts)
SELECT s.team_id, s.cohort_week, weeks_after, cohort_size, count(j.week) AS active, count(j.week) / cohort_size AS share
FROM sizes s LEFT JOIN joined j ON s.team_id IS NOT DISTINCT FROM j.team_id AND s.cohort_week = j.cohort_week
  AND j.week - j.cohort_week = 7 * weeks_after
GROUP BY s.team_id, s.cohort_week, weeks_after, cohort_size"""

CHANNEL_WINDOWS_SQL = f"""WITH {MESSAGES_CTE},
held AS (
  SELECT channel_id, user_name, ts, to_timestamp((epoch_us(ts) // 60000000 - unnest(range(10))) * 60)::TIMESTAMP AS window_start FROM messages
)
SELECT channel_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS messages,
  count(DISTINCT user_name) AS users, max(ts) AS latest_ts
FROM held GROUP BY channel_id, window_start"""

MEMBER_CATCHUP_SQL = f"""WITH r AS ({TIME_TO_RESPONSE_SQL}),
{EMOJI_SCORED_CTE},
imp AS (
  SELECT e.*, CAST(2 * coalesce(list_sum(list_transform(e.reactions, lambda x: coalesce(x.count, 0))), 0)
    + abs(e.score) + CASE WHEN r.response_s <= 300 THEN 3 ELSE 0 END AS BIGINT) AS importance
  FROM emoji_scored e JOIN r USING (channel_id, msg_id)
),
people AS (
  SELECT channel_id, user_id, arg_max(user_name, (ts, msg_id)) AS user_name, max((ts, msg_id)) AS seen, max(ts) AS last_ts
  FROM imp WHERE user_id <> '' GROUP BY ALL
),
missed AS (
  SELECT p.channel_id, p.user_id, i.msg_id, i.user_name, i.importance,
    coalesce(contains(i.text, '<@' || p.user_id || '>') OR contains(i.text, '<@' || p.user_id || '|'), false) AS called,
    row_number() OVER (PARTITION BY p.channel_id, p.user_id ORDER BY i.importance DESC, i.ts, i.msg_id) AS rank
  FROM people p JOIN imp i ON p.channel_id = i.channel_id AND (i.ts, i.msg_id) > p.seen
),
summed AS (
  SELECT channel_id, user_id, count(*) AS missed, count(*) FILTER (WHERE called) AS mentions,
    list({{'rank': CAST(rank AS INTEGER), 'msg_id': msg_id, 'user_name': user_name, 'importance': importance}} ORDER BY rank)
      FILTER (WHERE rank <= 5) AS top_missed
  FROM missed GROUP BY ALL
)
SELECT p.channel_id, p.user_id, p.user_name, p.last_ts, coalesce(missed, 0) AS missed, coalesce(mentions, 0) AS mentions,
  coalesce(top_missed, []) AS top_missed
FROM people p LEFT JOIN summed USING (channel_id, user_id)"""

REFERENCE_SQL: dict[str, str] = {
    "feed_messages": FEED_MESSAGES_SQL,
    "feed_rejects": FEED_REJECTS_SQL,
    "sentiment_score": SENTIMENT_SCORE_SQL,
    "daily_kpis": DAILY_KPIS_SQL,
    "daily_sentiment": DAILY_SENTIMENT_SQL,
    "user_sentiment": USER_SENTIMENT_SQL,
    "message_count": MESSAGE_COUNT_SQL,
    "messages_per_user": MESSAGES_PER_USER_SQL,
    "active_users": ACTIVE_USERS_SQL,
    "latest_message_time": LATEST_MESSAGE_TIME_SQL,
    "team_hourly_activity": TEAM_HOURLY_ACTIVITY_SQL,
    "reaction_counts": REACTION_COUNTS_SQL,
    "arrival_lateness": ARRIVAL_LATENESS_SQL,
    "lexicon_load": LEXICON_LOAD_SQL,
    "ingest_json": INGEST_JSON_SQL,
    "ingest_envelope": INGEST_ENVELOPE_SQL,
    "ingest_key_value": INGEST_KEY_VALUE_SQL,
    "ingest_quality_report": INGEST_QUALITY_REPORT_SQL,
    "message_day_key": MESSAGE_DAY_KEY_SQL,
    "channel_daily_kpis": CHANNEL_DAILY_KPIS_SQL,
    "weekly_active_users": WEEKLY_ACTIVE_USERS_SQL,
    "activity_metrics_union": ACTIVITY_METRICS_UNION_SQL,
    "unknown_terms": UNKNOWN_TERMS_SQL,
    "learn_lexicon": LEARN_LEXICON_SQL,
    "merge_learned_lexicon": MERGE_LEARNED_LEXICON_SQL,
    "lexicon_coverage": LEXICON_COVERAGE_SQL,
    "day_over_day": DAY_OVER_DAY_SQL,
    "latest_day_summary": LATEST_DAY_SUMMARY_SQL,
    "week_vs_week_series": WEEK_VS_WEEK_SERIES_SQL,
    "week_over_week_users": WEEK_OVER_WEEK_USERS_SQL,
    "sentiment_mtd_avg": SENTIMENT_MTD_AVG_SQL,
    "sentiment_wtd_avg": SENTIMENT_WTD_AVG_SQL,
    "last_n_days": LAST_N_DAYS_SQL,
    "sentiment_trend": SENTIMENT_TREND_SQL,
    "weekly_messages": WEEKLY_MESSAGES_SQL,
    "monthly_messages": MONTHLY_MESSAGES_SQL,
    "time_to_response": TIME_TO_RESPONSE_SQL,
    "channel_response_summary": CHANNEL_RESPONSE_SUMMARY_SQL,
    "artefact_gallery": ARTEFACT_GALLERY_SQL,
    "sentiment_score_emoji": SENTIMENT_SCORE_EMOJI_SQL,
    "important_messages": IMPORTANT_MESSAGES_SQL,
    "message_timeline": MESSAGE_TIMELINE_SQL,
    "history_messages": HISTORY_MESSAGES_SQL,
    "history_named_messages": HISTORY_NAMED_MESSAGES_SQL,
    "history_feed_reconcile": HISTORY_FEED_RECONCILE_SQL,
    "history_backfill_job": HISTORY_BACKFILL_JOB_SQL,
    "message_archive_job": MESSAGE_ARCHIVE_JOB_SQL,
    "landing_folder_stream": LANDING_FOLDER_STREAM_SQL,
    "learned_lexicon_store": LEARNED_LEXICON_STORE_SQL,
    "daily_kpi_merge": DAILY_KPIS_SQL,
    "daily_kpi_reconcile": DAILY_KPI_RECONCILE_SQL,
    "dashboard_report_job": DASHBOARD_REPORT_JOB_SQL,
    "learned_term_candidates": LEARNED_TERM_CANDIDATES_SQL,
    "response_time_by_user": RESPONSE_TIME_BY_USER_SQL,
    "channel_topics": CHANNEL_TOPICS_SQL,
    "member_catchup_job": MEMBER_CATCHUP_SQL,
    "user_retention": USER_RETENTION_SQL,
    "channel_heatmap": CHANNEL_HEATMAP_SQL,
    "reaction_leaders": REACTION_LEADERS_SQL,
    # The streams replay the whole table: every message is on time for its windows.
    "sentiment_stream_job": SCORED_MESSAGES_SQL,
    "daily_kpi_stream_job": DAILY_KPIS_SQL,
    "learned_lexicon_stream_job": MERGE_LEARNED_LEXICON_SQL,
    "stream_activity": STREAM_ACTIVITY_SQL,
    "activity_stream_job": STREAM_ACTIVITY_SQL,
    "sliding_message_count": SLIDING_MESSAGE_COUNT_SQL,
    "sliding_user_counts": SLIDING_USER_COUNTS_SQL,
    "sliding_active_users": SLIDING_ACTIVE_USERS_SQL,
    "sliding_latest_time": SLIDING_LATEST_TIME_SQL,
}
