"""Reference SQL (DuckDB) of the named queries, written from their definitions, for tests.

The landed tables are views named ``run_log``, ``topics``, ``search_responses``,
``video_responses`` and ``channel_responses``. Each constant computes what the query of the same
name in ``catalog`` returns; the mart queries compute the mart in closed form (one pass over
all runs), independently of the run-by-run jobs the Spark queries execute.
"""

from __future__ import annotations


def _ts(x: str) -> str:
    """'YYYY-MM-DDTHH:MM:SS[.f{1,9}]Z' with a real date and time to a UTC timestamp, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?Z')"
        f" AND substr({x}, 12, 2) < '24'"
        f" THEN TRY_CAST(replace(substr({x}, 1, 19), 'T', ' ') AS TIMESTAMP)"
        f" + to_microseconds(CAST(substr(rpad(coalesce(nullif(regexp_extract({x}, '\\.([0-9]+)Z', 1), ''), '0'), 9, '0'), 1, 6) AS BIGINT))"
        f" END)"
    )


def _num(x: str) -> str:
    """Digits-only text to BIGINT, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def _dur_secs(x: str) -> str:
    ok = (
        f"regexp_full_match({x}, 'P([0-9]+W)?([0-9]+D)?(T([0-9]+H)?([0-9]+M)?([0-9]+S)?)?')"
        f" AND regexp_matches({x}, '[0-9]') AND NOT regexp_matches({x}, 'T$')"
    )

    def part(unit: str) -> str:
        return f"coalesce(TRY_CAST(regexp_extract({x}, '([0-9]+){unit}', 1) AS BIGINT), 0)"

    total = f"({part('W')} * 604800 + {part('D')} * 86400 + {part('H')} * 3600 + {part('M')} * 60 + {part('S')})"
    return f"(CASE WHEN {ok} THEN {total} END)"


def _utc(x: str) -> str:
    return f"timezone('UTC', {x})"


BASE = f"""
sr AS (SELECT DISTINCT ON (response_id) * FROM search_responses),
vr AS (SELECT DISTINCT ON (response_id) * FROM video_responses),
cr AS (SELECT DISTINCT ON (response_id) * FROM channel_responses),
topic_texts AS (SELECT DISTINCT query FROM topics WHERE query IS NOT NULL),
all_hits AS (
  SELECT response_id, CAST(rank AS INTEGER) AS rank, batch_id, query, requested_at, type, event_type,
         it['id']['kind'] AS kind, it['id']['videoId'] AS video_id, it['snippet']['channelId'] AS channel_id,
         {_ts("it['snippet']['publishedAt']")} AS published_at
  FROM (SELECT *, unnest(items) AS it, generate_subscripts(items, 1) AS rank FROM sr WHERE items IS NOT NULL AND len(items) > 0)
),
chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, query ORDER BY requested_at DESC, response_id DESC) AS rn FROM sr
  ) WHERE rn = 1
),
in_scope AS (
  SELECT * FROM chosen WHERE type = 'video' AND event_type = 'completed' AND query IN (SELECT query FROM topic_texts)
),
scope_hits AS (
  SELECT h.response_id, h.rank, h.batch_id, h.query, h.video_id, h.channel_id, h.published_at
  FROM all_hits h WHERE h.response_id IN (SELECT response_id FROM in_scope) AND h.kind = 'video' AND h.video_id IS NOT NULL
),
search_batches AS (SELECT DISTINCT batch_id FROM search_responses),
wm AS (
  SELECT b.batch_id, date_trunc('second', max({_utc('r.start_date')})) AS watermark
  FROM search_batches b LEFT JOIN run_log r ON r.run_id < b.batch_id GROUP BY b.batch_id
),
after_wm AS (
  SELECT h.*, w.watermark FROM scope_hits h LEFT JOIN wm w USING (batch_id)
  WHERE w.watermark IS NULL OR (h.published_at IS NOT NULL AND date_trunc('second', h.published_at) >= w.watermark)
),
top_hits AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY batch_id, query ORDER BY rank) AS INTEGER) AS new_rank FROM after_wm
  ) WHERE new_rank <= 5
),
ch_decide AS (
  SELECT batch_id, id AS channel_id, {_num("statistics['subscriberCount']")} AS subscriber_count FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, id ORDER BY fetched_at DESC, response_id DESC) AS rn FROM cr
  ) WHERE rn = 1
),
gated AS (
  SELECT t.response_id, t.rank, t.batch_id, t.query, t.video_id, t.channel_id, c.subscriber_count
  FROM top_hits t JOIN ch_decide c ON c.batch_id = t.batch_id AND c.channel_id = t.channel_id
  WHERE c.subscriber_count >= 1000
),
pairs AS (SELECT DISTINCT batch_id, query, video_id FROM gated),
wanted AS (SELECT batch_id, video_id, count(DISTINCT query) AS topics FROM gated GROUP BY batch_id, video_id),
vflat AS (
  SELECT response_id, batch_id, fetched_at, id AS video_id, snippet['title'] AS video_title,
         substr(snippet['description'], 1, 250) AS video_description,
         snippet['defaultAudioLanguage'] AS default_audio_language,
         {_ts("snippet['publishedAt']")} AS published_at, snippet['channelId'] AS channel_id,
         {_num("statistics['viewCount']")} AS viewcount, {_num("statistics['likeCount']")} AS likecount,
         CASE WHEN statistics['commentCount'] IS NULL THEN 0 ELSE {_num("statistics['commentCount']")} END AS commentcount,
         to_seconds({_dur_secs("contentDetails['duration']")}) AS video_duration,
         {_dur_secs("contentDetails['duration']")} AS duration_seconds,
         snippet['tags'] AS tags,
         CASE
           WHEN id IS NULL THEN 'missing_id'
           WHEN snippet['title'] IS NULL OR snippet['channelId'] IS NULL OR statistics IS NULL
                OR statistics['viewCount'] IS NULL OR statistics['likeCount'] IS NULL THEN 'missing_field'
           WHEN (statistics['viewCount'] IS NOT NULL AND {_num("statistics['viewCount']")} IS NULL)
                OR (statistics['likeCount'] IS NOT NULL AND {_num("statistics['likeCount']")} IS NULL)
                OR (statistics['commentCount'] IS NOT NULL AND {_num("statistics['commentCount']")} IS NULL) THEN 'bad_counter'
           WHEN {_dur_secs("contentDetails['duration']")} IS NULL THEN 'bad_duration'
           WHEN {_ts("snippet['publishedAt']")} IS NULL THEN 'bad_timestamp'
         END AS reason
  FROM vr
),
cflat AS (
  SELECT response_id, batch_id, fetched_at, id AS channel_id, snippet['title'] AS channel_title,
         snippet['description'] AS channel_description,
         {_num("statistics['subscriberCount']")} AS subscriber_count, {_num("statistics['videoCount']")} AS video_count,
         {_ts("snippet['publishedAt']")} AS published_at,
         CASE
           WHEN id IS NULL THEN 'missing_id'
           WHEN snippet['title'] IS NULL OR statistics IS NULL OR statistics['subscriberCount'] IS NULL
                OR statistics['videoCount'] IS NULL THEN 'missing_field'
           WHEN {_num("statistics['subscriberCount']")} IS NULL OR {_num("statistics['videoCount']")} IS NULL THEN 'bad_counter'
           WHEN {_ts("snippet['publishedAt']")} IS NULL THEN 'bad_timestamp'
         END AS reason
  FROM cr
),
stage_videos AS (
  SELECT batch_id, video_id, video_title, video_description, default_audio_language, published_at, channel_id,
         viewcount, likecount, commentcount, video_duration, tags
  FROM (
    SELECT v.*, row_number() OVER (PARTITION BY v.batch_id, v.video_id ORDER BY v.fetched_at DESC, v.response_id DESC) AS rn
    FROM vflat v WHERE v.reason IS NULL AND (v.batch_id, v.video_id) IN (SELECT (batch_id, video_id) FROM wanted)
  ) WHERE rn = 1
),
stage_channels AS (
  SELECT batch_id, channel_id, channel_title, channel_description, subscriber_count, video_count, published_at
  FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.batch_id, c.channel_id ORDER BY c.fetched_at DESC, c.response_id DESC) AS rn
    FROM cflat c WHERE c.reason IS NULL
      AND (c.batch_id, c.channel_id) IN (SELECT DISTINCT (batch_id, channel_id) FROM stage_videos)
  ) WHERE rn = 1
),
rejects AS (
  SELECT 'videos' AS source, response_id, batch_id, video_id AS id, reason FROM vflat WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'channels', response_id, batch_id, channel_id, reason FROM cflat WHERE reason IS NOT NULL
),
landed_batches AS (
  SELECT batch_id FROM search_responses UNION SELECT batch_id FROM video_responses UNION SELECT batch_id FROM channel_responses
)
"""

MART = """
dim_channel AS (
  SELECT channel_id, channel_title, channel_description, batch_id AS last_batch FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY batch_id DESC) AS rn FROM stage_channels) WHERE rn = 1
),
day_rows AS (
  SELECT batch_id, 0 AS grp, CAST(published_at AS DATE) AS date FROM stage_channels WHERE published_at IS NOT NULL
  UNION ALL
  SELECT batch_id, 1 AS grp, CAST(published_at AS DATE) AS date FROM stage_videos WHERE published_at IS NOT NULL
),
day_first AS (
  SELECT date, min(batch_id) AS b FROM day_rows GROUP BY date
),
day_grp AS (
  SELECT f.date, f.b, min(r.grp) AS grp FROM day_first f JOIN day_rows r ON r.date = f.date AND r.batch_id = f.b GROUP BY f.date, f.b
),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY b, grp, date) AS INTEGER) AS date_id, date,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day, b AS added_batch,
         grp
  FROM day_grp
),
lang_first AS (SELECT default_audio_language, min(batch_id) AS b FROM stage_videos GROUP BY default_audio_language),
dim_language AS (
  SELECT CAST(row_number() OVER (ORDER BY b, default_audio_language NULLS FIRST) AS INTEGER) AS lang_id, default_audio_language,
         b AS added_batch
  FROM lang_first
),
query_first AS (SELECT query AS query_text, min(batch_id) AS b FROM pairs GROUP BY query),
dim_query AS (
  SELECT CAST(row_number() OVER (ORDER BY b, query_text) AS INTEGER) AS query_id, query_text, b AS added_batch FROM query_first
),
earliest_video AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY batch_id) AS rn FROM stage_videos) WHERE rn = 1
),
dim_video AS (
  SELECT e.video_id, e.video_title, e.video_description, l.lang_id, e.video_duration, e.tags, e.batch_id AS added_batch
  FROM earliest_video e LEFT JOIN dim_language l ON l.default_audio_language IS NOT DISTINCT FROM e.default_audio_language
),
pair_first AS (SELECT query, video_id, min(batch_id) AS b FROM pairs GROUP BY query, video_id),
dim_video_query AS (
  SELECT p.video_id, q.query_id, greatest(p.b, v.added_batch) AS added_batch
  FROM pair_first p JOIN dim_query q ON q.query_text = p.query JOIN dim_video v ON v.video_id = p.video_id
),
channel_first AS (SELECT channel_id, min(batch_id) AS b FROM stage_channels GROUP BY channel_id),
fact_video_stat AS (
  SELECT e.video_id, e.channel_id, d.date_id, e.viewcount, e.likecount, e.commentcount, current_date AS created_at,
         greatest(e.batch_id, c.b) AS added_batch
  FROM earliest_video e JOIN channel_first c ON c.channel_id = e.channel_id
  JOIN dim_date d ON d.date = CAST(e.published_at AS DATE)
),
earliest_channel AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY batch_id) AS rn FROM stage_channels) WHERE rn = 1
),
fact_channel_stat AS (
  SELECT e.channel_id, d.date_id, e.subscriber_count, e.video_count, current_date AS created_at, e.batch_id AS added_batch
  FROM earliest_channel e LEFT JOIN dim_date d ON d.date = CAST(e.published_at AS DATE)
)
"""


def _q(body: str, mart: bool = False) -> str:
    return "WITH " + BASE + ("," + MART if mart else "") + body


TOPIC_LIST = "SELECT DISTINCT query FROM topics WHERE query IS NOT NULL"

SEARCH_HITS_FLATTEN = _q(
    "SELECT response_id, rank, batch_id, query, timezone('UTC', requested_at) AS requested_at, type, event_type, kind, video_id,"
    " channel_id, published_at FROM all_hits"
)

SEARCH_SCOPE_FILTER = _q("SELECT * FROM scope_hits")

RUN_WATERMARK = _q("SELECT batch_id, watermark, strftime(watermark, '%Y-%m-%dT%H:%M:%SZ') AS watermark_text FROM wm")

PUBLISHED_AFTER_FILTER = _q("SELECT * FROM after_wm")

TOP_HITS_PER_TOPIC = _q(
    "SELECT response_id, rank, new_rank, batch_id, query, video_id, channel_id, published_at FROM top_hits"
)

SUBSCRIBER_GATE = _q("SELECT * FROM gated")

QUERY_PAIRS_EXPLODE = _q("SELECT * FROM pairs")

DISTINCT_VIDEO_IDS = _q("SELECT * FROM wanted")

VIDEOS_BY_TOPIC = _q(
    """
SELECT a.batch_id, a.query,
       coalesce((SELECT list(video_id ORDER BY r, video_id) FROM (
                   SELECT video_id, min(rank) AS r FROM gated g WHERE g.batch_id = a.batch_id AND g.query = a.query GROUP BY video_id)),
                CAST([] AS VARCHAR[])) AS video_ids
FROM in_scope a
"""
)

TOPIC_BATCH_SUMMARY = _q(
    """
SELECT a.batch_id, a.query,
  (SELECT count(*) FROM scope_hits h WHERE h.batch_id = a.batch_id AND h.query = a.query) AS in_scope,
  (SELECT count(*) FROM after_wm h WHERE h.batch_id = a.batch_id AND h.query = a.query) AS after_watermark,
  (SELECT count(*) FROM top_hits h WHERE h.batch_id = a.batch_id AND h.query = a.query) AS top,
  (SELECT count(*) FROM gated h WHERE h.batch_id = a.batch_id AND h.query = a.query) AS gated,
  (SELECT count(DISTINCT channel_id) FROM gated h WHERE h.batch_id = a.batch_id AND h.query = a.query) AS channels
FROM in_scope a
"""
)

GATE_PASS_RATE = _q(
    """
SELECT t.query, t.n AS top, coalesce(g.n, 0) AS gated, coalesce(g.n, 0) / t.n AS pass_rate
FROM (SELECT query, count(*) AS n FROM top_hits GROUP BY query) t
LEFT JOIN (SELECT query, count(*) AS n FROM gated GROUP BY query) g USING (query)
"""
)

LATE_HITS_REPORT = _q(
    """
SELECT h.batch_id,
  count(*) FILTER (WHERE w.watermark IS NOT NULL AND h.published_at IS NOT NULL AND date_trunc('second', h.published_at) < w.watermark) AS late,
  count(*) FILTER (WHERE w.watermark IS NOT NULL AND h.published_at IS NULL) AS unreadable,
  count(*) FILTER (WHERE w.watermark IS NULL OR (h.published_at IS NOT NULL AND date_trunc('second', h.published_at) >= w.watermark)) AS kept
FROM scope_hits h LEFT JOIN wm w USING (batch_id) GROUP BY h.batch_id
"""
)

RANK_HISTORY = _q(
    """
SELECT query, video_id, batch_id, rank,
       lag(rank) OVER (PARTITION BY query, video_id ORDER BY batch_id) AS prev_rank
FROM (SELECT query, video_id, batch_id, min(rank) AS rank FROM scope_hits GROUP BY query, video_id, batch_id)
"""
)

TOPIC_OVERLAP = _q(
    """
, links AS (SELECT DISTINCT query, video_id FROM pairs),
sizes AS (SELECT query, count(*) AS n FROM links GROUP BY query)
SELECT a.query AS query_a, b.query AS query_b, count(*) AS shared,
       count(*) / (any_value(sa.n) + any_value(sb.n) - count(*)) AS jaccard
FROM links a JOIN links b ON a.video_id = b.video_id AND a.query < b.query
JOIN sizes sa ON sa.query = a.query JOIN sizes sb ON sb.query = b.query
GROUP BY a.query, b.query
"""
)

APPROX_DISTINCT_CHANNELS_PER_TOPIC = _q("SELECT query, count(DISTINCT channel_id) AS channels, count(*) AS hits FROM scope_hits GROUP BY query")

APPROX_DISTINCT_VIDEOS_PER_BATCH = _q("SELECT batch_id, count(DISTINCT video_id) AS videos FROM scope_hits GROUP BY batch_id")

APPROX_TOP_CHANNELS_BY_HITS = _q(
    """
SELECT channel_id, count(*) AS hits FROM scope_hits WHERE channel_id IS NOT NULL GROUP BY channel_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM scope_hits)
"""
)

VIDEOS_FLATTEN = _q(
    "SELECT response_id, batch_id, timezone('UTC', fetched_at) AS fetched_at, video_id, video_title, video_description,"
    " default_audio_language, published_at,"
    " channel_id, viewcount, likecount, commentcount, video_duration, tags FROM vflat"
)

CHANNELS_FLATTEN = _q(
    "SELECT response_id, batch_id, timezone('UTC', fetched_at) AS fetched_at, channel_id, channel_title, channel_description,"
    " subscriber_count, video_count,"
    " published_at FROM cflat"
)

STAGING_REJECTS = _q("SELECT * FROM rejects")

REJECT_COUNTS_BY_REASON = _q("SELECT batch_id, source, reason, count(*) AS rows FROM rejects GROUP BY batch_id, source, reason")

DESCRIPTION_TRUNCATE = _q(
    "SELECT response_id, substr(snippet['description'], 1, 250) AS description,"
    " CAST(length(snippet['description']) AS INTEGER) AS original_chars FROM vr"
)

COUNTER_CAST = _q(
    f"SELECT response_id, {_num("statistics['viewCount']")} AS viewcount, {_num("statistics['likeCount']")} AS likecount,"
    f" {_num("statistics['commentCount']")} AS commentcount FROM vr"
)

DURATION_PARSE = _q(
    "SELECT response_id, contentDetails['duration'] AS duration_text, video_duration, duration_seconds AS seconds"
    " FROM vr JOIN vflat USING (response_id)"
)

TIMESTAMP_CONVERT = _q(
    f"""
SELECT 'videos' AS source, response_id, snippet['publishedAt'] AS published_text, {_ts("snippet['publishedAt']")} AS published_at,
       strftime({_ts("snippet['publishedAt']")}, '%Y-%m-%dT%H:%M:%SZ') AS published_second_text FROM vr
UNION ALL
SELECT 'channels', response_id, snippet['publishedAt'], {_ts("snippet['publishedAt']")},
       strftime({_ts("snippet['publishedAt']")}, '%Y-%m-%dT%H:%M:%SZ') FROM cr
"""
)

TAGS_ARRAY = _q(
    """
SELECT response_id, snippet['tags'] AS tags,
       CASE WHEN snippet['tags'] IS NULL THEN 'missing' WHEN len(snippet['tags']) = 0 THEN 'empty' ELSE 'present' END AS tags_state,
       CAST(len(snippet['tags']) AS INTEGER) AS tag_count
FROM vr
"""
)

OPTIONAL_FIELD_DEFAULTS = _q(
    "SELECT v.response_id, v.default_audio_language, v.commentcount, v.tags FROM vflat v"
)

STAGE_VIDEOS = _q("SELECT * FROM stage_videos")

STAGE_CHANNELS = _q("SELECT * FROM stage_channels")

DISTINCT_CHANNEL_IDS = _q("SELECT batch_id, channel_id, count(*) AS videos FROM stage_videos GROUP BY batch_id, channel_id")

DETAILS_BY_ID = _q(
    """
SELECT w.batch_id, w.video_id, coalesce(n, 0) > 0 AS found, coalesce(n, 0) AS rows
FROM wanted w LEFT JOIN (SELECT batch_id, id AS video_id, count(DISTINCT response_id) AS n FROM video_responses GROUP BY 1, 2) d
  USING (batch_id, video_id)
"""
)

DUPLICATE_RESPONSES = """
SELECT * FROM (
  SELECT 'search' AS source, batch_id, query AS natural_key, count(*) AS landed_rows, count(DISTINCT response_id) AS distinct_responses,
         count(*) - count(DISTINCT response_id) AS identical_copies
  FROM search_responses WHERE query IS NOT NULL GROUP BY batch_id, query
  UNION ALL
  SELECT 'videos', batch_id, id, count(*), count(DISTINCT response_id), count(*) - count(DISTINCT response_id)
  FROM video_responses WHERE id IS NOT NULL GROUP BY batch_id, id
  UNION ALL
  SELECT 'channels', batch_id, id, count(*), count(DISTINCT response_id), count(*) - count(DISTINCT response_id)
  FROM channel_responses WHERE id IS NOT NULL GROUP BY batch_id, id
) WHERE landed_rows > 1
"""

_SNAP_V = """
, vsnap AS (
  SELECT video_id, batch_id, fetched_at, viewcount, likecount, commentcount FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, batch_id ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM vflat WHERE reason IS NULL) WHERE rn = 1
),
growth AS (
  SELECT * FROM (
    SELECT video_id, batch_id, lag(batch_id) OVER w AS prev_batch_id, viewcount - lag(viewcount) OVER w AS view_gain,
           (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 3.6e9 AS hours
    FROM vsnap WINDOW w AS (PARTITION BY video_id ORDER BY batch_id)
  ) WHERE prev_batch_id IS NOT NULL
)
"""


def _with_extra(extra: str, body: str, mart: bool = False) -> str:
    return "WITH " + BASE + ("," + MART if mart else "") + extra + body


VIDEO_STAT_SNAPSHOTS = _with_extra(
    _SNAP_V,
    "SELECT video_id, batch_id, timezone('UTC', fetched_at) AS fetched_at, viewcount, likecount, commentcount FROM vsnap",
)

CHANNEL_STAT_SNAPSHOTS = _q(
    """
SELECT channel_id, batch_id, timezone('UTC', fetched_at) AS fetched_at, subscriber_count, video_count FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id, batch_id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM cflat WHERE reason IS NULL) WHERE rn = 1
"""
)

VIDEO_VIEW_GROWTH = _with_extra(_SNAP_V, "SELECT * FROM growth")

TRENDING_VIDEOS_PER_BATCH = _with_extra(
    _SNAP_V,
    """
SELECT batch_id, CAST(position AS INTEGER) AS position, video_id, view_gain FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY view_gain DESC, video_id) AS position FROM growth
) WHERE position <= 10
""",
)

CHANNEL_SPLIT = _q(
    """
SELECT s.batch_id, s.channel_id,
  CASE WHEN EXISTS (SELECT 1 FROM stage_channels e WHERE e.channel_id = s.channel_id AND e.batch_id < s.batch_id)
       THEN 'existing' ELSE 'new' END AS status
FROM stage_channels s
"""
)

LATEST_CHANNEL_RECORD = _q(
    """
SELECT channel_id, batch_id, channel_title, channel_description, subscriber_count, video_count, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY batch_id DESC) AS rn FROM stage_channels) WHERE rn = 1
"""
)

EARLIEST_VIDEO_RECORD = _q(
    """
SELECT video_id, batch_id, video_title, default_audio_language, channel_id, published_at, viewcount, likecount, commentcount FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY batch_id) AS rn FROM stage_videos) WHERE rn = 1
"""
)

FIRST_SEEN_VIDEOS_PER_BATCH = _q("SELECT min(batch_id) AS batch_id, video_id FROM stage_videos GROUP BY video_id")

ABSENT_ROWS = _q("SELECT min(batch_id) AS batch_id, query, video_id FROM pairs GROUP BY query, video_id")

DATE_PARTS = _q(
    """
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day FROM (
  SELECT DISTINCT CAST(published_at AS DATE) AS date FROM (
    SELECT published_at FROM stage_videos UNION ALL SELECT published_at FROM stage_channels) WHERE published_at IS NOT NULL)
"""
)

DISTINCT_LANGUAGES = _q("SELECT default_audio_language, count(DISTINCT video_id) AS videos FROM stage_videos GROUP BY default_audio_language")

DISTINCT_TOPIC_TEXTS = _q("SELECT query, min(batch_id) AS first_batch, count(DISTINCT video_id) AS videos FROM pairs GROUP BY query")

SURROGATE_KEYS = _q("SELECT default_audio_language, lang_id, added_batch FROM dim_language", mart=True)

CHANNEL_TITLE_HISTORY = _q(
    """
, flagged AS (
  SELECT channel_id, batch_id, channel_title, channel_description,
    CASE WHEN lag(batch_id) OVER w IS NULL THEN 1
         WHEN channel_title IS NOT DISTINCT FROM lag(channel_title) OVER w
              AND channel_description IS NOT DISTINCT FROM lag(channel_description) OVER w THEN 0 ELSE 1 END AS starts
  FROM stage_channels WINDOW w AS (PARTITION BY channel_id ORDER BY batch_id)
),
versions AS (
  SELECT channel_id, batch_id AS valid_from_batch, channel_title, channel_description,
         lead(batch_id) OVER (PARTITION BY channel_id ORDER BY batch_id) AS next_from
  FROM flagged WHERE starts = 1
)
SELECT channel_id, valid_from_batch,
       (SELECT max(batch_id) FROM landed_batches l WHERE l.batch_id < v.next_from) AS valid_to_batch,
       channel_title, channel_description, next_from IS NULL AS is_current
FROM versions v
"""
)

CHANNEL_REACH = _q(
    """
SELECT v.channel_id, count(DISTINCT v.video_id) AS videos,
  (SELECT count(DISTINCT p.query) FROM pairs p WHERE p.video_id IN (SELECT video_id FROM stage_videos s WHERE s.channel_id = v.channel_id)) AS topics,
  count(DISTINCT v.batch_id) AS runs,
  (SELECT subscriber_count FROM stage_channels c WHERE c.channel_id = v.channel_id ORDER BY batch_id DESC LIMIT 1) AS subscriber_count
FROM stage_videos v GROUP BY v.channel_id
"""
)

LOAD_DIM_CHANNEL = _q("SELECT channel_id, channel_title, channel_description FROM dim_channel", mart=True)

LOAD_DIM_DATE = _q("SELECT date_id, date, year, month, day FROM dim_date", mart=True)

LOAD_DIM_LANGUAGE = _q("SELECT lang_id, default_audio_language FROM dim_language", mart=True)

LOAD_DIM_QUERY = _q("SELECT query_id, query_text FROM dim_query", mart=True)

LOAD_DIM_VIDEO = _q("SELECT video_id, video_title, video_description, lang_id, video_duration, tags FROM dim_video", mart=True)

LOAD_BRIDGE_VIDEO_QUERY = _q("SELECT video_id, query_id FROM dim_video_query", mart=True)

LOAD_FACT_VIDEO_STAT = _q(
    "SELECT video_id, channel_id, date_id, viewcount, likecount, commentcount, created_at FROM fact_video_stat", mart=True
)

LOAD_FACT_CHANNEL_STAT = _q(
    "SELECT channel_id, date_id, subscriber_count, video_count, created_at FROM fact_channel_stat", mart=True
)

REPLACE_CHANNEL_STAT = _q(
    """
SELECT l.channel_id, d.date_id, l.subscriber_count, l.video_count, current_date AS created_at
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY batch_id DESC) AS rn FROM stage_channels) WHERE rn = 1) l
LEFT JOIN dim_date d ON d.date = CAST(l.published_at AS DATE)
""",
    mart=True,
)

LANGUAGE_LOOKUP = _q(
    """
SELECT s.batch_id, s.video_id, s.default_audio_language, l.lang_id
FROM stage_videos s LEFT JOIN dim_language l ON l.default_audio_language IS NOT DISTINCT FROM s.default_audio_language
""",
    mart=True,
)

QUERY_KEY_LOOKUP = _q("SELECT p.batch_id, p.query, p.video_id, q.query_id FROM pairs p JOIN dim_query q ON q.query_text = p.query", mart=True)

VIDEO_DATE_LOOKUP = _q(
    """
SELECT s.batch_id, s.video_id, d.date, d.date_id FROM stage_videos s JOIN dim_date d ON d.date = CAST(s.published_at AS DATE)
""",
    mart=True,
)

CHANNEL_DATE_LOOKUP = _q(
    """
SELECT s.batch_id, s.channel_id, CAST(s.published_at AS DATE) AS date, d.date_id
FROM stage_channels s LEFT JOIN dim_date d ON d.date = CAST(s.published_at AS DATE)
""",
    mart=True,
)

MART_VIEWS_BY_TOPIC_YEAR = _q(
    """
SELECT q.query_text, d.year, count(DISTINCT f.video_id) AS videos, CAST(sum(f.viewcount) AS BIGINT) AS total_views
FROM dim_video_query b JOIN dim_query q USING (query_id) JOIN fact_video_stat f USING (video_id) JOIN dim_date d USING (date_id)
GROUP BY q.query_text, d.year
""",
    mart=True,
)

TAG_COUNTS_PER_TOPIC = _q(
    """
SELECT q.query_text, t.tag, count(DISTINCT t.video_id) AS videos
FROM (SELECT video_id, unnest(tags) AS tag FROM dim_video) t JOIN dim_video_query b USING (video_id) JOIN dim_query q USING (query_id)
GROUP BY q.query_text, t.tag
""",
    mart=True,
)

LANGUAGE_MIX_PER_TOPIC = _q(
    """
, per AS (
  SELECT q.query_text, l.default_audio_language, count(DISTINCT v.video_id) AS videos
  FROM dim_video_query b JOIN dim_query q USING (query_id) JOIN dim_video v USING (video_id) LEFT JOIN dim_language l USING (lang_id)
  GROUP BY q.query_text, l.default_audio_language
)
SELECT query_text, default_audio_language, videos, videos / sum(videos) OVER (PARTITION BY query_text) AS share FROM per
""",
    mart=True,
)

DURATION_BANDS = _q(
    """
SELECT CASE WHEN s < 60 THEN 'under_1m' WHEN s < 240 THEN '1m_4m' WHEN s < 1200 THEN '4m_20m' WHEN s < 3600 THEN '20m_60m'
            ELSE '60m_plus' END AS band,
       count(*) AS videos, sum(s) / 3600.0 AS total_hours
FROM (SELECT epoch(video_duration) AS s FROM dim_video WHERE video_duration IS NOT NULL) GROUP BY band
""",
    mart=True,
)

CONSTRAINT_VIOLATIONS = None  # checked by its own test: the rules are data, not one statement

MART_REBUILD_FROM_HISTORY = _q(
    """
SELECT f.video_id, v.video_title, l.default_audio_language, c.channel_title, d.date, f.viewcount, f.likecount, f.commentcount,
       (SELECT count(*) FROM dim_video_query b WHERE b.video_id = f.video_id) AS topics
FROM fact_video_stat f LEFT JOIN dim_video v USING (video_id) LEFT JOIN dim_language l USING (lang_id)
LEFT JOIN dim_channel c USING (channel_id) LEFT JOIN dim_date d USING (date_id)
""",
    mart=True,
)

EXTRACT_TO_STAGING = _q(
    """
SELECT b.batch_id,
  (SELECT count(*) FROM stage_videos s WHERE s.batch_id = b.batch_id) AS videos,
  (SELECT count(*) FROM stage_channels s WHERE s.batch_id = b.batch_id) AS channels,
  (SELECT count(*) FROM pairs s WHERE s.batch_id = b.batch_id) AS pairs,
  (SELECT count(*) FROM rejects s WHERE s.batch_id = b.batch_id) AS rejected
FROM landed_batches b
"""
)

MART_REFRESH = _q(
    """
, chv AS (
  SELECT channel_id, batch_id,
         lag(batch_id) OVER w IS NULL AS inserted,
         lag(batch_id) OVER w IS NOT NULL AND NOT (channel_title IS NOT DISTINCT FROM lag(channel_title) OVER w
                                                   AND channel_description IS NOT DISTINCT FROM lag(channel_description) OVER w) AS updated
  FROM stage_channels WINDOW w AS (PARTITION BY channel_id ORDER BY batch_id)
),
added AS (
  SELECT 'dim_channel' AS table_name, batch_id, count(*) FILTER (WHERE inserted) AS inserted, count(*) FILTER (WHERE updated) AS updated
  FROM chv GROUP BY batch_id
  UNION ALL SELECT 'dim_date', added_batch, count(*), 0 FROM dim_date GROUP BY added_batch
  UNION ALL SELECT 'dim_language', added_batch, count(*), 0 FROM dim_language GROUP BY added_batch
  UNION ALL SELECT 'dim_query', added_batch, count(*), 0 FROM dim_query GROUP BY added_batch
  UNION ALL SELECT 'dim_video', added_batch, count(*), 0 FROM dim_video GROUP BY added_batch
  UNION ALL SELECT 'dim_video_query', added_batch, count(*), 0 FROM dim_video_query GROUP BY added_batch
  UNION ALL SELECT 'fact_video_stat', added_batch, count(*), 0 FROM fact_video_stat GROUP BY added_batch
  UNION ALL SELECT 'fact_channel_stat', added_batch, count(*), 0 FROM fact_channel_stat GROUP BY added_batch
),
tables AS (SELECT unnest(['dim_channel', 'dim_date', 'dim_language', 'dim_query', 'dim_video', 'dim_video_query',
                          'fact_video_stat', 'fact_channel_stat']) AS table_name)
SELECT b.batch_id, t.table_name, coalesce(a.inserted, 0) AS inserted, coalesce(a.updated, 0) AS updated
FROM landed_batches b CROSS JOIN tables t LEFT JOIN added a ON a.batch_id = b.batch_id AND a.table_name = t.table_name
""",
    mart=True,
)

INCREMENTAL_RUN = _q(
    """
SELECT b.batch_id, w.watermark,
  (SELECT count(*) FROM scope_hits h WHERE h.batch_id = b.batch_id) AS in_scope,
  (SELECT count(*) FROM after_wm h WHERE h.batch_id = b.batch_id) AS after_watermark,
  (SELECT count(*) FROM gated h WHERE h.batch_id = b.batch_id) AS gated,
  (SELECT count(*) FROM (SELECT video_id, min(batch_id) AS f FROM stage_videos GROUP BY video_id) x WHERE x.f = b.batch_id) AS new_videos,
  (SELECT count(*) FROM (SELECT channel_id, min(batch_id) AS f FROM stage_channels GROUP BY channel_id) x WHERE x.f = b.batch_id) AS new_channels
FROM landed_batches b LEFT JOIN wm w USING (batch_id)
"""
)

RESUME_AFTER_STOP = """
WITH landed AS (
  SELECT batch_id FROM search_responses UNION SELECT batch_id FROM video_responses UNION SELECT batch_id FROM channel_responses
)
SELECT l.batch_id,
  (SELECT count(DISTINCT response_id) FROM search_responses s WHERE s.batch_id = l.batch_id) AS search_rows,
  (SELECT count(DISTINCT response_id) FROM video_responses s WHERE s.batch_id = l.batch_id) AS video_rows,
  (SELECT count(DISTINCT response_id) FROM channel_responses s WHERE s.batch_id = l.batch_id) AS channel_rows
FROM landed l WHERE l.batch_id NOT IN (SELECT run_id FROM run_log)
"""

STAGING_APPEND = _q(
    "SELECT batch_id, video_id, video_title, default_audio_language, viewcount, commentcount, video_duration, tags FROM stage_videos"
)

STREAM_RESPONSES_TO_STAGING = _q("SELECT batch_id, video_id, video_title, channel_id, viewcount, likecount FROM stage_videos")

STREAM_STAGING_TO_MART = LOAD_DIM_CHANNEL

STREAM_HITS_PER_TOPIC_HOURLY = _q(
    """
SELECT date_trunc('hour', {requested}) AS window_start, query, count(*) AS answers,
       CAST(sum(CASE WHEN items IS NULL THEN 0 ELSE len(items) END) AS BIGINT) AS hits
FROM sr GROUP BY 1, 2
""".format(requested=_utc("requested_at"))
)

STREAM_DEDUP_RESPONSES = "SELECT DISTINCT response_id, batch_id, timezone('UTC', fetched_at) AS fetched_at, id FROM video_responses"

JDBC_ROUNDTRIP = STAGE_VIDEOS

LOAD_DIM_DATE_CHANNELS = _q("SELECT date_id, date, year, month, day FROM dim_date WHERE grp = 0", mart=True)

DISTINCT_MEMBERS = _q(
    """
SELECT 'language' AS dimension, default_audio_language AS member, min(batch_id) AS first_batch FROM stage_videos GROUP BY 2
UNION ALL
SELECT 'topic', query, min(batch_id) FROM pairs GROUP BY 2
"""
)

# Query name -> reference SQL, for the queries one statement can state.
REFERENCE_SQL = {
    "topic_list": TOPIC_LIST,
    "search_hits_flatten": SEARCH_HITS_FLATTEN,
    "search_scope_filter": SEARCH_SCOPE_FILTER,
    "run_watermark": RUN_WATERMARK,
    "published_after_filter": PUBLISHED_AFTER_FILTER,
    "top_hits_per_topic": TOP_HITS_PER_TOPIC,
    "subscriber_gate": SUBSCRIBER_GATE,
    "query_pairs_explode": QUERY_PAIRS_EXPLODE,
    "distinct_video_ids": DISTINCT_VIDEO_IDS,
    "videos_by_topic": VIDEOS_BY_TOPIC,
    "topic_batch_summary": TOPIC_BATCH_SUMMARY,
    "gate_pass_rate": GATE_PASS_RATE,
    "late_hits_report": LATE_HITS_REPORT,
    "rank_history": RANK_HISTORY,
    "topic_overlap": TOPIC_OVERLAP,
    "approx_distinct_channels_per_topic": APPROX_DISTINCT_CHANNELS_PER_TOPIC,
    "approx_distinct_videos_per_batch": APPROX_DISTINCT_VIDEOS_PER_BATCH,
    "approx_top_channels_by_hits": APPROX_TOP_CHANNELS_BY_HITS,
    "videos_flatten": VIDEOS_FLATTEN,
    "channels_flatten": CHANNELS_FLATTEN,
    "staging_rejects": STAGING_REJECTS,
    "reject_counts_by_reason": REJECT_COUNTS_BY_REASON,
    "description_truncate": DESCRIPTION_TRUNCATE,
    "counter_cast": COUNTER_CAST,
    "duration_parse": DURATION_PARSE,
    "timestamp_convert": TIMESTAMP_CONVERT,
    "tags_array": TAGS_ARRAY,
    "optional_field_defaults": OPTIONAL_FIELD_DEFAULTS,
    "stage_videos": STAGE_VIDEOS,
    "stage_channels": STAGE_CHANNELS,
    "distinct_channel_ids": DISTINCT_CHANNEL_IDS,
    "details_by_id": DETAILS_BY_ID,
    "duplicate_responses": DUPLICATE_RESPONSES,
    "video_stat_snapshots": VIDEO_STAT_SNAPSHOTS,
    "channel_stat_snapshots": CHANNEL_STAT_SNAPSHOTS,
    "video_view_growth": VIDEO_VIEW_GROWTH,
    "trending_videos_per_batch": TRENDING_VIDEOS_PER_BATCH,
    "channel_split": CHANNEL_SPLIT,
    "latest_channel_record": LATEST_CHANNEL_RECORD,
    "earliest_video_record": EARLIEST_VIDEO_RECORD,
    "first_seen_videos_per_batch": FIRST_SEEN_VIDEOS_PER_BATCH,
    "absent_rows": ABSENT_ROWS,
    "date_parts": DATE_PARTS,
    "distinct_languages": DISTINCT_LANGUAGES,
    "distinct_topic_texts": DISTINCT_TOPIC_TEXTS,
    "surrogate_keys": SURROGATE_KEYS,
    "channel_title_history": CHANNEL_TITLE_HISTORY,
    "channel_reach": CHANNEL_REACH,
    "load_dim_channel": LOAD_DIM_CHANNEL,
    "load_dim_date": LOAD_DIM_DATE,
    "load_dim_date_channels": LOAD_DIM_DATE_CHANNELS,
    "distinct_members": DISTINCT_MEMBERS,
    "load_dim_language": LOAD_DIM_LANGUAGE,
    "load_dim_query": LOAD_DIM_QUERY,
    "load_dim_video": LOAD_DIM_VIDEO,
    "load_bridge_video_query": LOAD_BRIDGE_VIDEO_QUERY,
    "load_fact_video_stat": LOAD_FACT_VIDEO_STAT,
    "load_fact_channel_stat": LOAD_FACT_CHANNEL_STAT,
    "replace_channel_stat": REPLACE_CHANNEL_STAT,
    "language_lookup": LANGUAGE_LOOKUP,
    "query_key_lookup": QUERY_KEY_LOOKUP,
    "video_date_lookup": VIDEO_DATE_LOOKUP,
    "channel_date_lookup": CHANNEL_DATE_LOOKUP,
    "mart_views_by_topic_year": MART_VIEWS_BY_TOPIC_YEAR,
    "tag_counts_per_topic": TAG_COUNTS_PER_TOPIC,
    "language_mix_per_topic": LANGUAGE_MIX_PER_TOPIC,
    "duration_bands": DURATION_BANDS,
    "mart_rebuild_from_history": MART_REBUILD_FROM_HISTORY,
    "extract_to_staging": EXTRACT_TO_STAGING,
    "mart_refresh": MART_REFRESH,
    "incremental_run": INCREMENTAL_RUN,
    "resume_after_stop": RESUME_AFTER_STOP,
    "staging_append": STAGING_APPEND,
    "stream_responses_to_staging": STREAM_RESPONSES_TO_STAGING,
    "stream_staging_to_mart": STREAM_STAGING_TO_MART,
    "stream_hits_per_topic_hourly": STREAM_HITS_PER_TOPIC_HOURLY,
    "stream_dedup_responses": STREAM_DEDUP_RESPONSES,
    "jdbc_roundtrip": JDBC_ROUNDTRIP,
}
