"""Reference SQL (DuckDB) of the queries in ``upkeep`` and of later reports, for tests; built on that of ``catalog_sql``."""

from __future__ import annotations

from clipmart.plans.catalog_sql import _SNAP_V, BASE, MART, MART_REBUILD_FROM_HISTORY
from clipmart.plans.upkeep import EARLIER_RUN, ERASED_CHANNEL

_FACTS = MART_REBUILD_FROM_HISTORY[len("WITH " + BASE + "," + MART) :]


def _mart_of(condition: str) -> str:
    """The described facts of the mart that only some runs' staging gives."""
    mart, kept = MART, ""
    for name in ("stage_videos", "stage_channels", "pairs"):
        mart = mart.replace(f"FROM {name}", f"FROM kept_{name}")
        kept += f", kept_{name} AS (SELECT * FROM {name} WHERE {condition})"
    return "WITH " + BASE + kept + "," + mart + _FACTS


MART_AS_OF_RUN = _mart_of(f"batch_id <= {EARLIER_RUN}")

ROLLBACK_STOPPED_RUNS = _mart_of("batch_id IN (SELECT run_id FROM run_log)")

_LIMITS = "(SELECT batch_id, min(requested_at) + INTERVAL 24 HOUR AS late_from FROM search_responses GROUP BY batch_id)"
_IN_TIME = BASE
for _table in ("video_responses", "channel_responses"):
    _IN_TIME = _IN_TIME.replace(f"* FROM {_table})", f"t.* FROM {_table} t LEFT JOIN {_LIMITS} USING (batch_id) WHERE late_from IS NULL OR fetched_at < late_from)", 1)


def _staging_diff(source: str, table: str, key: str) -> str:
    """Rows of one staging table that differ with and without late details, matched by run and key."""
    return f"""
SELECT '{source}' AS source, coalesce(a.batch_id, b.batch_id) AS batch_id, coalesce(a.{key}, b.{key}) AS id,
       CASE WHEN b.batch_id IS NULL THEN 'added' WHEN a.batch_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (WITH {BASE} SELECT * FROM {table}) a FULL JOIN (WITH {_IN_TIME} SELECT * FROM {table}) b ON a.batch_id = b.batch_id AND a.{key} = b.{key}
WHERE a IS DISTINCT FROM b
"""


LATE_DETAILS_REPAIR = _staging_diff("videos", "stage_videos", "video_id") + " UNION ALL " + _staging_diff("channels", "stage_channels", "channel_id")

_ERASED = {
    "staging.videos": ("stage_videos", "c OR v"), "staging.channels": ("stage_channels", "c"), "staging.queries": ("pairs", "v"),
    "dim_video": ("dim_video", "v"), "dim_channel": ("dim_channel", "c"), "dim_video_query": ("dim_video_query", "v"),
    "fact_video_stat": ("fact_video_stat", "c OR v"), "fact_channel_stat": ("fact_channel_stat", "c"),
}
_BY_KEY = {"c": f"channel_id = '{ERASED_CHANNEL}'", "v": "video_id IN (SELECT video_id FROM erased)", "c OR v": f"channel_id = '{ERASED_CHANNEL}' OR video_id IN (SELECT video_id FROM erased)"}
CHANNEL_TAKEDOWN = (
    "WITH " + BASE + "," + MART
    + f", erased AS (SELECT video_id FROM stage_videos WHERE channel_id = '{ERASED_CHANNEL}' UNION SELECT video_id FROM gated WHERE channel_id = '{ERASED_CHANNEL}')"
    + " UNION ALL ".join(
        f" SELECT '{name}' AS table_name, count(*) FILTER (WHERE {_BY_KEY[by]}) AS removed, count(*) FILTER (WHERE NOT ({_BY_KEY[by]})) AS remaining FROM {table}"
        for name, (table, by) in _ERASED.items()
    )
)

LOAD_DATES_ANY_TABLE = (
    "WITH " + BASE + "," + MART
    + """
, more AS (
  SELECT 1 AS turn, CAST(published_at AS DATE) AS date FROM all_hits WHERE published_at IS NOT NULL
  UNION SELECT 2, CAST(published_at AS DATE) FROM vflat WHERE published_at IS NOT NULL
  UNION SELECT 3, CAST(published_at AS DATE) FROM cflat WHERE published_at IS NOT NULL
),
fresh AS (SELECT date, min(turn) AS turn FROM more WHERE date NOT IN (SELECT date FROM dim_date) GROUP BY date)
SELECT date_id, date, year, month, day FROM dim_date
UNION ALL
SELECT CAST((SELECT count(*) FROM dim_date) + row_number() OVER (ORDER BY turn, date) AS INTEGER), date,
       CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER), CAST(day(date) AS INTEGER) FROM fresh
"""
)

HIT_OUTCOMES = (
    "WITH " + BASE + "," + MART
    + """
SELECT h.response_id, h.rank, h.batch_id, h.query, h.video_id, CASE
  WHEN (h.response_id, h.rank) NOT IN (SELECT (response_id, rank) FROM scope_hits) THEN 'out_of_scope'
  WHEN (h.response_id, h.rank) NOT IN (SELECT (response_id, rank) FROM after_wm) THEN 'before_watermark'
  WHEN (h.response_id, h.rank) NOT IN (SELECT (response_id, rank) FROM top_hits) THEN 'below_top'
  WHEN (h.response_id, h.rank) NOT IN (SELECT (response_id, rank) FROM gated) THEN 'failed_gate'
  WHEN NOT EXISTS (SELECT 1 FROM vr WHERE vr.batch_id = h.batch_id AND vr.id = h.video_id) THEN 'no_details'
  WHEN NOT EXISTS (SELECT 1 FROM stage_videos s WHERE s.batch_id = h.batch_id AND s.video_id = h.video_id) THEN 'rejected'
  WHEN NOT EXISTS (SELECT 1 FROM fact_video_stat f WHERE f.video_id = h.video_id) THEN 'no_fact'
  ELSE 'loaded' END AS outcome
FROM all_hits h
"""
)

NEW_RELEASE_REPORT = (
    "WITH " + BASE
    + """
SELECT v.batch_id, f.query, v.video_id, v.video_title, c.channel_title, v.published_at, v.video_duration, v.viewcount
FROM (SELECT p.query, p.video_id, min(p.batch_id) AS batch_id FROM pairs p JOIN stage_videos s USING (batch_id, video_id) GROUP BY ALL) f
JOIN stage_videos v USING (batch_id, video_id) LEFT JOIN stage_channels c ON c.batch_id = v.batch_id AND c.channel_id = v.channel_id
"""
)

TOPIC_RETENTION = (
    "WITH " + BASE
    + """
, next_answer AS (SELECT query, batch_id, lead(batch_id) OVER (PARTITION BY query ORDER BY batch_id) AS next_batch_id FROM in_scope)
SELECT p.query, p.batch_id, n.next_batch_id, count(*) AS surviving, count(h.video_id) AS kept, count(h.video_id) / count(*) AS retention
FROM pairs p JOIN next_answer n USING (query, batch_id)
LEFT JOIN (SELECT DISTINCT query, batch_id, video_id FROM scope_hits) h ON h.query = p.query AND h.batch_id = n.next_batch_id AND h.video_id = p.video_id
WHERE n.next_batch_id IS NOT NULL GROUP BY ALL
"""
)

CHANNEL_SUBSCRIBER_GROWTH = (
    "WITH " + BASE
    + """
, snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_id, batch_id ORDER BY fetched_at DESC, response_id DESC) AS rn FROM cflat WHERE reason IS NULL) WHERE rn = 1
)
SELECT * FROM (
  SELECT channel_id, batch_id, lag(batch_id) OVER w AS prev_batch_id, subscriber_count - lag(subscriber_count) OVER w AS subscriber_gain,
         (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 3.6e9 AS hours
  FROM snap WINDOW w AS (PARTITION BY channel_id ORDER BY batch_id)
) WHERE prev_batch_id IS NOT NULL
"""
)

TOPIC_VIEWS_TIMELINE = (
    "WITH " + BASE + "," + MART + _SNAP_V
    + """
, latest AS (
  SELECT r.batch_id, s.video_id, arg_max(s.viewcount, s.batch_id) AS views
  FROM (SELECT DISTINCT batch_id FROM vsnap) r JOIN vsnap s ON s.batch_id <= r.batch_id GROUP BY r.batch_id, s.video_id
)
SELECT q.query_text, l.batch_id, count(*) AS videos, CAST(sum(l.views) AS DECIMAL(38, 0)) AS views
FROM latest l JOIN dim_video_query b USING (video_id) JOIN dim_query q USING (query_id) GROUP BY ALL
"""
)

# Query name -> reference SQL.
UPKEEP_SQL = {
    "mart_as_of_run": MART_AS_OF_RUN,
    "rollback_stopped_runs": ROLLBACK_STOPPED_RUNS,
    "late_details_repair": LATE_DETAILS_REPAIR,
    "channel_takedown": CHANNEL_TAKEDOWN,
    "load_dates_any_table": LOAD_DATES_ANY_TABLE,
    "hit_outcomes": HIT_OUTCOMES,
    "new_release_report": NEW_RELEASE_REPORT,
    "topic_retention": TOPIC_RETENTION,
    "channel_subscriber_growth": CHANNEL_SUBSCRIBER_GROWTH,
    "topic_views_timeline": TOPIC_VIEWS_TIMELINE,
}
