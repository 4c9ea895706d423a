"""DuckDB SQL stating what the gold jobs and history reports return (see ``silver_sql``)."""

from __future__ import annotations

from vidpulse.plans.silver_sql import MANIFEST_CTE, SILVER_CTE, whole

_PROFILES = """
profiles AS (
  SELECT DISTINCT channelId, channelTitle, description, thumbnailUrl, publishedAt, publishTime FROM silver_search
),
newest_profiles AS (
  SELECT DISTINCT channelId, channelTitle, description, thumbnailUrl, publishedAt, publishTime FROM silver_search
  QUALIFY dateRead = max(dateRead) OVER (PARTITION BY channelId)
)"""


def _pop(profiles: str) -> str:
    return f"""WITH {SILVER_CTE}, {_PROFILES},
newest AS (
  SELECT DISTINCT channelId, viewCount, subscriberCount, videoCount, topicIds, topicCategories FROM silver_channels
  QUALIFY dateRead = max(dateRead) OVER (PARTITION BY channelId)
)
SELECT p.channelTitle, n.channelId, n.videoCount, n.viewCount,
  CAST(round(CAST(n.viewCount AS DOUBLE) / nullif(n.videoCount, 0)) AS DOUBLE) AS viewCountPerVideo,
  n.subscriberCount, p.description, p.thumbnailUrl
FROM newest n JOIN {profiles} p ON n.channelId = p.channelId"""


def growing(profiles: str, silver: str = SILVER_CTE) -> str:
    return f"""WITH {silver}, {_PROFILES},
daily AS (SELECT channelId, dateRead, max(viewCount) AS v FROM silver_channels GROUP BY channelId, dateRead),
paired AS (
  SELECT channelId, dateRead, v,
    lead(dateRead) OVER w AS d0, lead(v) OVER w AS v0, row_number() OVER w AS rn
  FROM daily WINDOW w AS (PARTITION BY channelId ORDER BY dateRead DESC)
),
growth AS (
  SELECT channelId, CAST(v - v0 AS DOUBLE) / nullif(date_diff('day', d0, dateRead), 0) AS dailyViewsGrow
  FROM paired WHERE rn = 1
)
SELECT p.channelTitle, g.channelId, g.dailyViewsGrow, p.description, p.thumbnailUrl
FROM growth g JOIN {profiles} p ON g.channelId = p.channelId
ORDER BY dailyViewsGrow DESC NULLS LAST"""


POP_CHANNELS_SQL = _pop("profiles")
POP_CHANNELS_LATEST_PROFILE_SQL = _pop("newest_profiles")
GROWING_CHANNELS_SQL = growing("profiles")
GROWING_CHANNELS_LATEST_PROFILE_SQL = growing("newest_profiles")


def _uploads(period: str, distinct: bool, iso_year: bool) -> str:
    source = (
        "(SELECT DISTINCT channelId, channelTitle, title, publishedAt FROM silver_videos)" if distinct else "silver_videos"
    )
    year = "isoyear(publishedAt)" if iso_year else "year(publishedAt)"
    part, name = ("month(publishedAt)", "monthPublished") if period == "month" else ("weekofyear(publishedAt)", "weekPublished")
    return f"""WITH {SILVER_CTE}
SELECT channelId, channelTitle, CAST({year} AS INTEGER) AS yearPublished, CAST({part} AS INTEGER) AS {name},
  count(title) AS videos
FROM {source} v GROUP BY ALL"""


UPLOADS_MONTH_SQL = _uploads("month", False, False)
UPLOADS_MONTH_DISTINCT_SQL = _uploads("month", True, False)
UPLOADS_WEEK_SQL = _uploads("week", False, False)
UPLOADS_WEEK_DISTINCT_SQL = _uploads("week", True, False)
UPLOADS_WEEK_ISO_YEAR_SQL = _uploads("week", False, True)

CHANNEL_GROWTH_SERIES_SQL = f"""WITH {SILVER_CTE},
daily AS (SELECT channelId, dateRead, max(viewCount) AS views FROM silver_channels GROUP BY channelId, dateRead),
paired AS (
  SELECT *, lag(dateRead) OVER w AS prev_date, lag(views) OVER w AS prev_views
  FROM daily WINDOW w AS (PARTITION BY channelId ORDER BY dateRead)
)
SELECT channelId, dateRead, views, prev_date, prev_views, CAST(date_diff('day', prev_date, dateRead) AS INTEGER) AS days,
  CAST(views - prev_views AS DOUBLE) / nullif(date_diff('day', prev_date, dateRead), 0) AS daily_rate
FROM paired"""

LATEST_CHANNEL_COUNTERS_SQL = f"""WITH {SILVER_CTE}
SELECT DISTINCT channelId, dateRead, viewCount, subscriberCount, videoCount, hiddenSubscriberCount
FROM silver_channels QUALIFY dateRead = max(dateRead) OVER (PARTITION BY channelId)"""

PROFILE_VERSIONS_SQL = f"""WITH {SILVER_CTE}
SELECT channelId, channelTitle, description, thumbnailUrl, publishedAt, publishTime,
  min(dateRead) AS first_seen, max(dateRead) AS last_seen, count(DISTINCT dateRead) AS n_days
FROM silver_search GROUP BY ALL"""

ORPHAN_CHANNELS_SQL = f"""WITH {SILVER_CTE},
c AS (SELECT channelId, max(dateRead) AS last_seen FROM silver_channels WHERE channelId IS NOT NULL GROUP BY channelId),
s AS (SELECT channelId, max(dateRead) AS last_seen FROM silver_search WHERE channelId IS NOT NULL GROUP BY channelId)
SELECT c.channelId, 'counters_only' AS side, c.last_seen FROM c ANTI JOIN s ON c.channelId = s.channelId
UNION ALL
SELECT s.channelId, 'profile_only', s.last_seen FROM s ANTI JOIN c ON c.channelId = s.channelId"""

CHANNEL_SEARCH_RANK_SQL = f"""WITH {SILVER_CTE}
SELECT h.item.snippet.channelId AS channelId, b.phrase, b.dateRead, min(h.position) AS best_position,
  count(DISTINCT (h.file_name, h.position)) AS n_hits
FROM search_hits h JOIN bronze b ON h.file_name = b.file_name AND b.kind = 'search'
WHERE h.item.snippet.channelId IS NOT NULL
GROUP BY ALL"""

_BRONZE_VIDEOS = f"""{MANIFEST_CTE},
bronze_videos AS (
  SELECT r.item AS item, b.dateRead FROM video_records r JOIN bronze b ON r.file_name = b.file_name AND b.kind = 'videos'
)"""

VIDEO_VIEW_HISTORY_SQL = f"""WITH {_BRONZE_VIDEOS},
daily AS (
  SELECT item.id AS videoId, item.snippet.channelId AS channelId, dateRead,
    max({whole("item.statistics.viewCount")}) AS views, max({whole("item.statistics.likeCount")}) AS likes,
    max({whole("item.statistics.commentCount")}) AS comments
  FROM bronze_videos GROUP BY ALL
),
paired AS (
  SELECT *, lag(dateRead) OVER w AS prev_date, lag(views) OVER w AS prev_views
  FROM daily WINDOW w AS (PARTITION BY videoId, channelId ORDER BY dateRead)
)
SELECT videoId, channelId, dateRead, views, likes, comments, prev_date,
  CAST(views - prev_views AS DOUBLE) / nullif(date_diff('day', prev_date, dateRead), 0) AS daily_views
FROM paired"""

VIDEO_TITLE_HISTORY_SQL = f"""WITH {_BRONZE_VIDEOS}
SELECT item.id AS videoId, item.snippet.channelId AS channelId, item.snippet.title AS title,
  min(dateRead) AS first_seen, max(dateRead) AS last_seen, count(DISTINCT dateRead) AS n_days
FROM bronze_videos GROUP BY ALL"""

STALE_CHANNELS_SQL = f"""WITH {MANIFEST_CTE},
found AS (
  SELECT h.item.snippet.channelId AS channelId, b.phrase, max(b.dateRead) AS last_found
  FROM search_hits h JOIN bronze b ON h.file_name = b.file_name AND b.kind = 'search'
  WHERE h.item.snippet.channelId IS NOT NULL GROUP BY ALL
),
counted AS (
  SELECT c.item.id AS channelId, b.phrase, max(b.dateRead) AS last_counted
  FROM channel_stats c JOIN bronze b ON c.file_name = b.file_name AND b.kind = 'channels'
  WHERE c.item.id IS NOT NULL GROUP BY ALL
)
SELECT f.channelId, f.phrase, f.last_found, c.last_counted,
  CAST(date_diff('day', c.last_counted, f.last_found) AS INTEGER) AS days_behind
FROM found f LEFT JOIN counted c ON f.channelId = c.channelId AND f.phrase = c.phrase
WHERE c.last_counted IS NULL OR c.last_counted < f.last_found"""
