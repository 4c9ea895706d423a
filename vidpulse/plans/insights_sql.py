"""DuckDB SQL stating what the reports of ``plans.insights`` return (see ``silver_sql``)."""

from __future__ import annotations

from vidpulse.operators.insights import leaf_fields
from vidpulse.plans.silver_sql import MANIFEST_CTE, SILVER_CTE, channel_rows, iso, whole
from vidpulse.schemas import ITEM_SCHEMAS

PHRASE_LEADERBOARD_SQL = f"""WITH {SILVER_CTE},
views AS (
  SELECT b.phrase, b.dateRead, c.item.id AS channelId, max({whole("c.item.statistics.viewCount")}) AS views
  FROM channel_stats c JOIN bronze b ON c.file_name = b.file_name AND b.kind = 'channels'
  WHERE c.item.id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY phrase ORDER BY dateRead DESC) AS age,
    CASE WHEN views IS NOT NULL THEN rank() OVER (PARTITION BY phrase, dateRead ORDER BY views DESC NULLS LAST) END AS r
  FROM views
),
titles AS (
  SELECT channelId, max(channelTitle) AS channelTitle
  FROM (SELECT * FROM silver_search QUALIFY dateRead = max(dateRead) OVER (PARTITION BY channelId)) GROUP BY channelId
)
SELECT n.phrase, n.channelId, t.channelTitle, n.dateRead, n.views, CAST(n.r AS INTEGER) AS rank, CAST(o.r AS INTEGER) AS previous_rank
FROM ranked n LEFT JOIN ranked o ON o.age = 2 AND o.phrase = n.phrase AND o.channelId = n.channelId
LEFT JOIN titles t ON t.channelId = n.channelId
WHERE n.age = 1"""

SIMILAR_CHANNELS_SQL = f"""WITH {MANIFEST_CTE},
found AS (
  SELECT DISTINCT h.file_name, h.item.snippet.channelId AS c
  FROM search_hits h JOIN bronze b ON h.file_name = b.file_name AND b.kind = 'search' WHERE h.item.snippet.channelId IS NOT NULL
),
sizes AS (SELECT c, count(*) AS n FROM found GROUP BY c),
pairs AS (SELECT x.c AS a, y.c AS b, count(*) AS n FROM found x JOIN found y USING (file_name) WHERE x.c <> y.c GROUP BY ALL),
scored AS (
  SELECT a, b, p.n, p.n / (s.n + t.n - p.n) AS similarity FROM pairs p JOIN sizes s ON s.c = a JOIN sizes t ON t.c = b
)
SELECT a AS channelId, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INTEGER) AS rank,
  b AS similarChannelId, n AS n_common, similarity
FROM scored QUALIFY rank <= 10"""

_VIDEOS = f"""{MANIFEST_CTE},
items AS (
  SELECT v.item.snippet.channelId AS channelId, v.item.id AS videoId, b.dateRead, v.item.snippet.title AS title,
    {iso("v.item.snippet.publishedAt")} AS publishedAt, {whole("v.item.statistics.viewCount")} AS views,
    {whole("v.item.statistics.likeCount")} AS likes, {whole("v.item.statistics.commentCount")} AS comments
  FROM video_records v JOIN bronze b ON v.file_name = b.file_name AND b.kind = 'videos'
  WHERE v.item.id IS NOT NULL AND v.item.snippet.channelId IS NOT NULL
),
newest AS (
  SELECT channelId, videoId, min(title) AS title, max(views) AS views, max(likes) AS likes, max(comments) AS comments
  FROM (SELECT * FROM items QUALIFY dateRead = max(dateRead) OVER (PARTITION BY channelId, videoId))
  GROUP BY channelId, videoId
)"""

BREAKOUT_VIDEOS_SQL = f"""WITH {_VIDEOS},
usual AS (SELECT channelId, CAST(median(views) AS DOUBLE) AS median_views FROM newest WHERE views IS NOT NULL GROUP BY channelId)
SELECT channelId, videoId, title, views, median_views, views / nullif(median_views, 0) AS ratio
FROM newest JOIN usual USING (channelId) WHERE views IS NOT NULL"""

VIEWS_BY_VIDEO_AGE_SQL = f"""WITH {_VIDEOS},
published AS (SELECT channelId, videoId, CAST(min(publishedAt) AS DATE) AS day FROM items GROUP BY ALL),
daily AS (SELECT channelId, videoId, dateRead, max(views) AS views FROM items GROUP BY ALL HAVING max(views) IS NOT NULL)
SELECT channelId, CAST(date_diff('day', day, dateRead) AS INTEGER) AS age_days, count(*) AS n_videos, CAST(median(views) AS DOUBLE) AS median_views
FROM daily JOIN published USING (channelId, videoId) WHERE dateRead >= day GROUP BY ALL"""

CHANNEL_ENGAGEMENT_SQL = f"""WITH {_VIDEOS}
SELECT channelId, count(*) AS n_videos, CAST(sum(views) AS DECIMAL(38, 0)) AS views, CAST(sum(likes) AS DECIMAL(38, 0)) AS likes,
  CAST(sum(comments) AS DECIMAL(38, 0)) AS comments,
  sum(likes) FILTER (WHERE views IS NOT NULL) / nullif(sum(views) FILTER (WHERE likes IS NOT NULL), 0) AS like_rate,
  sum(comments) FILTER (WHERE views IS NOT NULL) / nullif(sum(views) FILTER (WHERE comments IS NOT NULL), 0) AS comment_rate
FROM newest GROUP BY channelId"""

VIEW_FORECAST_SQL = f"""WITH {SILVER_CTE},
daily AS (
  SELECT channelId, dateRead, max(viewCount) AS v FROM silver_channels WHERE channelId IS NOT NULL GROUP BY ALL HAVING max(viewCount) IS NOT NULL
),
centred AS (
  SELECT *, date_diff('day', max(dateRead) OVER w, dateRead) AS x, v - min(v) OVER w AS y, min(v) OVER w AS least
  FROM daily WINDOW w AS (PARTITION BY channelId)
)
SELECT channelId, max(dateRead) AS last_date, count(*) AS n_days, max_by(v, dateRead) AS views,
  CASE WHEN count(*) > 1 THEN any_value(least) + regr_intercept(y, x) + 30 * regr_slope(y, x) END AS forecast_views
FROM centred GROUP BY channelId"""

TOPIC_POPULARITY_SQL = f"""WITH {SILVER_CTE},
known AS (SELECT * FROM silver_channels WHERE channelId IS NOT NULL),
newest AS (SELECT * FROM known QUALIFY dateRead = max(dateRead) OVER (PARTITION BY channelId)),
views AS (SELECT channelId, max(viewCount) AS views FROM newest GROUP BY channelId),
topics AS (SELECT DISTINCT channelId, topic FROM (SELECT channelId, unnest(topicCategories) AS topic FROM newest) WHERE topic IS NOT NULL),
daily AS (SELECT channelId, dateRead, max(viewCount) AS v FROM known GROUP BY channelId, dateRead),
growth AS (
  SELECT channelId, CAST(v - lead(v) OVER w AS DOUBLE) / date_diff('day', lead(dateRead) OVER w, dateRead) AS g
  FROM daily WINDOW w AS (PARTITION BY channelId ORDER BY dateRead DESC) QUALIFY row_number() OVER w = 1
)
SELECT topic, count(*) AS n_channels, CAST(sum(views) AS DECIMAL(38, 0)) AS views, sum(g) AS dailyViewsGrow
FROM views LEFT JOIN growth USING (channelId) LEFT JOIN topics USING (channelId) GROUP BY topic"""

RECONCILE_LAYERS_SQL = f"""WITH {SILVER_CTE},
items AS (
  SELECT 'search' AS kind, file_name, count(DISTINCT position) AS n FROM search_hits GROUP BY file_name
  UNION ALL SELECT 'channels', file_name, count(DISTINCT position) FROM channel_stats GROUP BY file_name
  UNION ALL SELECT 'videos', file_name, count(DISTINCT position) FROM video_records GROUP BY file_name
),
silver AS (
  SELECT 'search' AS kind, dateRead FROM silver_search UNION ALL SELECT 'channels', dateRead FROM silver_channels
  UNION ALL SELECT 'videos', dateRead FROM silver_videos
),
grid AS (SELECT kind, dateRead FROM (SELECT DISTINCT dateRead FROM snapshots), (VALUES ('search'), ('channels'), ('videos')) AS k(kind))
SELECT g.kind, g.dateRead,
  (SELECT count(DISTINCT file_name) FROM snapshots s WHERE s.kind = g.kind AND s.dateRead = g.dateRead) AS landed_files,
  CAST((SELECT coalesce(sum(n), 0) FROM items i WHERE i.kind = g.kind AND i.file_name IN (SELECT file_name FROM snapshots s WHERE s.kind = g.kind AND s.dateRead = g.dateRead)) AS BIGINT) AS landed_items,
  (SELECT count(DISTINCT file_name) FROM bronze s WHERE s.kind = g.kind AND s.dateRead = g.dateRead) AS bronze_files,
  CAST((SELECT coalesce(sum(n), 0) FROM items i WHERE i.kind = g.kind AND i.file_name IN (SELECT file_name FROM bronze s WHERE s.kind = g.kind AND s.dateRead = g.dateRead)) AS BIGINT) AS bronze_items,
  (SELECT count(*) FROM silver s WHERE s.kind = g.kind AND s.dateRead = g.dateRead) AS silver_rows,
  (SELECT count(DISTINCT phrase) FROM snapshots s WHERE s.dateRead = g.dateRead
    AND phrase NOT IN (SELECT phrase FROM snapshots o WHERE o.kind = g.kind AND o.dateRead = g.dateRead)) AS missing_phrases
FROM grid g"""

GROWTH_SOURCES_SQL = f"""WITH {_VIDEOS},
counters AS ({channel_rows("bronze")}),
daily AS (SELECT channelId, dateRead, max(viewCount) AS v FROM counters WHERE channelId IS NOT NULL GROUP BY ALL HAVING max(viewCount) IS NOT NULL),
span AS (
  SELECT channelId, min(dateRead) AS first_date, max(dateRead) AS last_date, CAST(max_by(v, dateRead) AS HUGEINT) - min_by(v, dateRead) AS gained
  FROM daily GROUP BY channelId HAVING count(*) > 1
),
published AS (SELECT channelId, videoId, CAST(min(publishedAt) AS DATE) AS day FROM items GROUP BY ALL),
counted AS (
  SELECT channelId, videoId, views FROM items JOIN span USING (channelId) WHERE views IS NOT NULL AND dateRead <= last_date
  QUALIFY row_number() OVER (PARTITION BY channelId, videoId ORDER BY dateRead DESC, views DESC) = 1
),
new AS (
  SELECT channelId, count(*) AS n, sum(views) AS views
  FROM counted JOIN published USING (channelId, videoId) JOIN span USING (channelId) WHERE day > first_date GROUP BY channelId
)
SELECT channelId, first_date, last_date, CAST(gained AS DECIMAL(38, 0)) AS gained, coalesce(n, 0) AS n_new,
  CAST(coalesce(views, 0) AS DECIMAL(38, 0)) AS new_views, CAST(gained - coalesce(views, 0) AS DECIMAL(38, 0)) AS older_views,
  CASE WHEN gained > 0 THEN coalesce(views, 0) / gained END AS new_share
FROM span LEFT JOIN new USING (channelId)"""

PHRASE_YIELD_SQL = f"""WITH {MANIFEST_CTE},
files AS (SELECT * FROM bronze WHERE kind = 'search'),
found AS (
  SELECT DISTINCT f.phrase, f.dateRead, h.item.snippet.channelId AS c
  FROM search_hits h JOIN files f ON h.file_name = f.file_name WHERE h.item.snippet.channelId IS NOT NULL
),
channels AS (
  SELECT phrase, c, min(dateRead) AS since,
    NOT EXISTS (SELECT 1 FROM found o WHERE o.c = f.c AND o.phrase <> f.phrase) AS alone,
    NOT EXISTS (SELECT 1 FROM found o WHERE o.c = f.c AND o.phrase <> f.phrase AND o.dateRead <= min(f.dateRead)) AS ahead,
    NOT EXISTS (SELECT 1 FROM found o WHERE o.c = f.c AND o.dateRead < min(f.dateRead)) AS new
  FROM found f GROUP BY phrase, c
)
SELECT phrase, n_searches, last_search, count(c) AS n_channels, count(*) FILTER (WHERE alone) AS n_exclusive,
  count(*) FILTER (WHERE ahead) AS n_first, max(since) FILTER (WHERE new) AS last_new
FROM (SELECT phrase, count(*) AS n_searches, max(dateRead) AS last_search FROM files GROUP BY phrase) LEFT JOIN channels USING (phrase)
GROUP BY ALL"""

POPULARITY_HISTORY_SQL = f"""WITH {SILVER_CTE},
daily AS (
  SELECT channelId, dateRead AS counters_date, max(viewCount) AS viewCount, max(subscriberCount) AS subscriberCount, max(videoCount) AS videoCount
  FROM silver_channels WHERE channelId IS NOT NULL GROUP BY ALL
),
titles AS (SELECT channelId, dateRead, max(channelTitle) AS title FROM silver_search WHERE channelTitle IS NOT NULL GROUP BY ALL),
standing AS (
  SELECT d.dateRead, c.* FROM (SELECT DISTINCT counters_date AS dateRead FROM daily) d JOIN daily c ON c.counters_date <= d.dateRead
  QUALIFY row_number() OVER (PARTITION BY d.dateRead, channelId ORDER BY counters_date DESC) = 1
)
SELECT s.dateRead, s.channelId, t.title AS channelTitle, counters_date, viewCount, subscriberCount, videoCount, rank
FROM (SELECT *, CASE WHEN viewCount IS NOT NULL THEN rank() OVER (PARTITION BY dateRead ORDER BY viewCount DESC NULLS LAST) END AS rank FROM standing) s
ASOF LEFT JOIN titles t ON t.channelId = s.channelId AND s.dateRead >= t.dateRead"""

SUCCESS_FACTORS_SQL = f"""WITH {_VIDEOS},
usual AS (SELECT channelId, CAST(median(views) AS DOUBLE) AS m FROM newest WHERE views IS NOT NULL GROUP BY channelId),
ratios AS (SELECT channelId, videoId, views / m AS ratio FROM newest JOIN usual USING (channelId) WHERE views IS NOT NULL AND m <> 0),
latest AS (
  SELECT v.item.snippet.channelId AS channelId, v.item.id AS videoId, v.item.snippet.tags AS tags,
    {whole("v.item.snippet.categoryId", "INTEGER")} AS category, {iso("v.item.snippet.publishedAt")} AS publishedAt
  FROM video_records v JOIN bronze b ON v.file_name = b.file_name AND b.kind = 'videos'
  QUALIFY b.dateRead = max(b.dateRead) OVER (PARTITION BY channelId, videoId)
),
published AS (SELECT channelId, videoId, min(publishedAt) AS t FROM latest GROUP BY ALL),
factors AS (
  SELECT 'tag' AS factor, trim(lower(tag), ' ') AS value, channelId, videoId FROM (SELECT *, unnest(tags) AS tag FROM latest)
  UNION SELECT 'category', CAST(category AS VARCHAR), channelId, videoId FROM latest
  UNION SELECT 'weekday', CAST(isodow(t) AS VARCHAR), channelId, videoId FROM published
  UNION SELECT 'hour', CAST(hour(t) AS VARCHAR), channelId, videoId FROM published
)
SELECT factor, value, count(*) AS n_videos, count(DISTINCT channelId) AS n_channels, median(ratio) AS median_ratio
FROM factors JOIN ratios USING (channelId, videoId) WHERE value <> '' GROUP BY factor, value"""


def field_profile_sql(fields: dict[str, list[str]]) -> str:
    """The profile of the given fields of each kind, one pass per field."""
    tables = {"search": "search_hits", "channels": "channel_stats", "videos": "video_records"}

    def profile(kind: str, field: str) -> str:
        value = "item." + ".".join(f'"{part}"' for part in field.split("."))
        return f"""SELECT '{kind}' AS kind, '{field}' AS field, count(*) AS n_items, count(v) AS n_filled,
  count(*) FILTER (WHERE CAST(v AS VARCHAR) IN ('', '[]')) AS n_empty, count(DISTINCT v) AS n_distinct,
  min(dateRead) FILTER (WHERE v IS NOT NULL) AS first_filled, max(dateRead) FILTER (WHERE v IS NOT NULL) AS last_filled
FROM (SELECT {value} AS v, dateRead FROM {tables[kind]} t JOIN bronze b ON t.file_name = b.file_name AND b.kind = '{kind}')"""

    return f"WITH {MANIFEST_CTE}\n" + "\nUNION ALL ".join(profile(kind, field) for kind, names in fields.items() for field in names)


#: Every declared field of the items.
FIELD_PROFILE_SQL = field_profile_sql({kind: list(leaf_fields(schema)) for kind, schema in ITEM_SCHEMAS.items()})
