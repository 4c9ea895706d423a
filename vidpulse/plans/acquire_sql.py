"""DuckDB SQL stating what the request-building jobs return."""

from __future__ import annotations

from vidpulse.plans.silver_sql import NAME_PATTERN, iso, whole

CHANNEL_KEYS_SQL = """
WITH h AS (SELECT DISTINCT file_name, position, item.snippet.channelId AS cid FROM search_hits)
SELECT file_name, coalesce(string_agg(cid, ',' ORDER BY position), '') AS channel_ids, count(cid) AS n_keys
FROM h GROUP BY file_name"""

BATCH_KEYS_SQL = """
WITH v AS (SELECT DISTINCT file_name, position, item.id AS id FROM video_records WHERE item.id IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY position) - 1 AS k FROM v)
SELECT file_name, CAST(k // 50 AS INTEGER) AS batch, string_agg(id, ',' ORDER BY k) AS ids, CAST(count(*) AS INTEGER) AS n_ids
FROM n GROUP BY file_name, k // 50"""

EXPAND_UPLOADS_SQL = """
WITH c AS (
  SELECT DISTINCT file_name, position, item.id AS cid, item.contentDetails.relatedPlaylists.uploads AS pl FROM channel_stats
),
p AS (
  SELECT DISTINCT playlist_id, position, item.contentDetails.videoId AS vid FROM upload_playlists WHERE position < 200
)
SELECT c.file_name, c.position AS channel_position, c.cid AS channelId, p.position AS entry_position, p.vid AS videoId
FROM c JOIN p ON c.pl = p.playlist_id"""


def _newest(table: str, kind: str) -> str:
    """Items with the phrase and the age of their file, for files named as snapshots of ``kind``."""
    return f"""
  SELECT position, item, regexp_extract(file_name, '{NAME_PATTERN}', 2) AS phrase,
    struct_pack(d := try_strptime(regexp_extract(file_name, '{NAME_PATTERN}', 3), '%Y-%m-%d'),
                t := regexp_extract(file_name, '{NAME_PATTERN}', 4), f := file_name) AS age
  FROM {table} WHERE regexp_extract(file_name, '{NAME_PATTERN}', 1) = '{kind}'
    AND try_strptime(regexp_extract(file_name, '{NAME_PATTERN}', 3), '%Y-%m-%d') IS NOT NULL"""


PHRASES_TO_GOLD_SQL = f"""WITH terms AS (SELECT replace(term, ' ', '-') AS phrase, max_channels, max_videos FROM search_terms WHERE enabled),
search AS ({_newest("search_hits", "search")}), channels AS ({_newest("channel_stats", "channels")}), records AS ({_newest("video_records", "videos")}),
hits AS (
  SELECT DISTINCT t.phrase, t.max_videos, s.item.snippet.channelId AS id
  FROM (SELECT * FROM search QUALIFY age = max(age) OVER (PARTITION BY phrase)) s JOIN terms t ON t.phrase = s.phrase AND s.position < t.max_channels
),
channel AS (SELECT item FROM channels QUALIFY row_number() OVER (PARTITION BY item.id ORDER BY age DESC, position) = 1),
entries AS (
  SELECT DISTINCT p.item.contentDetails.videoId AS id
  FROM hits h JOIN channel c ON c.item.id = h.id
  JOIN upload_playlists p ON p.playlist_id = c.item.contentDetails.relatedPlaylists.uploads AND p.position < h.max_videos
),
video AS (
  SELECT item.snippet AS s FROM (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY item.id ORDER BY age DESC, position) = 1) r
  JOIN entries e ON e.id = r.item.id
),
silver AS (
  SELECT DISTINCT s.channelId AS channelId, s.channelTitle AS channelTitle, s.title AS title, s.localized.description AS description,
    s.thumbnails.medium.url AS thumbnail, {whole("s.categoryId", "INTEGER")} AS category, {iso("s.publishedAt")} AS publishedAt
  FROM video
)
SELECT channelId, channelTitle, CAST(year(publishedAt) AS INTEGER) AS yearPublished, CAST(month(publishedAt) AS INTEGER) AS monthPublished,
  count(title) AS videos
FROM silver GROUP BY ALL"""
