"""DuckDB SQL stating what the silver jobs return, over the input tables registered as views.

The common table expressions below restate the rules independently of the Spark plans: snapshot
names, the last capture per (kind, phrase, day), and the typed, distinct silver rows. Tests run
each statement and compare its rows with the Spark job's rows.
"""

from __future__ import annotations

# Snapshot name: kind, phrase, capture date and optional capture time.
NAME_PATTERN = r"^([a-z]+)-(.+)-(\d{4}-\d{2}-\d{2})(?:-(\d{6}))?\.json$"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def iso(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{ISO_PATTERN}') THEN try_cast({expr} AS TIMESTAMP) END"


def whole(expr: str, dtype: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_matches({expr}, '{WHOLE_PATTERN}') THEN try_cast({expr} AS {dtype}) END"


MANIFEST_CTE = f"""
named AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM landing_files
),
parsed AS (
  SELECT *,
    regexp_matches(file_name, '{NAME_PATTERN}') AS matched,
    regexp_extract(file_name, '{NAME_PATTERN}', 1) AS k_txt,
    regexp_extract(file_name, '{NAME_PATTERN}', 2) AS p_txt,
    regexp_extract(file_name, '{NAME_PATTERN}', 3) AS d_txt,
    regexp_extract(file_name, '{NAME_PATTERN}', 4) AS t_txt
  FROM named
),
checked AS (
  SELECT *, matched AND try_strptime(d_txt, '%Y-%m-%d') IS NOT NULL AS valid FROM parsed
),
manifest AS (
  SELECT path, file_name, container, valid,
    CASE WHEN valid THEN k_txt END AS kind,
    CASE WHEN valid THEN p_txt END AS phrase,
    CASE WHEN valid THEN CAST(try_strptime(d_txt, '%Y-%m-%d') AS DATE) END AS dateRead,
    CASE WHEN valid AND t_txt <> '' THEN try_strptime(d_txt || t_txt, '%Y-%m-%d%H%M%S') END AS capturedAt,
    CASE WHEN valid THEN k_txt || '-' || p_txt || '-' || d_txt || '.json' END AS bronze_name,
    size_bytes, CAST(modified_at AS TIMESTAMP) AS modified_at
  FROM checked
),
snapshots AS (
  SELECT * FROM manifest WHERE valid AND kind IN ('search', 'channels', 'videos')
),
bronze AS (
  SELECT * FROM snapshots
  QUALIFY row_number() OVER (PARTITION BY kind, phrase, dateRead ORDER BY capturedAt DESC NULLS LAST, path DESC) = 1
)"""


def search_rows(files: str, more: str = "") -> str:
    s = "h.item.snippet"
    return f"""
  SELECT DISTINCT {s}.channelId AS channelId, {s}.channelTitle AS channelTitle, {s}.description AS description,
    {s}.liveBroadcastContent AS liveBroadcastContent, {s}.thumbnails."default".url AS thumbnailUrl,
    {iso(f"{s}.publishedAt")} AS publishedAt, {iso(f"{s}.publishTime")} AS publishTime, b.dateRead{more}
  FROM search_hits h JOIN {files} b ON h.file_name = b.file_name AND b.kind = 'search'"""


def channel_rows(files: str, more: str = "") -> str:
    i = "c.item"
    return f"""
  SELECT DISTINCT {i}.id AS channelId, {whole(f"{i}.statistics.viewCount")} AS viewCount,
    {whole(f"{i}.statistics.subscriberCount")} AS subscriberCount,
    {i}.statistics.hiddenSubscriberCount AS hiddenSubscriberCount,
    {whole(f"{i}.statistics.videoCount")} AS videoCount,
    {i}.topicDetails.topicIds AS topicIds, {i}.topicDetails.topicCategories AS topicCategories,
    {i}.contentDetails.relatedPlaylists AS relatedPlaylists, b.dateRead{more}
  FROM channel_stats c JOIN {files} b ON c.file_name = b.file_name AND b.kind = 'channels'"""


def video_rows(files: str, more: str = "") -> str:
    s = "v.item.snippet"
    return f"""
  SELECT DISTINCT {s}.channelId AS channelId, {s}.channelTitle AS channelTitle, {s}.title AS title,
    {s}.localized.description AS description, {s}.thumbnails.medium.url AS thumbnailUrl,
    {whole(f"{s}.categoryId", "INTEGER")} AS categoryId, {iso(f"{s}.publishedAt")} AS publishedAt, b.dateRead{more}
  FROM video_records v JOIN {files} b ON v.file_name = b.file_name AND b.kind = 'videos'"""


def silver_cte(files: str) -> str:
    """The three silver tables over the items of some files."""
    return f"""{MANIFEST_CTE},
silver_search AS ({search_rows(files)}),
silver_channels AS ({channel_rows(files)}),
silver_videos AS ({video_rows(files)})"""


SILVER_CTE = silver_cte("bronze")

SILVER_SEARCH_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver_search"
SILVER_CHANNELS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver_channels"
SILVER_VIDEOS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver_videos"

# Streams take every snapshot file of the kind, not only the last capture of a day.
STREAM_SEARCH_SQL = f"WITH {MANIFEST_CTE} {search_rows('snapshots')}"
STREAM_CHANNELS_SQL = f"WITH {MANIFEST_CTE} {channel_rows('snapshots')}"
STREAM_VIDEOS_SQL = f"WITH {MANIFEST_CTE} {video_rows('snapshots')}"

REJECTED_VALUES_SQL = f"""WITH {MANIFEST_CTE},
checks AS (
  SELECT 'channels' AS kind, c.file_name, c.position, f.field, f.raw_value, b.dateRead,
    {whole("f.raw_value")} IS NULL AS failed
  FROM channel_stats c JOIN bronze b ON c.file_name = b.file_name AND b.kind = 'channels',
  LATERAL (VALUES ('statistics.viewCount', c.item.statistics.viewCount),
                  ('statistics.subscriberCount', c.item.statistics.subscriberCount),
                  ('statistics.videoCount', c.item.statistics.videoCount)) AS f(field, raw_value)
  UNION ALL
  SELECT 'search', h.file_name, h.position, f.field, f.raw_value, b.dateRead, {iso("f.raw_value")} IS NULL
  FROM search_hits h JOIN bronze b ON h.file_name = b.file_name AND b.kind = 'search',
  LATERAL (VALUES ('snippet.publishedAt', h.item.snippet.publishedAt),
                  ('snippet.publishTime', h.item.snippet.publishTime)) AS f(field, raw_value)
  UNION ALL
  SELECT 'videos', v.file_name, v.position, f.field, f.raw_value, b.dateRead,
    CASE WHEN f.field = 'snippet.categoryId' THEN {whole("f.raw_value", "INTEGER")} IS NULL
         ELSE {iso("f.raw_value")} IS NULL END
  FROM video_records v JOIN bronze b ON v.file_name = b.file_name AND b.kind = 'videos',
  LATERAL (VALUES ('snippet.publishedAt', v.item.snippet.publishedAt),
                  ('snippet.categoryId', v.item.snippet.categoryId)) AS f(field, raw_value)
)
SELECT DISTINCT kind, file_name, position, field, raw_value, dateRead FROM checks
WHERE raw_value IS NOT NULL AND failed"""
