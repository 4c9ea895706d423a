"""DuckDB SQL stating what the landing and publishing jobs return."""

from __future__ import annotations

from vidpulse.plans import gold_sql

LAND_ENVELOPES_SQL = """
WITH docs AS (
  SELECT path, container, regexp_extract(path, '[^/]*$') AS file_name FROM landing_files
  WHERE regexp_extract(path, '[^/]*$') LIKE '%.json' AND regexp_extract(path, '[^/]*$') <> 'watermark.json'
),
items AS (
  SELECT DISTINCT 'search' AS container, file_name, position, item.snippet.channelId AS id FROM search_hits
  UNION ALL SELECT DISTINCT 'channels', file_name, position, item.id FROM channel_stats
  UNION ALL SELECT DISTINCT 'videos', file_name, position, item.id FROM video_records
),
firsts AS (
  SELECT container, file_name, id AS first_id, count(*) OVER (PARTITION BY container, file_name) AS n FROM items
  QUALIFY row_number() OVER (PARTITION BY container, file_name ORDER BY position) = 1
)
SELECT d.path, d.container, CAST(coalesce(f.n, 0) AS BIGINT) AS n_items, f.first_id
FROM docs d LEFT JOIN firsts f ON d.container = f.container AND d.file_name = f.file_name"""

PUBLISH_GOLD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({sql})"
    for name, sql in [
        ("pop_channels", gold_sql.POP_CHANNELS_SQL),
        ("growing_channels", gold_sql.GROWING_CHANNELS_SQL),
        ("uploads_month", gold_sql.UPLOADS_MONTH_SQL),
        ("uploads_week", gold_sql.UPLOADS_WEEK_SQL),
    ]
)
