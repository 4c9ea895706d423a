"""DuckDB SQL stating what the ingest jobs return (see ``silver_sql``)."""

from __future__ import annotations

from vidpulse.plans.silver_sql import MANIFEST_CTE, channel_rows, search_rows, video_rows

_WATERMARKS = """
kinds AS (SELECT * FROM (VALUES ('search'), ('channels'), ('videos')) AS t(kind)),
stored AS (
  SELECT kind, max(CAST(try_strptime(watermark, '%Y-%m-%d') AS DATE)) AS wm FROM watermarks GROUP BY kind
),
wm AS (
  SELECT k.kind, coalesce(s.wm, DATE '1970-01-01') AS watermark FROM kinds k LEFT JOIN stored s ON k.kind = s.kind
)"""

LANDING_MANIFEST_SQL = f"""WITH {MANIFEST_CTE}
SELECT path, file_name, container, valid, kind, phrase, dateRead, capturedAt, bronze_name, size_bytes, modified_at
FROM manifest"""

LANDING_SELECTION_SQL = f"""WITH {MANIFEST_CTE}, {_WATERMARKS},
winners AS (SELECT kind, phrase, dateRead, path AS winner FROM bronze)
SELECT m.path, m.kind, m.phrase, m.dateRead,
  CASE WHEN NOT (m.valid AND m.kind IN ('search', 'channels', 'videos')) THEN 'invalid_name'
       WHEN m.dateRead <= w.watermark THEN 'late'
       WHEN x.winner <> m.path THEN 'superseded'
       ELSE 'copied' END AS reason
FROM manifest m LEFT JOIN wm w ON m.kind = w.kind
LEFT JOIN winners x ON m.kind = x.kind AND m.phrase = x.phrase AND m.dateRead = x.dateRead"""

LANDING_SELECTION_SQL = f"""SELECT path, kind, phrase, dateRead, reason = 'copied' AS selected, reason
FROM ({LANDING_SELECTION_SQL})"""

ADVANCE_WATERMARK_SQL = f"""WITH {MANIFEST_CTE}, {_WATERMARKS},
newer AS (
  SELECT s.kind, max(s.dateRead) AS newest, count(DISTINCT s.dateRead) AS n
  FROM snapshots s JOIN wm w ON s.kind = w.kind WHERE s.dateRead > w.watermark GROUP BY s.kind
)
SELECT w.kind, w.watermark AS old_watermark, greatest(w.watermark, coalesce(n.newest, w.watermark)) AS new_watermark,
  CAST(coalesce(n.n, 0) AS BIGINT) AS n_new_days
FROM wm w LEFT JOIN newer n ON w.kind = n.kind"""

LATE_LANDING_FILES_SQL = f"""WITH {MANIFEST_CTE}, {_WATERMARKS}
SELECT s.path, s.kind, s.phrase, s.dateRead, w.watermark, s.modified_at,
  CAST(greatest(floor(date_diff('second', CAST(s.dateRead + INTERVAL 1 DAY AS TIMESTAMP), s.modified_at) / 86400), 0) AS INTEGER)
    AS days_late
FROM snapshots s JOIN wm w ON s.kind = w.kind WHERE s.dateRead <= w.watermark"""

SNAPSHOT_COVERAGE_SQL = f"""WITH {MANIFEST_CTE},
per_phrase AS (SELECT kind, dateRead, phrase, count(*) AS files FROM snapshots GROUP BY ALL)
SELECT kind, dateRead, count(*) AS n_phrases, CAST(sum(files) AS BIGINT) AS n_files,
  count(*) FILTER (WHERE files > 1) AS n_recaptured
FROM per_phrase GROUP BY ALL"""

SNAPSHOT_NAMES_SQL = """
SELECT t.term, k.kind,
  k.kind || '-' || replace(t.term, ' ', '-') || '-2024-06-01-000507.json' AS file_name,
  k.kind || '-' || replace(t.term, ' ', '-') || '-2024-06-01.json' AS bronze_name
FROM search_terms t, (VALUES ('search'), ('channels'), ('videos')) AS k(kind)
WHERE t.enabled"""

_ITEM_COUNTS = """
items AS (
  SELECT 'search' AS kind, file_name, count(DISTINCT position) AS n FROM search_hits GROUP BY file_name
  UNION ALL SELECT 'channels', file_name, count(DISTINCT position) FROM channel_stats GROUP BY file_name
  UNION ALL SELECT 'videos', file_name, count(DISTINCT position) FROM video_records GROUP BY file_name
)"""

BRONZE_FULL_LOAD_SQL = f"""WITH {MANIFEST_CTE}, {_ITEM_COUNTS}
SELECT b.kind, b.phrase, b.dateRead, b.bronze_name, b.path, b.capturedAt, CAST(coalesce(i.n, 0) AS BIGINT) AS n_items
FROM bronze b LEFT JOIN items i ON b.kind = i.kind AND b.file_name = i.file_name"""

LANDING_TO_BRONZE_SQL = f"""WITH {MANIFEST_CTE}, {_WATERMARKS}, {_ITEM_COUNTS}
SELECT b.kind, b.phrase, b.dateRead, b.bronze_name, b.path, b.capturedAt, CAST(coalesce(i.n, 0) AS BIGINT) AS n_items
FROM bronze b JOIN wm w ON b.kind = w.kind
LEFT JOIN items i ON b.kind = i.kind AND b.file_name = i.file_name
WHERE b.dateRead > w.watermark"""

REFRESH_ALL_SQL = f"""SELECT kind, new_watermark AS watermark FROM ({ADVANCE_WATERMARK_SQL})"""

INGEST_LANDED_DOCUMENTS_SQL = f"""WITH {MANIFEST_CTE}, {_WATERMARKS}, {_ITEM_COUNTS},
copied AS (SELECT b.* FROM bronze b JOIN wm w ON b.kind = w.kind WHERE b.dateRead > w.watermark),
silver AS (
  SELECT file_name, count(*) AS n FROM ({search_rows("copied", ", b.file_name")}) GROUP BY file_name
  UNION ALL SELECT file_name, count(*) FROM ({channel_rows("copied", ", b.file_name")}) GROUP BY file_name
  UNION ALL SELECT file_name, count(*) FROM ({video_rows("copied", ", b.file_name")}) GROUP BY file_name
)
SELECT c.kind, c.phrase, c.dateRead, c.bronze_name, f.etag, f.next_page_token, f.region_code, f.total_results, f.results_per_page,
  CAST(coalesce(i.n, 0) AS BIGINT) AS n_items, CAST(coalesce(s.n, 0) AS BIGINT) AS n_silver_rows
FROM copied c JOIN landing_files f ON f.path = c.path
LEFT JOIN items i ON c.kind = i.kind AND c.file_name = i.file_name LEFT JOIN silver s ON c.file_name = s.file_name"""
