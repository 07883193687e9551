"""Reference SQL of the source-side queries, for DuckDB over the source tables as views."""

from __future__ import annotations

NEW_CAMPAIGN_FILE_SCAN = """
SELECT file_name, file_modified_at, CAST(count(DISTINCT line_no) AS BIGINT) AS lines
FROM campaign_lines WHERE file_modified_at > TIMESTAMPTZ '2026-10-01 00:00:00+00'
GROUP BY file_name, file_modified_at"""

INCREMENTAL_EXTRACT_CUSTOMERS = """
SELECT * FROM customer_landing WHERE _updated_at > TIMESTAMPTZ '2026-12-15 00:00:00+00'"""

BRONZE_RETENTION_SPLIT = """
SELECT *, CASE WHEN _loaded_at < TIMESTAMPTZ '2026-10-03 00:00:00+00' THEN 'archive' ELSE 'hot' END AS tier
FROM order_landing"""
