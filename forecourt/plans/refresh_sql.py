"""DuckDB reference queries for the crawl log jobs, used by tests to verify job output."""

RECENT_CRAWL_LOGS = """
SELECT source_name,
       (row_number() OVER (PARTITION BY source_name ORDER BY started_at DESC, id DESC))::INT
           AS recency,
       id, success, started_at, completed_at, success IS TRUE AND completed_at IS NULL AS is_open
FROM scraping_logs QUALIFY recency <= 3
"""

CLOSE_CRAWL_LOGS = """
WITH closing AS (
    SELECT id, source_name FROM scraping_logs WHERE success AND completed_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY started_at DESC, id DESC) = 1
), fetched AS (
    SELECT DISTINCT run_id, url, string_split(rtrim(url, '/'), '/')[-1] AS listing FROM detail_pages
), unknown AS (
    SELECT * FROM fetched WHERE NOT EXISTS (FROM cars WHERE external_id = listing)
)
SELECT id, source_name, true AS closed_now, TIMESTAMP '2025-12-31' AS completed_at,
       (SELECT count(*) FROM fetched WHERE run_id = id)::INT AS cars_scraped,
       (SELECT count(*) FROM unknown WHERE run_id = id)::INT AS cars_new, 0 AS cars_updated,
       (SELECT count(*) FROM unknown JOIN image_files ON file_name = listing || '.jpg'
        WHERE run_id = id)::INT AS images_downloaded
FROM closing
UNION ALL
SELECT id, source_name, false, completed_at, cars_scraped, cars_new, cars_updated, images_downloaded
FROM scraping_logs ANTI JOIN closing USING (id)
"""
