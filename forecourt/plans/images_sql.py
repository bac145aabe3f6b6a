"""DuckDB SQL reference queries used by the tests to verify the image jobs' output."""

REPAIR_IMAGE_FLAGS = """
WITH checked AS (
    SELECT id, external_id, image_path AS path, image_downloaded AS flag,
           CASE WHEN image_downloaded AND coalesce(image_path, '') = '' THEN 'no_path'
                WHEN image_downloaded AND string_split(image_path, '/')[-1]
                     NOT IN (SELECT file_name FROM image_files) THEN 'file_missing' END AS cleared
    FROM cars
), searched AS (
    SELECT *, (flag IS NOT TRUE OR cleared IS NOT NULL)
              AND EXISTS (FROM image_files WHERE file_name = external_id || '.jpg') AS found
    FROM checked
)
SELECT id,
       CASE WHEN found THEN 'images/' || external_id || '.jpg'
            WHEN cleared = 'no_path' THEN NULL ELSE path END AS image_path,
       CASE WHEN found THEN true
            WHEN cleared IS NOT NULL THEN false ELSE flag END AS image_downloaded,
       cleared, found
FROM searched
"""

MISSING_IMAGE_WORKLIST = """
SELECT row_no, external_id, image_url, external_id || '.jpg' AS file_name,
       CASE WHEN lower(coalesce(image_url, '')) IN ('', 'nan') THEN 'no_url'
            WHEN external_id || '.jpg' IN (SELECT f.file_name FROM image_files f) THEN 'exists'
            ELSE 'to_fetch' END AS status
FROM raw_listings WHERE external_id <> ''
"""

AUDIT_IMAGE_FOLDER = """
SELECT file_name, size_bytes,
       CASE WHEN file_name IN (SELECT string_split(image_path, '/')[-1] FROM cars) THEN 'in_use'
            WHEN file_name IN (SELECT external_id || '.jpg' FROM cars) THEN 'unclaimed'
            ELSE 'orphan' END AS usage,
       size_bytes = 0 AS is_empty
FROM image_files
"""
