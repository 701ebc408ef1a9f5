WITH numbered AS (
    SELECT *, count(*) FILTER (restore_version IS NULL) OVER (PARTITION BY dataset ORDER BY upload_id) AS known
    FROM uploads
), applied AS (
    SELECT *, coalesce(restore_version, known)::INT AS version FROM numbered
    WHERE version BETWEEN 1 AND known
)
SELECT dataset, version, upload_id,
       IF(file_name LIKE '%.%', lower(string_split(file_name, '.')[-1]), 'unknown') AS file_type,
       coalesce(len(sheets), 0)::INT AS sheet_count,
       coalesce(list_sum([strlen(s.content) FOR s IN sheets]), 0)::BIGINT AS size_bytes,
       IF(version = max_by(version, upload_id) OVER d, 'active', 'archived') AS status,
       coalesce(version = max_by(version, upload_id)
           FILTER (restore_version IS NOT NULL OR activate IS NOT FALSE) OVER d, false)
               AS is_published
FROM applied WINDOW d AS (PARTITION BY dataset)
QUALIFY restore_version IS NULL
