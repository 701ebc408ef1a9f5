WITH batches AS (
    SELECT item_id, IF(loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00Z', 1, 2) AS batch,
           try_cast(item_fields AS JSON) AS fields
    FROM list_items WHERE list_name = 'project_inventory' AND json_type(fields) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY item_id, batch ORDER BY loaded_at DESC) = 1
), profile AS (
    SELECT lower(f.key) AS column_name, count(*) FILTER (is_stored AND f.type <> 'NULL')
        AS filled_rows,
           min(batch) = 2 AS is_new, max(batch) AS last_batch
    FROM (SELECT *, batch = max(batch) OVER (PARTITION BY item_id) AS is_stored FROM batches),
         json_each(fields) f
    WHERE NOT starts_with(f.key, '__') AND lower(f.key) <> 'item_id'
    GROUP BY ALL
)
SELECT merge_mode, column_name, (SELECT count(DISTINCT item_id) FROM batches) AS table_rows,
       filled_rows, is_new
FROM (SELECT *, unnest(['append', 'sync']) AS merge_mode FROM profile)
WHERE merge_mode = 'append' OR last_batch = (SELECT max(batch) FROM batches)
