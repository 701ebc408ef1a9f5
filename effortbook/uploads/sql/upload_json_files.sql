WITH files AS (
    SELECT upload_id, IF(json_type(doc) = 'ARRAY', json_extract(doc, '$[*]'), [doc]) AS objects
    FROM (SELECT *, try_cast(sheets[1].content AS JSON) AS doc FROM uploads)
    WHERE lower(file_name) LIKE '%.json' AND doc IS NOT NULL
), records AS (
    SELECT upload_id, generate_subscripts(objects, 1)::INT AS record_number, unnest(objects) AS item
    FROM files WHERE len([1 FOR o IN objects IF json_type(o) = 'OBJECT']) = len(objects)
), cells AS (
    SELECT upload_id, record_number, f.type, nullif(f.value ->> '$', 'nan') AS cell_value,
           coalesce(nullif(trim(regexp_replace(lower(f.key), '[^a-z0-9]+', '_', 'g'), '_'), ''),
               'col')
               AS column_name
    FROM records, json_each(item) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY upload_id, record_number, column_name)
), headers AS (
    SELECT upload_id, column_name, bool_or(type IN ('OBJECT', 'ARRAY')) AS is_json_column
    FROM cells GROUP BY ALL
)
SELECT upload_id, record_number, column_name, cell_value, is_json_column
FROM records JOIN headers USING (upload_id)
LEFT JOIN cells USING (upload_id, record_number, column_name)
