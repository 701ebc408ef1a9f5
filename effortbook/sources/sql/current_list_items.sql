-- Current items whose fields are a JSON object.
SELECT item_id, list_name, modified, fields
FROM (
    SELECT *, try_cast(item_fields AS JSON) AS fields FROM list_items
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) = 1
)
WHERE json_type(fields) = 'OBJECT'
