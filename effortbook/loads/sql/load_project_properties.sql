WITH entries AS (
    SELECT project_id, place, entry.prop_key, entry.prop_value
    FROM (
        SELECT *, unnest(properties) AS entry, generate_subscripts(properties, 1) AS place
        FROM current_projects
    )
    WHERE entry.prop_key IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY project_id, entry.prop_key)
)
SELECT project_id, 'proj_' || project_id AS record_id, project_key,
       count(prop_key)::INT AS property_count, (count(prop_key) - count(prop_value))::INT
           AS null_values,
       '{' || string_agg(to_json(prop_key) || ':' || coalesce(to_json(prop_value), 'null'), ','
                         ORDER BY place) || '}' AS packed
FROM current_projects LEFT JOIN entries USING (project_id)
GROUP BY ALL
