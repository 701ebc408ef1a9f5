SELECT conv_id, IF(length(opening) > 36, opening[:36] || '…', opening) AS title, messages
FROM (
    SELECT conv_id, count(*) AS messages,
           first(text ORDER BY turn NULLS LAST, text) FILTER (role = 'user' AND text IS NOT NULL)
               AS opening
    FROM conversations GROUP BY conv_id
)
ORDER BY conv_id DESC LIMIT 30
