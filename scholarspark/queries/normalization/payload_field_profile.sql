WITH lines AS (
    SELECT line_id, batch_id, count(*) OVER (PARTITION BY batch_id) AS batch_lines,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS item
    FROM work_lines
),
members AS (
    SELECT line_id, batch_id, batch_lines, entry.key AS field_name,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(entry.type)
                ELSE 'number' END AS json_type
    FROM lines, json_each(item) entry
    -- Of two members with one name, the last counts.
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY line_id, entry.key)
    UNION ALL
    SELECT line_id, batch_id, batch_lines, '', 'unreadable' FROM lines WHERE item IS NULL
)
SELECT batch_id, field_name, json_type, count(*) AS line_count, count(*) / max(batch_lines) AS line_share,
       min(line_id) AS first_line_id
FROM members
GROUP BY ALL
