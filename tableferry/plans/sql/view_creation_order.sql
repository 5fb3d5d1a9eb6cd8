WITH RECURSIVE reached AS MATERIALIZED {{view_reach}},
stacked AS MATERIALIZED (SELECT * FROM {{view_references}} WHERE referenced_type = 'VIEW'),
blocked AS MATERIALIZED (
    SELECT view_name FROM reached
    WHERE referenced_name IN (SELECT view_name FROM reached WHERE view_name = referenced_name)
), chains (full_name, steps) AS (
    SELECT full_name, 1 FROM source_objects WHERE object_type = 'VIEW'
    UNION
    SELECT view_name, steps + 1
    FROM chains JOIN stacked ON referenced_name = full_name
    WHERE view_name NOT IN (SELECT view_name FROM blocked)
)
SELECT full_name,
       (SELECT count(*) FROM stacked WHERE view_name = full_name)::INT AS view_inputs,
       if(full_name IN (SELECT view_name FROM blocked), NULL, max(steps)) AS wave,
       full_name IN (SELECT view_name FROM blocked) AS blocked_by_loop
FROM chains
GROUP BY full_name
