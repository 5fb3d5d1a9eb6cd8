-- The first entry of each column name, on each side of the tables that both catalogs have.
WITH lists AS (
    SELECT full_name, unnest(['source', 'target']) AS side,
           unnest([s.column_defs, t.column_defs]) AS defs
    FROM source_objects AS s JOIN target_objects AS t USING (full_name)
    WHERE s.object_type IN ('MANAGED', 'EXTERNAL') AND t.object_type IN ('MANAGED', 'EXTERNAL')
), entries AS (
    SELECT full_name, side, unnest(defs) AS entry, generate_subscripts(defs, 1)::INT AS place
    FROM lists
)
SELECT full_name, entry.col_name AS col_name,
       arg_min(entry, place) FILTER (side = 'source') AS source_entry,
       arg_min(entry, place) FILTER (side = 'target') AS target_entry,
       min(place) FILTER (side = 'source') AS source_position,
       min(place) FILTER (side = 'target') AS target_position
FROM entries
WHERE entry.col_name IS NOT NULL
GROUP BY ALL
