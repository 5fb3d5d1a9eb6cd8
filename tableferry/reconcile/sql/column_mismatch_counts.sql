WITH paired AS (
    SELECT * REPLACE (weight + 0.0 AS weight) FROM {{both_sides}}
    QUALIFY list_sort(list(side) OVER (PARTITION BY shipment_id)) = ['source', 'target']
), cells AS (
    SELECT * FROM (
        SELECT side, shipment_id, to_json(COLUMNS(* EXCLUDE (side, shipment_id)))::VARCHAR AS '\0'
        FROM paired
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (side, shipment_id))))
)
SELECT column_name, count(*) AS compared,
       count(*) FILTER (s.cell IS DISTINCT FROM t.cell) AS mismatches,
       count(*) FILTER (s.cell IS NOT NULL AND t.cell IS NULL) AS became_null,
       count(*) FILTER (s.cell IS NULL AND t.cell IS NOT NULL) AS was_null,
       min(shipment_id) FILTER (s.cell IS DISTINCT FROM t.cell) AS first_id
FROM cells AS s JOIN cells AS t USING (shipment_id, column_name)
WHERE s.side = 'source' AND t.side = 'target'
GROUP BY column_name
