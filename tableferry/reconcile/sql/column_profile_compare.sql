WITH plain AS (
    SELECT * EXCLUDE (seal, tags, attrs, parcel) REPLACE (weight + 0.0 AS weight) FROM {{both_sides}}
), cells AS (
    SELECT *, column_name IN ('carrier', 'stage', 'origin', 'destination', 'note', 'scan_path') AS is_text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM plain)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (side))))
)
SELECT column_name,
       count(*) FILTER (side = 'source' AND cell IS NULL) AS source_nulls,
       count(*) FILTER (side = 'target' AND cell IS NULL) AS target_nulls,
       count(DISTINCT cell) FILTER (side = 'source') AS source_distinct,
       count(DISTINCT cell) FILTER (side = 'target') AS target_distinct,
       if(is_text, coalesce(sum(length(cell)) FILTER (side = 'source'), 0), NULL)::BIGINT AS source_chars,
       if(is_text, coalesce(sum(length(cell)) FILTER (side = 'target'), 0), NULL)::BIGINT AS target_chars,
       [source_nulls, source_distinct, source_chars]
           IS NOT DISTINCT FROM [target_nulls, target_distinct, target_chars] AS same_profile
FROM cells
GROUP BY column_name, is_text
