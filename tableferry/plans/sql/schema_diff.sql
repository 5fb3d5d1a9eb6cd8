WITH judged AS (
    SELECT full_name, col_name,
           unnest(CASE
               WHEN target_position IS NULL THEN ['missing']
               WHEN source_position IS NULL THEN ['extra']
               ELSE [
                   if(s.data_type IS DISTINCT FROM t.data_type, 'type', NULL),
                   if(s.is_nullable IS DISTINCT FROM t.is_nullable, 'nullability', NULL),
                   if(s.col_comment IS DISTINCT FROM t.col_comment, 'comment', NULL),
                   if(source_position <> target_position, 'position', NULL)
               ] END) AS difference,
           s.data_type AS source_type, t.data_type AS target_type, source_position, target_position
    FROM (SELECT *, source_entry AS s, target_entry AS t FROM {{column_pairs}})
)
SELECT * FROM judged WHERE difference IS NOT NULL
