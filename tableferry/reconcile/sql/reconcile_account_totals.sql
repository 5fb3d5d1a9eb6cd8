SELECT account_id,
       count(*) FILTER (side = 'source') AS source_rows,
       count(*) FILTER (side = 'target') AS target_rows,
       coalesce(sum(amount) FILTER (side = 'source'), 0) AS source_amount,
       coalesce(sum(amount) FILTER (side = 'target'), 0) AS target_amount,
       source_rows - target_rows AS row_difference,
       source_amount - target_amount AS amount_difference
FROM {{both_sides}}
WHERE ship_day IN (SELECT ship_day FROM shipments INTERSECT SELECT ship_day FROM shipments_copy)
GROUP BY account_id
HAVING row_difference <> 0 OR amount_difference <> 0
