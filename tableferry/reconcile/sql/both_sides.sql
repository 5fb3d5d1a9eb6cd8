-- The rows of both tables, with each map as a sorted list so that its entry order does not count.
SELECT * REPLACE (list_sort(map_entries(attrs)) AS attrs)
FROM (SELECT 'source' AS side, * FROM shipments UNION ALL SELECT 'target', * FROM shipments_copy)
