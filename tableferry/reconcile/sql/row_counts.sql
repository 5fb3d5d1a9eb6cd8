-- Each distinct whole row, and how often each side holds it.
SELECT * EXCLUDE (side), count(*) FILTER (side = 'source') AS in_source,
       count(*) FILTER (side = 'target') AS in_target
FROM {{both_sides}}
GROUP BY ALL
