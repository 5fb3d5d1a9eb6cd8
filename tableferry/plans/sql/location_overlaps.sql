WITH placed AS (SELECT * FROM {{object_folders}} WHERE side = 'source' AND is_table)
SELECT own.full_name, own.folder,
       count(*) FILTER (own.folder = other.folder) AS same_count,
       count(*) FILTER (starts_with(own.folder, other.folder || '/')) AS outer_count,
       count(*) FILTER (starts_with(other.folder, own.folder || '/')) AS inner_count,
       count(*) FILTER (other.object_type = 'MANAGED') AS managed_overlaps
FROM placed AS own
JOIN placed AS other ON own.full_name <> other.full_name AND (
    starts_with(own.folder || '/', other.folder || '/') OR starts_with(other.folder, own.folder || '/'))
GROUP BY ALL
