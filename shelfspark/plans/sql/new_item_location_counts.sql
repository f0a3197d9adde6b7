-- New items per location: copies, linked titles, countable copies.
WITH n AS (SELECT * FROM item_record WHERE CAST(record_creation_date_gmt AS DATE) >= DATE '2026-01-01')
SELECT n.location_code, CAST(count(DISTINCT n.id) AS BIGINT) AS new_items,
       CAST(count(DISTINCT l.bib_record_id) AS BIGINT) AS titles,
       CAST(count(DISTINCT CASE WHEN n.item_status_code IS NOT NULL
             AND n.item_status_code NOT IN ('m','n','z','t','s','$','d','8','w','y') THEN n.id END) AS BIGINT) AS countable
FROM n LEFT JOIN bib_record_item_record_link l ON l.item_record_id = n.id
GROUP BY n.location_code
