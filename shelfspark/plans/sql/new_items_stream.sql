-- Items per UTC creation date and location.
SELECT CAST(record_creation_date_gmt AS DATE) AS created_date, location_code, CAST(count(*) AS BIGINT) AS new_items
FROM item_record GROUP BY ALL
