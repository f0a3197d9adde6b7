-- Checkouts per UTC date and location of the borrowed item.
SELECT CAST(c.checkout_gmt AS DATE) AS checkout_date, i.location_code, CAST(count(*) AS BIGINT) AS checkouts
FROM checkouts c LEFT JOIN item_record i ON i.id = c.item_record_id GROUP BY ALL
