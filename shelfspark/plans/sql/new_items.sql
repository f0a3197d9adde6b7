-- Items created on or after the anchored cutoff of 2026-01-14 (2026-01-01).
SELECT id AS item_record_id, barcode, location_code, record_creation_date_gmt AS created,
       DATE '2026-01-01' AS cutoff_date
FROM item_record WHERE CAST(record_creation_date_gmt AS DATE) >= DATE '2026-01-01'
