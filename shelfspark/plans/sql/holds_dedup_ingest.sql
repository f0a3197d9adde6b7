-- Each hold once.
SELECT DISTINCT id, patron_record_id, record_id, placed_gmt, status, pickup_location_code, is_frozen, expires_gmt
FROM holds
