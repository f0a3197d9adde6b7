-- Distinct holds per UTC placed date and pickup location.
SELECT CAST(placed_gmt AS DATE) AS placed_date, pickup_location_code, CAST(count(DISTINCT id) AS BIGINT) AS holds
FROM holds GROUP BY ALL
