-- Per pickup location, the 10 titles with most distinct recent holds (at least 2).
WITH h AS (SELECT DISTINCT id, record_id, pickup_location_code FROM holds
           WHERE CAST(placed_gmt AS DATE) > DATE '2026-01-07'),
first_bib AS (SELECT item_record_id, min(bib_record_id) AS bib FROM bib_record_item_record_link GROUP BY 1),
mapped AS (
  SELECT h.id, h.pickup_location_code, CASE WHEN m.record_type_code = 'b' THEN h.record_id
                    WHEN m.record_type_code = 'i' THEN f.bib END AS bib
  FROM h LEFT JOIN record_metadata m ON m.id = h.record_id
  LEFT JOIN first_bib f ON f.item_record_id = h.record_id),
counted AS (
  SELECT pickup_location_code, bib, count(DISTINCT id) AS n FROM mapped WHERE bib IS NOT NULL
  GROUP BY ALL HAVING count(DISTINCT id) >= 2),
ranked AS (
  SELECT c.*, m.record_num, p.best_title,
         row_number() OVER (PARTITION BY pickup_location_code ORDER BY n DESC, m.record_num) AS rk
  FROM counted c JOIN bib_record_property p ON p.bib_record_id = c.bib JOIN record_metadata m ON m.id = c.bib)
SELECT pickup_location_code, CAST(rk AS BIGINT) AS rank, 'b' || record_num || 'a' AS bib_number,
       best_title AS title, CAST(n AS BIGINT) AS holds_on_title
FROM ranked WHERE rk <= 10
