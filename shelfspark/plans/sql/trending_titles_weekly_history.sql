-- Trending top 50 for each weekly run date from 2025-10-08 to 2026-01-14 (placed dates d-6..d).
WITH runs AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2025-10-08', DATE '2026-01-15', INTERVAL 7 DAY) t(d)),
h AS (SELECT DISTINCT id, record_id, CAST(placed_gmt AS DATE) AS placed_date FROM holds),
first_bib AS (SELECT item_record_id, min(bib_record_id) AS bib FROM bib_record_item_record_link GROUP BY 1),
mapped AS (
  SELECT h.id, h.placed_date, CASE WHEN m.record_type_code = 'b' THEN h.record_id
                    WHEN m.record_type_code = 'i' THEN f.bib END AS bib
  FROM h LEFT JOIN record_metadata m ON m.id = h.record_id
  LEFT JOIN first_bib f ON f.item_record_id = h.record_id),
counted AS (
  SELECT r.run_date, bib, count(DISTINCT id) AS n
  FROM runs r JOIN mapped ON mapped.placed_date BETWEEN r.run_date - 6 AND r.run_date
  WHERE bib IS NOT NULL GROUP BY ALL HAVING count(DISTINCT id) >= 2),
ranked AS (
  SELECT c.*, m.record_num, p.best_title, p.best_author,
         row_number() OVER (PARTITION BY run_date ORDER BY n DESC, m.record_num) AS rk
  FROM counted c JOIN bib_record_property p ON p.bib_record_id = c.bib JOIN record_metadata m ON m.id = c.bib)
SELECT run_date, CAST(rk AS BIGINT) AS rank, 'b' || record_num || 'a' AS bib_number, best_title AS title,
       best_author AS author, CAST(n AS BIGINT) AS holds_on_title
FROM ranked WHERE rk <= 50
