-- Top 50 titles by distinct recent holds, ties by record number.
WITH h AS (SELECT DISTINCT id, record_id FROM holds WHERE CAST(placed_gmt AS DATE) > DATE '2026-01-07'),
first_bib AS (SELECT item_record_id, min(bib_record_id) AS bib FROM bib_record_item_record_link GROUP BY 1),
mapped AS (
  SELECT h.id, CASE WHEN m.record_type_code = 'b' THEN h.record_id
                    WHEN m.record_type_code = 'i' THEN f.bib END AS bib
  FROM h LEFT JOIN record_metadata m ON m.id = h.record_id
  LEFT JOIN first_bib f ON f.item_record_id = h.record_id),
counted AS (
  SELECT bib, count(DISTINCT id) AS n FROM mapped WHERE bib IS NOT NULL GROUP BY bib HAVING count(DISTINCT id) >= 2),
titled AS (
  SELECT c.bib, c.n, m.record_num, p.best_title, p.best_author
  FROM counted c JOIN bib_record_property p ON p.bib_record_id = c.bib JOIN record_metadata m ON m.id = c.bib)
SELECT CAST(row_number() OVER (ORDER BY n DESC, record_num) AS BIGINT) AS rank,
       'b' || record_num || 'a' AS bib_number, best_title AS title, best_author AS author,
       CAST(n AS BIGINT) AS holds_on_title
FROM titled ORDER BY n DESC, record_num LIMIT 50
