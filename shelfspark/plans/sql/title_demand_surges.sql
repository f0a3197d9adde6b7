-- The first day a title's score reaches 70.  With p the running sum of 14 * holds - baseline,
-- the score of a day is p minus the lowest p so far, the start (0) included.
WITH first_bib AS (SELECT item_record_id, min(bib_record_id) AS bib FROM bib_record_item_record_link GROUP BY 1),
h AS (SELECT DISTINCT id, record_id, CAST(placed_gmt AS DATE) AS day FROM holds
      WHERE CAST(placed_gmt AS DATE) BETWEEN DATE '2025-10-09' AND DATE '2026-01-14'),
counted AS (
  SELECT CASE WHEN m.record_type_code = 'b' THEN h.record_id WHEN m.record_type_code = 'i' THEN f.bib END AS bib, day, count(*) AS n
  FROM h LEFT JOIN record_metadata m ON m.id = h.record_id LEFT JOIN first_bib f ON f.item_record_id = h.record_id GROUP BY 1, 2),
usual AS (SELECT bib, greatest(4, coalesce(sum(n) FILTER (WHERE day < DATE '2025-11-06'), 0)) AS baseline
          FROM counted WHERE bib IS NOT NULL GROUP BY bib),
days AS (SELECT bib, baseline, CAST(d AS DATE) AS day FROM usual, generate_series(DATE '2025-11-06', DATE '2026-01-14', INTERVAL 1 DAY) g(d)),
sums AS (SELECT days.bib, baseline, days.day, coalesce(n, 0) AS n,
                sum(14 * coalesce(n, 0) - baseline) OVER (PARTITION BY days.bib ORDER BY days.day) AS p
         FROM days LEFT JOIN counted c ON c.bib = days.bib AND c.day = days.day),
scores AS (SELECT *, p - least(0, min(p) OVER (PARTITION BY bib ORDER BY day)) AS score FROM sums),
surges AS (SELECT bib, min(day) AS surge FROM scores WHERE score >= 70 GROUP BY bib),
rises AS (SELECT u.bib, surge, coalesce(max(day) FILTER (WHERE score = 0) + 1, DATE '2025-11-06') AS rise
          FROM surges u JOIN scores s ON s.bib = u.bib AND s.day < u.surge OR s.bib = u.bib AND s.day = u.surge GROUP BY 1, 2)
SELECT r.bib AS bib_record_id, CAST(max(baseline) AS BIGINT) AS baseline, CAST(rise AS DATE) AS rise_date, surge AS surge_date,
       CAST(sum(n) AS BIGINT) AS holds
FROM rises r JOIN scores s ON s.bib = r.bib AND s.day BETWEEN rise AND surge GROUP BY r.bib, rise, surge
