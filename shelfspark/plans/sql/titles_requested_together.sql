-- Pairs of titles that at least 3 patrons requested, with the share of common patrons.
WITH first_bib AS (SELECT item_record_id, min(bib_record_id) AS bib FROM bib_record_item_record_link GROUP BY 1),
requests AS (
  SELECT DISTINCT h.patron_record_id AS patron,
         CASE WHEN m.record_type_code = 'b' THEN h.record_id WHEN m.record_type_code = 'i' THEN f.bib END AS bib
  FROM holds h LEFT JOIN record_metadata m ON m.id = h.record_id LEFT JOIN first_bib f ON f.item_record_id = h.record_id),
totals AS (SELECT bib, count(*) AS n FROM requests WHERE bib IS NOT NULL GROUP BY bib),
pairs AS (SELECT a.bib AS one, b.bib AS other, count(*) AS n FROM requests a JOIN requests b ON a.patron = b.patron AND a.bib < b.bib
          GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.one AS bib_record_id, p.other AS other_bib_record_id, CAST(p.n AS BIGINT) AS patrons, CAST(x.n AS BIGINT) AS bib_patrons,
       CAST(y.n AS BIGINT) AS other_patrons, CAST(p.n AS DOUBLE) / (x.n + y.n - p.n) AS similarity
FROM pairs p JOIN totals x ON x.bib = p.one JOIN totals y ON y.bib = p.other
