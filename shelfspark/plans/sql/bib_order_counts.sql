-- Open and all orders of each bib.
SELECT p.bib_record_id,
       CAST(count(DISTINCT CASE WHEN o.order_status_code = 'o' THEN o.id END) AS BIGINT) AS open_orders,
       CAST(count(DISTINCT o.id) AS BIGINT) AS all_orders
FROM bib_record_property p LEFT JOIN order_record o ON o.bib_record_id = p.bib_record_id
GROUP BY p.bib_record_id
