-- Titles without copies, with their orders and open orders.
SELECT p.bib_record_id, CAST(count(DISTINCT o.id) AS BIGINT) AS orders,
       CAST(count(DISTINCT CASE WHEN o.order_status_code = 'o' THEN o.id END) AS BIGINT) AS open_orders
FROM bib_record_property p LEFT JOIN order_record o ON o.bib_record_id = p.bib_record_id
WHERE p.bib_record_id NOT IN (SELECT bib_record_id FROM bib_record_item_record_link)
GROUP BY p.bib_record_id
