-- References to records that do not exist, per source column and id.
SELECT 'holds.record_id' AS source, record_id, CAST(count(*) AS BIGINT) AS rows FROM holds
WHERE record_id IS NOT NULL AND record_id NOT IN (SELECT id FROM record_metadata) GROUP BY record_id
UNION ALL SELECT 'phrase_entry.record_id', record_id, count(*) FROM phrase_entry
WHERE record_id IS NOT NULL AND record_id NOT IN (SELECT id FROM record_metadata) GROUP BY record_id
UNION ALL SELECT 'varfield.record_id', record_id, count(*) FROM varfield
WHERE record_id IS NOT NULL AND record_id NOT IN (SELECT id FROM record_metadata) GROUP BY record_id
UNION ALL SELECT 'holds.patron_record_id', patron_record_id, count(*) FROM holds
WHERE patron_record_id IS NOT NULL AND patron_record_id NOT IN (SELECT id FROM patron_record) GROUP BY 2
UNION ALL SELECT 'checkouts.patron_record_id', patron_record_id, count(*) FROM checkouts
WHERE patron_record_id IS NOT NULL AND patron_record_id NOT IN (SELECT id FROM patron_record) GROUP BY 2
UNION ALL SELECT 'checkouts.item_record_id', item_record_id, count(*) FROM checkouts
WHERE item_record_id IS NOT NULL AND item_record_id NOT IN (SELECT id FROM item_record) GROUP BY 2
UNION ALL SELECT 'bib_record_item_record_link.item_record_id', item_record_id, count(*) FROM bib_record_item_record_link
WHERE item_record_id IS NOT NULL AND item_record_id NOT IN (SELECT id FROM item_record) GROUP BY 2
UNION ALL SELECT 'bib_record_item_record_link.bib_record_id', bib_record_id, count(*) FROM bib_record_item_record_link
WHERE bib_record_id IS NOT NULL AND bib_record_id NOT IN (SELECT bib_record_id FROM bib_record_property) GROUP BY 2
UNION ALL SELECT 'order_record.bib_record_id', bib_record_id, count(*) FROM order_record
WHERE bib_record_id IS NOT NULL AND bib_record_id NOT IN (SELECT bib_record_id FROM bib_record_property) GROUP BY 2
