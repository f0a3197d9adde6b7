-- Bibs with copies, none of which has a volume field with content.
WITH l AS (SELECT DISTINCT bib_record_id, item_record_id FROM bib_record_item_record_link),
vol AS (SELECT DISTINCT record_id FROM varfield WHERE varfield_type_code = 'v' AND content IS NOT NULL)
SELECT bib_record_id, CAST(count(*) AS BIGINT) AS linked_items FROM l
WHERE bib_record_id NOT IN (SELECT l2.bib_record_id FROM l l2 JOIN vol ON vol.record_id = l2.item_record_id)
GROUP BY bib_record_id
