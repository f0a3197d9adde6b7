-- Distinct upper-cased call numbers of each item.
SELECT i.id AS item_record_id, upper(p.index_entry) AS call_number, CAST(count(*) AS BIGINT) AS entries
FROM item_record i JOIN phrase_entry p ON p.record_id = i.id AND p.index_tag = 'c'
GROUP BY 1, 2
