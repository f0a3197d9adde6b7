-- Items with more than one distinct upper-cased call number (null counts as a value).
WITH cn AS (SELECT DISTINCT i.id, i.location_code, upper(p.index_entry) AS call_number
            FROM item_record i JOIN phrase_entry p ON p.record_id = i.id AND p.index_tag = 'c')
SELECT id AS item_record_id, location_code,
       list_sort(list(call_number) FILTER (WHERE call_number IS NOT NULL)) AS call_numbers,
       bool_or(call_number IS NULL) AS has_null
FROM cn GROUP BY id, location_code HAVING count(*) > 1
