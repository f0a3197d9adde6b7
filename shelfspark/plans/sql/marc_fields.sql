-- MARC fields of the 'blm' holdings records in long form.
WITH l AS (SELECT DISTINCT bib_record_id, item_record_id FROM bib_record_item_record_link),
vol AS (SELECT DISTINCT record_id FROM varfield WHERE varfield_type_code = 'v' AND content IS NOT NULL),
single AS (SELECT DISTINCT bib_record_id FROM l
           WHERE bib_record_id NOT IN (SELECT l2.bib_record_id FROM l l2 JOIN vol ON vol.record_id = l2.item_record_id)),
owned AS (SELECT l.bib_record_id FROM l JOIN item_record i ON i.id = l.item_record_id
          WHERE starts_with(i.location_code, 'blm') AND i.item_status_code IS NOT NULL
            AND i.item_status_code NOT IN ('w', '$', 'z')
          UNION SELECT bib_record_id FROM order_record WHERE accounting_unit_code_num = 5 AND order_status_code IN ('o', 'q')),
isbn AS (SELECT record_id, coalesce(string_agg(DISTINCT nullif(regexp_extract(content, '^[0-9]{9,12}[0-9|X]'), ''), '|'
                        ORDER BY nullif(regexp_extract(content, '^[0-9]{9,12}[0-9|X]'), '')), '') AS isbns
         FROM varfield WHERE marc_tag = '020' AND tag = 'a' GROUP BY record_id),
kept AS (SELECT s.bib_record_id, isbn.isbns FROM single s
         JOIN isbn ON isbn.record_id = s.bib_record_id
         JOIN bib_record_property p ON p.bib_record_id = s.bib_record_id
         WHERE s.bib_record_id IN (SELECT bib_record_id FROM owned)
           AND p.material_code IN ('2', 'f', '9', 'a', 'e', 'o', 'p', 't')),
rec AS (SELECT k.bib_record_id AS record_id,
               coalesce(nullif(regexp_extract(v.content, '[0-9]+'), ''), '') AS control_number,
               CASE WHEN k.isbns = '' THEN []
                    ELSE string_split(k.isbns, '|')[1:coalesce(nullif(list_position(string_split(k.isbns, '|'), ''), 0) - 1,
                                                               len(string_split(k.isbns, '|')))] END AS isbn_list
        FROM kept k LEFT JOIN varfield v ON v.record_id = k.bib_record_id AND v.marc_tag = '001')
SELECT record_id, control_number, 0 AS field_index, '001' AS tag, control_number AS data FROM rec
UNION ALL
SELECT record_id, control_number, CAST(i AS INTEGER), '020', isbn_list[i]
FROM rec, range(1, len(isbn_list) + 1) t(i)
