-- Numeric control number of every 001 field.
SELECT varfield_id, record_id AS bib_record_id, content,
       coalesce(nullif(regexp_extract(content, '[0-9]+'), ''), '') AS control_number
FROM varfield WHERE marc_tag = '001'
