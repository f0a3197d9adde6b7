-- ISBN subfields with no leading ISBN.
SELECT varfield_id, record_id AS bib_record_id, content FROM varfield
WHERE marc_tag = '020' AND tag = 'a' AND content IS NOT NULL
  AND NOT regexp_matches(content, '^[0-9]{9,12}[0-9|X]')
