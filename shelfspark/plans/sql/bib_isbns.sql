-- ISBNs of each record with 020 $a subfields: joined text, list up to the first empty token, count.
WITH s AS (SELECT record_id, nullif(regexp_extract(content, '^[0-9]{9,12}[0-9|X]'), '') AS isbn
           FROM varfield WHERE marc_tag = '020' AND tag = 'a'),
g AS (SELECT record_id, coalesce(string_agg(DISTINCT isbn, '|' ORDER BY isbn), '') AS isbns, count(*) AS n
      FROM s GROUP BY record_id)
SELECT record_id AS bib_record_id, isbns,
       CASE WHEN isbns = '' THEN []
            ELSE string_split(isbns, '|')[1:coalesce(nullif(list_position(string_split(isbns, '|'), ''), 0) - 1,
                                                     len(string_split(isbns, '|')))] END AS isbn_list,
       CAST(n AS BIGINT) AS subfields
FROM g
