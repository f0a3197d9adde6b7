-- Each bib's distinct series statements, ascending, joined by ' | '.
WITH s AS (SELECT DISTINCT record_id, index_entry FROM phrase_entry
           WHERE index_tag = 't' AND varfield_type_code = 's' AND index_entry IS NOT NULL)
SELECT p.bib_record_id,
       CASE WHEN count(s.index_entry) > 0 THEN string_agg(s.index_entry, ' | ' ORDER BY s.index_entry) END AS series,
       CAST(count(s.index_entry) AS BIGINT) AS series_count
FROM bib_record_property p LEFT JOIN s ON s.record_id = p.bib_record_id
GROUP BY p.bib_record_id
