-- Each patron's smallest non-null e-mail and number of e-mail fields.
SELECT p.id AS patron_id, min(v.content) AS email, CAST(count(*) AS BIGINT) AS email_count
FROM patron_record p JOIN varfield v ON v.record_id = p.id AND v.varfield_type_code = 'z'
GROUP BY p.id
