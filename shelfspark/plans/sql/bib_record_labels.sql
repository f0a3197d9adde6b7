-- Display label of every record.
SELECT id, record_type_code, record_type_code || CAST(record_num AS VARCHAR) || 'a' AS record_label,
       deletion_date_gmt IS NOT NULL AS deleted
FROM record_metadata
