-- Items per location and status, on loan and wanted by item holds.
SELECT location_code, item_status_code, CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE id IN (SELECT item_record_id FROM checkouts)) AS BIGINT) AS checked_out,
       CAST(count(*) FILTER (WHERE id IN (SELECT record_id FROM holds)) AS BIGINT) AS with_holds
FROM item_record GROUP BY ALL
