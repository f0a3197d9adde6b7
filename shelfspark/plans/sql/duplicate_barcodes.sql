-- Barcodes carried by more than one item.
SELECT barcode, CAST(count(*) AS BIGINT) AS items, list_sort(list(id)) AS item_ids
FROM item_record WHERE barcode IS NOT NULL GROUP BY barcode HAVING count(*) > 1
