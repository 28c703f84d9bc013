-- The landed sales records as Bronze rows, stamped with their time of arrival.
-- uses: landed_records
SELECT
    fields[list_position(names, 'saleid')] AS sale_id,
    fields[list_position(names, 'productid')] AS product_id,
    fields[list_position(names, 'customerid')] AS customer_id,
    fields[list_position(names, 'saledate')] AS sale_date,
    fields[list_position(names, 'quantity')] AS quantity,
    fields[list_position(names, 'unitprice')] AS unit_price,
    fields[list_position(names, 'storeid')] AS store_id,
    fields[list_position(names, 'notes')] AS notes,
    _corrupt_record,
    landed_at AS _ingested_at,
    file_name AS _source_file
FROM landed_records
WHERE feed = 'sales'
