-- The landed inventory records as Bronze rows, stamped with their time of arrival.
-- uses: landed_records
SELECT
    fields[list_position(names, 'productid')] AS product_id,
    fields[list_position(names, 'productname')] AS product_name,
    fields[list_position(names, 'category')] AS category,
    fields[list_position(names, 'stockqty')] AS stock_qty,
    fields[list_position(names, 'reorderlevel')] AS reorder_level,
    fields[list_position(names, 'unitcost')] AS unit_cost,
    fields[list_position(names, 'lastupdated')] AS last_updated,
    fields[list_position(names, 'supplier')] AS supplier,
    _corrupt_record,
    landed_at AS _ingested_at,
    file_name AS _source_file
FROM landed_records
WHERE feed = 'inventory'
