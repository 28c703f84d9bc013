-- The landed customers records as Bronze rows, stamped with their time of arrival.
-- uses: landed_records
SELECT
    fields[list_position(names, 'customerid')] AS customer_id,
    fields[list_position(names, 'fullname')] AS full_name,
    fields[list_position(names, 'email')] AS email,
    fields[list_position(names, 'phone')] AS phone,
    fields[list_position(names, 'city')] AS city,
    fields[list_position(names, 'signupdate')] AS signup_date,
    fields[list_position(names, 'loyaltytier')] AS loyalty_tier,
    _corrupt_record,
    landed_at AS _ingested_at,
    file_name AS _source_file
FROM landed_records
WHERE feed = 'customers'
