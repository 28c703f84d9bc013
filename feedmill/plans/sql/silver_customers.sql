-- Every loaded customer record, cleaned and flagged.
-- uses: typed_customers
SELECT * EXCLUDE (is_delivery, sent), email IS NOT NULL AND phone IS NOT NULL AS has_full_contact
FROM typed_customers
WHERE NOT is_delivery
