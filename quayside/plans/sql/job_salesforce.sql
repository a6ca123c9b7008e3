-- uses: account_records
SELECT * EXCLUDE (record, page_id, place),
       record ->> '$.attributes.type' AS attributes_type, record ->> '$.attributes.url' AS attributes_url,
       record ->> '$.BillingAddress.city' AS billing_city,
       record ->> '$.BillingAddress.postalCode' AS billing_postal_code,
       'salesforce' AS source_system, true AS has_ts
FROM account_records
