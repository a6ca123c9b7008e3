SELECT CustomerID AS customer_id, CustomerNo AS customer_no, CustomerName AS customer_name,
       EMailAddress AS e_mail_address, PhoneNo AS phone_no, Address1Line AS address1_line,
       CityName AS city_name, CountryISO AS country_iso, SourceSystem AS source_system,
       EraseRequested AS erase_requested, ModifiedAt AS modified_at
FROM erp_customers
