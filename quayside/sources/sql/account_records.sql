-- Every version of every account.
-- uses: crm_records
SELECT record ->> 'Id' AS id, record ->> 'Name' AS name, record ->> 'ParentId' AS parent_id,
       (record ->> 'AnnualRevenue')::DOUBLE AS annual_revenue, record ->> 'Phone' AS phone,
       record ->> 'Fax' AS fax, record ->> 'Billing_Email__c' AS billing__email__c,
       record ->> 'Customer_No__c' AS customer__no__c, record ->> 'Risk_Tier__c' AS risk__tier__c,
       (record ->> 'IsDeleted')::BOOLEAN AS is_deleted, record ->> 'SystemModstamp' AS system_modstamp,
       record, page_id, place
FROM crm_records
WHERE object_name = 'Account'
