-- Every version of every opportunity.
-- uses: crm_records
SELECT record ->> 'Id' AS id, record ->> 'AccountId' AS account_id, record ->> 'Name' AS name,
       record ->> 'StageName' AS stage_name, (record ->> 'Amount')::DOUBLE AS amount,
       record ->> 'CloseDate' AS close_date, (record ->> 'IsDeleted')::BOOLEAN AS is_deleted,
       record ->> 'SystemModstamp' AS system_modstamp, page_id, place
FROM crm_records
WHERE object_name = 'Opportunity'
