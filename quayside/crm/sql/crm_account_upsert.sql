-- uses: current_accounts
SELECT id, name, parent_id, annual_revenue, customer__no__c, system_modstamp, page_id FROM current_accounts
