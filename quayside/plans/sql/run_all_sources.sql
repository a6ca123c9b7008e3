-- uses: account_records, trial_balance_cells, payment_lines, current_plan_lines
SELECT job_name, source_system, write_mode, if(write_mode = 'append', 'table', 'folder') AS target_kind,
       'SUCCEEDED' AS run_state, row_count
FROM (SELECT 'etl_salesforce', 'salesforce', 'append', count(*) FROM account_records
      UNION ALL SELECT 'etl_sqlserver', 'sqlserver', 'overwrite', count(*) FROM erp_invoices
      UNION ALL SELECT 'etl_onestream', 'onestream', 'append', count(*) FROM trial_balance_cells
      UNION ALL SELECT 'etl_qlik', 'qlik_replicate', 'append', count(*) FROM invoice_changes
      UNION ALL SELECT 'etl_csv', 'csv', 'overwrite', count(*) FROM payment_lines
      UNION ALL SELECT 'etl_sharepoint', 'sharepoint', 'overwrite', count(*) FROM current_plan_lines
) AS runs(job_name, source_system, write_mode, row_count)
