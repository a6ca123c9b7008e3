-- uses: finance_documents
SELECT payload_id, document ->> 'ReportName' AS report_name,
       from_json(document -> 'POV', '{"EntityCode": "VARCHAR", "FiscalYear": "BIGINT"}') AS pov,
       from_json(document -> 'BudgetLines',
                 '[{"AccountCode": "VARCHAR", "Amounts": ["DOUBLE"], "CostCenter": "VARCHAR"}]') AS budget_lines,
       'onestream' AS source_system, true AS has_ts
FROM finance_documents
WHERE endpoint = '/api/v1/reports/Budget' AND json_type(document) = 'OBJECT'
