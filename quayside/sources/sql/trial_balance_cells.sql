-- Every cell of every trial balance response.
-- uses: finance_documents
SELECT cell ->> 'EntityCode' AS entity_code, cell ->> 'Scenario' AS scenario,
       cell ->> 'TimePeriod' AS time_period, cell ->> 'AccountCode' AS account_code,
       cell ->> 'CostCenter' AS cost_center, (cell ->> 'Amount')::DOUBLE AS amount,
       cell ->> 'ISOCurrency' AS iso_currency, payload_id, fetched_at
FROM (SELECT payload_id, fetched_at, unnest(objects) AS cell
      FROM finance_documents
      WHERE endpoint = '/api/v1/reports/TrialBalance')
