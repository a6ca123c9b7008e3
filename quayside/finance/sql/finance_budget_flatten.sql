-- uses: json_nested_payload_landing
SELECT payload_id, line_no, generate_subscripts(line.Amounts, 1)::INTEGER AS month_no,
       pov.EntityCode AS entity_code, pov.FiscalYear::INTEGER AS fiscal_year,
       line.AccountCode AS account_code, line.CostCenter AS cost_center, unnest(line.Amounts) AS amount
FROM (SELECT payload_id, pov, unnest(budget_lines) AS line, generate_subscripts(budget_lines, 1)::INTEGER AS line_no
      FROM json_nested_payload_landing)
