-- uses: shipment_records, current_plan_lines
WITH cells AS (
    SELECT 'shipments' AS folder, ',' AS mark, '%d.%m.%Y' AS day_format,
           unnest(['ShipmentNo', 'InvoiceNo', 'ShippedOn', 'WeightKG', 'CarrierName', 'DeliveryNote']) AS source_name,
           unnest(range(1, 7))::INTEGER AS column_no, unnest(fields[:6]) AS cell
    FROM shipment_records
    UNION ALL
    SELECT 'account_plans', '\.', '%Y-%m-%d',
           unnest(['CustomerNo', 'accountOwner', 'Target2025USD', 'REVIEW_DATE', 'Remarks']),
           unnest(range(1, 6))::INTEGER, unnest([customer_no, account_owner, target2025_usd, review_date, remarks])
    FROM current_plan_lines
), trials AS (
    SELECT *, unnest(['bigint', 'decimal', 'date', 'timestamp']) AS kind, unnest([
        regexp_full_match(cell, '[0-9]{1,18}'),
        regexp_full_match(cell, '-?[0-9]{1,16}(' || mark || '[0-9]{1,2})?'),
        strftime(try_strptime(cell, '%d.%m.%Y'), '%d.%m.%Y') = cell AND day_format = '%d.%m.%Y'
            OR strftime(try_strptime(cell, '%Y-%m-%d'), '%Y-%m-%d') = cell AND day_format = '%Y-%m-%d',
        strftime(try_strptime(cell, '%d.%m.%Y %H:%M:%S'), '%d.%m.%Y %H:%M:%S') = cell AND day_format = '%d.%m.%Y'
            OR strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = cell AND day_format = '%Y-%m-%d'
    ]) AS fits
    FROM cells
), best AS (
    SELECT folder, column_no, source_name, kind, count(*) AS row_count, count(cell) AS filled,
           bool_or(fits AND kind IN ('bigint', 'decimal') AND regexp_matches(cell, '^0[0-9]')) AS is_code,
           if(is_code, 0, count(*) FILTER (fits)) AS fitting, fitting > 0 AND fitting * 100 >= filled * 90 AS is_typed
    FROM trials
    GROUP BY folder, column_no, source_name, kind
    QUALIFY row_number() OVER (PARTITION BY folder, column_no ORDER BY fitting DESC, kind) = 1
)
SELECT folder, column_no, source_name, if(is_typed, kind, 'string') AS declared_type,
       filled = row_count AS is_required, row_count, if(is_typed, filled - fitting, 0) AS bad_count
FROM best
