-- uses: shipment_records
SELECT fields[1] AS shipment_no, fields[2] AS invoice_no,
       CASE WHEN regexp_full_match(fields[3], '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AND fields[3] NOT LIKE '%0000'
            THEN try_strptime(fields[3], '%d.%m.%Y')::DATE END AS shipped_on,
       CASE WHEN regexp_full_match(fields[4], '[0-9]{1,16}(,[0-9]{1,2})?')
            THEN replace(fields[4], ',', '.')::DECIMAL(18, 2) END AS weight_kg,
       fields[5] AS carrier_name, fields[6] AS delivery_note
FROM shipment_records
