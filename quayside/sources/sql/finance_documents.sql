-- Every finance response with its JSON value, if it is valid, and the objects that a load gets from it.
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM finance_payloads)
SELECT *, CASE json_type(document)
              WHEN 'OBJECT' THEN [document]
              WHEN 'ARRAY' THEN [e FOR e IN json_extract(document, '$[*]') IF json_type(e) = 'OBJECT']
              ELSE []
          END AS objects
FROM parsed
