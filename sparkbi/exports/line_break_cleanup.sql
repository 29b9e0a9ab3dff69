SELECT line_id, business_partner,
       regexp_replace(regexp_replace(description, '\\[tnr]', '', 'g'), '[\t\n\r]', '', 'g') AS description
FROM settlement_lines
