SELECT folder_name, material,
       format('exports/reports/{0}/{0}_{1}.csv', coalesce(folder_name, 'None'), coalesce(material, 'None')) AS path,
       'line_id,partner_key,week_file,send_file_name,billing_info_id,anonymized_file_name,material,'
           || 'business_partner,country,ordered_at,amount,currency,description,loaded_at' AS header,
       count(*) AS row_count
FROM settlement_lines
GROUP BY folder_name, material
