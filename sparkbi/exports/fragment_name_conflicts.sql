SELECT week_file, partner_key, send_file_name,
       count(*) OVER (PARTITION BY week_file, partner_key) AS names_of_partner,
       count(*) OVER (PARTITION BY week_file, send_file_name) AS partners_of_name, row_count
FROM fragments
QUALIFY names_of_partner > 1 OR partners_of_name > 1
