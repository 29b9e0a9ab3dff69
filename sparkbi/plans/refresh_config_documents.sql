SELECT sheet_url, target_name, 'tableau_' || slug AS folder,
       'TABLEAU_tableau_' || slug || '-refresh_extract' AS dag_name,
       'refresh_tableau_' || slug || '_extract' AS step_name,
       arg_min(target_type, row_no) AS target_type, arg_min(target_project, row_no) AS target_project,
       '"' || arg_min(schedule_interval, row_no) || '"' AS schedule_interval,
       list(table_name || '_loaded' ORDER BY row_no) AS preconditions,
       'datetime(2022, 9, 18)' AS start_date, 18 AS retries, 'timedelta(seconds=600)' AS retry_delay
FROM dependencies
GROUP BY sheet_url, target_name, slug
