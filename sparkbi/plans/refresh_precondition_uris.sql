SELECT sheet_url, row_no, target_name, table_name || '_loaded' AS precondition,
       CASE project WHEN 'origins-prod' THEN '{{params.datasets.' || dataset || '_do}}.' || table_name
                    WHEN 'core-prod' THEN '{{params.datasets.' || dataset || '}}.' || table_name END AS table_uri,
       project IN ('origins-prod', 'core-prod') AS known_schema
FROM dependencies
