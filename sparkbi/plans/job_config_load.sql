WITH required AS (
    SELECT *, ['dagId', 'scheduleInterval'] || CASE job_kind
        WHEN 'dashboard' THEN ['lookerName', 'csvFilter', 'pdfFilter', 'filesFormat',
                               'bucketName', 'bucketFolder', 'emails', 'emailSubject']
        WHEN 'workbook' THEN ['workbookName', 'viewNames', 'bucketName', 'bucketFolder', 'emails', 'emailSubject']
        WHEN 'bulk_upload' THEN ['project', 'dataset', 'table', 'splits']
        WHEN 'row_upsert' THEN ['project', 'dataset', 'table', 'splits', 'apiCredentialsInAirflow']
        ELSE [] END AS keys
    FROM configs
),
checked AS (
    SELECT *,
           list_sort([k FOR k IN keys IF doc IS NOT NULL AND coalesce(json_type(doc, '/' || k), 'NULL') = 'NULL'])
               AS missing_keys,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN len(missing_keys) > 0 THEN 'incomplete'
                WHEN 'splits' IN keys AND NOT regexp_full_match(json_extract(doc, '$.splits'), '[1-9][0-9]*')
                THEN 'bad_splits' END AS problem
    FROM required
)
SELECT file_path, job_kind, texts['dagId'] AS dag_id, texts['scheduleInterval'] AS schedule_interval,
       CASE WHEN problem IS NOT NULL THEN problem
            WHEN count(*) OVER (PARTITION BY problem, json_extract(doc, '$.dagId')) > 1 THEN 'duplicate_id'
            ELSE 'ok' END AS status,
       missing_keys
FROM checked
