-- The input tables with their JSON, CSV and sheet cells taken apart.
WITH config_documents AS (
    SELECT file_path, job_kind,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM config_files
    WHERE ends_with(file_path, '.json')
),
configs AS (
    -- texts maps each top-level key to its value if that is a string.
    SELECT *,
           map_from_entries([(k, json_extract_string(doc, '/' || k))
                             FOR k IN json_keys(doc) IF json_type(doc, '/' || k) = 'VARCHAR']) AS texts,
           json_extract_string(doc, '$.emails[*]') AS emails
    FROM config_documents
),
job_filters AS (
    SELECT c.file_path, f.key AS filter_name, e.key AS field, json_extract_string(e.value, '$') AS allowed,
           e.id AS place
    FROM configs c, json_each(c.doc) f, json_each(f.value) e
    WHERE c.job_kind = 'dashboard' AND f.key IN ('csvFilter', 'pdfFilter') AND f.type = 'OBJECT'
      AND e.type = 'VARCHAR' AND e.key <> 'none'
),
dashboard_jobs AS (
    SELECT c.*,
           (SELECT min(item_id) FROM report_catalog
            WHERE kind = 'dashboard' AND lower(item_name) = lower(c.texts['lookerName'])) AS dashboard_id
    FROM configs c
    WHERE job_kind = 'dashboard'
),
job_tiles AS (
    SELECT j.file_path, j.texts['filesFormat'] IN ('CSV', 'PDF_and_CSV') AS wants_csv, t.*
    FROM dashboard_jobs j JOIN dashboard_tiles t USING (dashboard_id)
    WHERE json_type(j.doc, '$.csvFilter') = 'OBJECT' AND t.title IS NOT NULL
),
tile_filters AS (
    SELECT t.file_path, t.tile_id, t.filter_no, t.saved.field AS field, t.saved.allowed AS saved_value,
           coalesce(o.allowed, t.saved.allowed) AS effective_value, o.allowed IS NOT NULL AS overridden
    FROM (SELECT file_path, tile_id, unnest(filters) AS saved, unnest(range(len(filters)))::INT AS filter_no
          FROM job_tiles) t
    LEFT JOIN job_filters o ON o.file_path = t.file_path AND o.filter_name = 'csvFilter' AND o.field = t.saved.field
),
mail_jobs AS (
    SELECT file_path, texts['bucketName'] AS bucket, texts['bucketFolder'] AS folder,
           texts['emailSubject'] AS subject, emails
    FROM configs
    WHERE job_kind IN ('dashboard', 'workbook') AND bucket IS NOT NULL AND folder IS NOT NULL
),
line_groups AS (
    -- texts maps the name of each text column to its value.
    SELECT MAP {'partner_key': partner_key, 'week_file': week_file, 'send_file_name': send_file_name,
                'anonymized_file_name': anonymized_file_name, 'folder_name': folder_name, 'material': material,
                'country': country, 'currency': currency, 'description': description} AS texts,
           count(*) AS line_count, sum(amount) AS amount
    FROM settlement_lines
    GROUP BY ALL
),
fragments AS (
    SELECT partner_key, week_file, send_file_name,
           'exports/weekly/' || coalesce(week_file, 'None') || '/' || coalesce(send_file_name, 'None') AS path,
           count(*) AS row_count, max(loaded_at) AS last_loaded_at
    FROM settlement_lines
    GROUP BY ALL
),
polls AS (
    SELECT * EXCLUDE (doc),
           CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN json_extract_string(doc, '$.status') END AS status,
           CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN json_extract_string(doc, '$.error') END AS error,
           coalesce(upper(status) = 'FINALIZED', false) AS ready,
           row_number() OVER (PARTITION BY project, dataset, table_name
                              ORDER BY polled_at DESC, poll_id DESC) = 1 AS is_newest
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM status_polls)
),
loaded_tables AS (
    SELECT project, dataset, table_name FROM polls WHERE is_newest AND ready
),
calls AS (
    SELECT * EXCLUDE (doc),
           CASE WHEN json_type(doc, '$.status') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(doc, '$.status') AS BIGINT) END AS api_status,
           CASE WHEN json_type(doc, '$.message') = 'VARCHAR' THEN json_extract_string(doc, '$.message') END AS message,
           CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN json_extract_string(doc, '$.title') END AS title,
           coalesce(CASE service WHEN 'track' THEN message = 'success' WHEN 'profile' THEN api_status = 200
                                 WHEN 'import' THEN api_status = 202 END, false) AS ok
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM delivery_log)
),
row_calls AS (
    SELECT u.record_id, u.external_id, u.table_partition, c.call_id, c.sent_at, c.ok
    FROM user_attributes u
    LEFT JOIN calls c ON c.service = 'track' AND c.table_partition = u.table_partition AND c.user_key = u.external_id
    WHERE u.external_id <> ''
),
user_records AS (
    SELECT * REPLACE (epoch_ms(table_partition::TIMESTAMP) AS table_partition,
                      floor(epoch_us(last_order_at)::DECIMAL(30, 0) * 0.001)::BIGINT AS last_order_at)
    FROM user_attributes
),
measure_numbers AS (
    SELECT *,
           nullif(trim(regexp_replace(measure_values, '[,$%]', '', 'g'), ' '), '') AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS number
    FROM view_measures
),
csv_records AS (
    -- fields is null for a malformed line.
    SELECT *,
           CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",\r\n]*))+')
                THEN [CASE WHEN starts_with(f, ',"') THEN replace(f[3:-2], '""', '"') ELSE f[2:] END
                      FOR f IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)')] END AS fields
    FROM file_lines
),
report_lines AS (
    SELECT * FROM file_lines WHERE folder = 'compare'
),
report_pairs AS (
    SELECT DISTINCT file_name[17:] AS original_file, file_name AS rerun_file
    FROM report_lines
    WHERE regexp_matches(file_name, '^[0-9]{8}_[0-9]{6}-') AND file_name[17:] IN (SELECT file_name FROM report_lines)
),
sheet_cells AS (
    SELECT r.sheet_url, r.row_no,
           r.cells[list_position(h.cells, 'Name')] AS target_name,
           r.cells[list_position(h.cells, 'Type')] AS target_type,
           r.cells[list_position(h.cells, 'Project')] AS target_project,
           r.cells[list_position(h.cells, 'Schema')] AS schema_name,
           r.cells[list_position(h.cells, 'DataSet')] AS dataset,
           r.cells[list_position(h.cells, 'Table Name')] AS table_name,
           r.cells[list_position(h.cells, 'schedule_interval')] AS schedule_interval
    FROM sheet_rows r LEFT JOIN sheet_rows h ON h.sheet_url = r.sheet_url AND h.row_no = 0
    WHERE r.row_no <> 0
),
dependencies AS (
    SELECT sheet_url, row_no, target_name, coalesce(target_type, '') AS target_type,
           coalesce(target_project, '') AS target_project, coalesce(schema_name, '') AS project,
           coalesce(dataset, '') AS dataset, coalesce(table_name, '') AS table_name,
           coalesce(schedule_interval, '') AS schedule_interval,
           replace(regexp_replace(replace(lower(target_name), '/', '_and_'), '[''()]', '', 'g'), ' ', '_') AS slug
    FROM sheet_cells
    WHERE target_name <> ''
),
needs AS (
    SELECT DISTINCT sheet_url, target_name, project, dataset, table_name, l.project IS NULL AS blocks
    FROM dependencies LEFT JOIN loaded_tables l USING (project, dataset, table_name)
)
