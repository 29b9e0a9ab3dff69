WITH texts AS (
    SELECT original_file, rerun_file, line_text, count(*) FILTER (file_name = original_file) AS in_original,
           count(*) FILTER (file_name = rerun_file) AS in_rerun
    FROM report_pairs JOIN report_lines ON file_name IN (original_file, rerun_file)
    GROUP BY ALL
)
SELECT original_file, rerun_file, sum(in_original)::BIGINT AS original_lines, sum(in_rerun)::BIGINT AS rerun_lines,
       coalesce(sum(in_original) FILTER (in_rerun = 0), 0)::BIGINT AS only_original,
       coalesce(sum(in_rerun) FILTER (in_original = 0), 0)::BIGINT AS only_rerun,
       CASE WHEN only_original + only_rerun > 0 THEN 'different'
            WHEN bool_or(in_original <> in_rerun) THEN 'repeats_differ' ELSE 'same' END AS verdict
FROM texts
GROUP BY original_file, rerun_file
UNION ALL
SELECT file_name, NULL, count(*), NULL, NULL, NULL, 'unpaired'
FROM report_lines
WHERE file_name NOT IN (SELECT unnest([original_file, rerun_file]) FROM report_pairs)
GROUP BY file_name
