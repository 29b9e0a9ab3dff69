SELECT file_path, tile_id, field AS filter_key, allowed AS filter_value, title
FROM job_tiles JOIN job_filters USING (file_path)
WHERE wants_csv AND filter_name = 'csvFilter'
  AND NOT coalesce(list_contains([saved.field FOR saved IN filters], field), false)
