SELECT bucket_name, object_name, coalesce(array_to_string(pieces[:-2], '/'), '') AS folder, pieces[-1] AS file_name,
       regexp_extract(ltrim(pieces[-1], '.'), '\.[^.]*$') AS extension, pieces[5] AS fifth_piece
FROM (SELECT *, string_split(object_name, '/') AS pieces FROM bucket_objects)
