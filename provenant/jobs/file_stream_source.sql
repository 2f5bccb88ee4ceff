-- Entries a file ingest picks up, in the order it takes them.
SELECT file_path, modified_at, size_bytes,
       CAST(row_number() OVER (ORDER BY modified_at, file_path) AS BIGINT) AS pick_order
FROM sim_files WHERE NOT is_dir AND file_path NOT LIKE '%/%' AND suffix(file_path, '.json')
