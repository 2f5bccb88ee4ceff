-- The twenty cells with the most records in the latest state.
SELECT CAST(row_number() OVER (ORDER BY n DESC, cell_name) AS INTEGER) AS rank, cell_name,
       CAST(n AS DOUBLE) AS approx_records
FROM (SELECT cell_name, count(*) AS n FROM dataset_records
      WHERE dataset_version <= (SELECT max(version) FROM commit_log) GROUP BY cell_name)
ORDER BY n DESC, cell_name LIMIT 20
