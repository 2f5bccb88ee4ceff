-- First five rows of the latest state by source position.
SELECT cell_name, tool, metric, value, run_id, git_sha FROM dataset_records
WHERE dataset_version <= (SELECT max(version) FROM commit_log)
ORDER BY src_partition, src_offset, dataset_version LIMIT 5
