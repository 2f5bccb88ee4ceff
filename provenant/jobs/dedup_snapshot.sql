-- Latest state with each source message once: the copy from the least version.
SELECT * EXCLUDE (rn) FROM (
  SELECT r.*, row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY dataset_version) AS rn
  FROM dataset_records r WHERE dataset_version <= (SELECT max(version) FROM commit_log)) WHERE rn = 1
