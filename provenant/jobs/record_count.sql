-- Rows appended by each committed version and rows as of it.
SELECT c.version AS dataset_version,
       CAST((SELECT count(*) FROM dataset_records r WHERE r.dataset_version = c.version) AS BIGINT) AS appended,
       CAST((SELECT count(*) FROM dataset_records r WHERE r.dataset_version <= c.version) AS BIGINT) AS as_of
FROM (SELECT DISTINCT version FROM commit_log) c
