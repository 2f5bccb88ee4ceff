-- Per run: versions holding its records in the latest state.
SELECT run_id, min(dataset_version) AS first_version, max(dataset_version) AS last_version,
       CAST(count(DISTINCT dataset_version) AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS records
FROM dataset_records WHERE dataset_version <= (SELECT max(version) FROM commit_log)
GROUP BY run_id
