-- Per commit sha (null its own group): runs, records and versions of the latest state.
SELECT git_sha, CAST(count(DISTINCT run_id) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT dataset_version) AS BIGINT) AS versions,
       min(dataset_version) AS first_version, max(dataset_version) AS last_version
FROM dataset_records WHERE dataset_version <= (SELECT max(version) FROM commit_log)
GROUP BY git_sha
