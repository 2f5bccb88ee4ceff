-- Runs, commits, tools and tool versions behind the newest version.
SELECT run_id, git_sha, tool, tool_version, CAST(count(*) AS BIGINT) AS records,
       min(dataset_version) AS first_version, max(dataset_version) AS last_version
FROM dataset_records WHERE dataset_version <= (SELECT max(version) FROM commit_log)
GROUP BY run_id, git_sha, tool, tool_version
