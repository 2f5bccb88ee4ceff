-- The newest version and its commit time (one row, nulls when the log is empty).
SELECT max(version) AS latest_version, arg_max(committed_at, version) AS committed_at FROM commit_log
