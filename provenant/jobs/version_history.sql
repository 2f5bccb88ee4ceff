-- Every commit, newest first.
SELECT version, committed_at, operation FROM commit_log ORDER BY version DESC
