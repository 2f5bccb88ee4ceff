-- Latest committed state: every record of a version up to the newest in the commit log.
SELECT r.* FROM dataset_records r
WHERE r.dataset_version <= (SELECT max(version) FROM commit_log)
