-- Stored lineage rows of exactly version 0.
SELECT run_id, git_sha, delta_version, row_count, processed_at FROM lineage_store WHERE delta_version = 0
