-- Stored lineage rows of one run.
SELECT run_id, git_sha, delta_version, row_count, processed_at FROM lineage_store WHERE run_id = 'run_df0f9df5'
