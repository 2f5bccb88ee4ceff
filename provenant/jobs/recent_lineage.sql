-- The twenty newest lineage rows, newest first.
SELECT id, run_id, git_sha, delta_version, row_count, processed_at FROM lineage_store ORDER BY id DESC LIMIT 20
