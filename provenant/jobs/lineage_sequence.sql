-- Stored lineage rows numbered from 1 in id order.
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS seq, id, batch_id, run_id, git_sha, row_count,
       delta_version, processed_at FROM lineage_store
