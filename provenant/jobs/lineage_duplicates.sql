-- Lineage rows stored more than once, equal in all but the id.
SELECT batch_id, run_id, git_sha, row_count, delta_version, processed_at,
       CAST(count(*) AS BIGINT) AS copies, list(id ORDER BY id) AS ids
FROM lineage_store GROUP BY batch_id, run_id, git_sha, row_count, delta_version, processed_at
HAVING count(*) >= 2
