WITH answers AS (
    SELECT 'run' AS kind, run_id AS lookup_key, id,
           {'run_id': run_id, 'git_sha': git_sha, 'delta_version': delta_version, 'row_count': row_count, 'processed_at': processed_at} AS entry
    FROM lineage_store
    UNION ALL
    SELECT 'version', CAST(delta_version AS VARCHAR), id,
           {'run_id': run_id, 'git_sha': git_sha, 'delta_version': delta_version, 'row_count': row_count, 'processed_at': processed_at}
    FROM lineage_store
), lookups AS (
    SELECT DISTINCT 'run' AS kind, run_id AS lookup_key FROM dataset_records
    UNION ALL
    SELECT DISTINCT 'version', CAST(version AS VARCHAR) FROM commit_log
)
SELECT kind, lookup_key, count(id) > 0 AS found, coalesce(list(entry ORDER BY id) FILTER (id IS NOT NULL), []) AS results
FROM lookups LEFT JOIN answers USING (kind, lookup_key)
GROUP BY kind, lookup_key
