-- Lineage rows whose sha is not what the run's own records in that version resolve to.
WITH res AS (
  SELECT run_id, dataset_version AS delta_version, coalesce(min(git_sha), 'unknown') AS expected_sha,
         coalesce(list_sort(list(DISTINCT git_sha) FILTER (WHERE git_sha IS NOT NULL)), []) AS shas
  FROM dataset_records GROUP BY ALL)
SELECT l.id, l.run_id, l.delta_version, l.git_sha AS stored_sha, res.expected_sha,
       coalesce(res.shas, CAST([] AS VARCHAR[])) AS shas
FROM lineage_store l LEFT JOIN res ON res.run_id = l.run_id AND res.delta_version = l.delta_version
WHERE res.expected_sha IS NULL OR l.git_sha <> res.expected_sha
