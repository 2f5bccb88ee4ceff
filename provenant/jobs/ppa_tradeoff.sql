-- Current power, bandwidth and loss of each cell and tool; the best ones are those that no cell of the same tool beats.
WITH timed AS (
  SELECT *, CASE
    WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)') THEN TRY_CAST("timestamp" AS TIMESTAMPTZ)
    WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?') THEN TRY_CAST("timestamp" || '+00' AS TIMESTAMPTZ)
    END AS event_time
  FROM dataset_records WHERE dataset_version <= (SELECT max(version) FROM commit_log)),
latest AS (
  SELECT cell_name, tool, metric, value FROM timed
  QUALIFY row_number() OVER (PARTITION BY cell_name, tool, metric
    ORDER BY event_time DESC NULLS LAST, dataset_version DESC, src_partition DESC, src_offset DESC) = 1),
cells AS (
  SELECT cell_name, tool, max(value) FILTER (metric = 'power_mw') AS power_mw,
    max(value) FILTER (metric = 'bw3db_ghz') AS bw3db_ghz, max(value) FILTER (metric = 'loss_db') AS loss_db
  FROM latest GROUP BY ALL HAVING power_mw IS NOT NULL AND bw3db_ghz IS NOT NULL AND loss_db IS NOT NULL)
SELECT *, NOT EXISTS (
  FROM cells b WHERE b.tool IS NOT DISTINCT FROM a.tool
    AND b.power_mw <= a.power_mw AND b.bw3db_ghz >= a.bw3db_ghz AND b.loss_db >= a.loss_db
    AND (b.power_mw < a.power_mw OR b.bw3db_ghz > a.bw3db_ghz OR b.loss_db > a.loss_db)) AS best
FROM cells a
