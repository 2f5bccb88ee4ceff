-- Share of each cell's samples (one run's records of the cell) within all limits, and the metric that fails in most samples.
WITH judged AS (
  SELECT cell_name, run_id, metric,
    CASE metric WHEN 'loss_db' THEN value >= -9 WHEN 'crosstalk_db' THEN value <= -15 ELSE value >= 20 END AS inside
  FROM dataset_records
  WHERE metric IN ('loss_db', 'crosstalk_db', 'bw3db_ghz') AND dataset_version <= (SELECT max(version) FROM commit_log)),
samples AS (SELECT cell_name, run_id, bool_and(coalesce(inside, false)) AS passes FROM judged GROUP BY ALL),
failures AS (
  SELECT cell_name, metric, count(*) AS n
  FROM (SELECT DISTINCT cell_name, run_id, metric FROM judged WHERE NOT coalesce(inside, false)) GROUP BY ALL),
worst AS (
  SELECT cell_name, metric FROM failures
  QUALIFY row_number() OVER (PARTITION BY cell_name ORDER BY n DESC, metric) = 1)
SELECT s.cell_name, count(*) AS samples, count(*) FILTER (passes) AS passed,
  count(*) FILTER (passes) / count(*) AS yield_share, any_value(w.metric) AS worst_metric
FROM samples s LEFT JOIN worst w ON s.cell_name IS NOT DISTINCT FROM w.cell_name
GROUP BY s.cell_name
