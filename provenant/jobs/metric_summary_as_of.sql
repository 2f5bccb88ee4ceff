-- Per (cell, metric) statistics as of the newest version.
SELECT cell_name, metric, CAST(count(*) AS BIGINT) AS records, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS sd_value
FROM dataset_records WHERE dataset_version <= (SELECT max(version) FROM commit_log)
GROUP BY cell_name, metric
