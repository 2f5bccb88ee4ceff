-- Records added by the newest version over the committed version before it. Version numbers may have gaps.
WITH newest AS (SELECT max(version) AS version FROM commit_log),
before AS (SELECT max(version) AS version FROM commit_log WHERE version < (SELECT version FROM newest))
SELECT * FROM dataset_records
WHERE dataset_version > (SELECT version FROM before) AND dataset_version <= (SELECT version FROM newest)
