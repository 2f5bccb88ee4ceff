-- Per version: lineage against records and the commit log.
WITH rec AS (SELECT dataset_version AS v, run_id, count(*) AS n FROM dataset_records GROUP BY ALL),
lin AS (SELECT delta_version AS v, run_id, count(*) AS n FROM lineage_store GROUP BY ALL),
vers AS (SELECT v FROM rec UNION SELECT v FROM lin UNION SELECT version FROM commit_log),
recv AS (SELECT v, sum(n) AS records, count(*) AS record_runs FROM rec GROUP BY v),
linv AS (SELECT v, sum(n) AS lineage_rows, count(*) AS lineage_runs FROM lin GROUP BY v)
SELECT vers.v AS dataset_version,
       vers.v IN (SELECT version FROM commit_log) AS in_history,
       CAST(coalesce(recv.records, 0) AS BIGINT) AS records,
       CAST(coalesce(recv.record_runs, 0) AS BIGINT) AS record_runs,
       CAST(coalesce(linv.lineage_rows, 0) AS BIGINT) AS lineage_rows,
       CAST(coalesce(linv.lineage_runs, 0) AS BIGINT) AS lineage_runs,
       CAST((SELECT count(*) FROM rec WHERE rec.v = vers.v AND NOT EXISTS
             (SELECT 1 FROM lin WHERE lin.v = rec.v AND lin.run_id = rec.run_id)) AS BIGINT) AS missing_runs,
       CAST((SELECT count(*) FROM lin WHERE lin.v = vers.v AND NOT EXISTS
             (SELECT 1 FROM rec WHERE rec.v = lin.v AND rec.run_id = lin.run_id)) AS BIGINT) AS extra_runs,
       CAST((SELECT count(*) FROM lineage_store l WHERE l.delta_version = vers.v
             AND l.row_count <> coalesce(recv.records, 0)) AS BIGINT) AS bad_row_counts
FROM vers LEFT JOIN recv ON recv.v = vers.v LEFT JOIN linv ON linv.v = vers.v
