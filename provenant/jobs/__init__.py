"""Jobs: one function per job, taking ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet file per table (``<name>.parquet``):
``topic_messages``, ``sim_files``, ``sim_lines``, ``dataset_records``,
``commit_log`` and ``lineage_store``.  Each job reads what it needs, runs on
Spark and returns a DataFrame; jobs that write tables write under the shared
checkpoint folder of the session (``spark.checkpoint.dir``).
"""
