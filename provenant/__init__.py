"""provenant: measurement ingest with provenance, built on Spark.

Simulation tools write JSON-lines files; a producer stamps every record with a
run id, a code commit and an ingest time and publishes it to a topic; a
consumer validates micro-batches, dead-letters the rejects, appends the valid
rows to a versioned dataset and records which runs produced which version.

This package expresses every step as DataFrame or Structured Streaming
operators so that the same code runs on a laptop and on a large cluster:

* ``functions``  column expressions: payload parsing, validation rules,
  number and time formatting.
* ``sources``    readers for the topic, the watched folder, the versioned
  dataset and the lineage store.
* ``operators``  DataFrame -> DataFrame building blocks (validation, batching,
  versions, lineage, audits and measurement analytics).
* ``plans``      write paths: the replay-safe commit protocol of the
  versioned store, backfills and lineage repair.
* ``streaming``  Structured Streaming jobs over the topic and the folder.
* ``jobs``       one function per job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
