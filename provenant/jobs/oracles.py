"""DuckDB SQL stating what some jobs return, kept as ``<job>.sql`` files beside the job code.

The SQL runs over views named like the tables (``dataset_records``,
``commit_log``, ``lineage_store``, ``topic_messages``, ``sim_files``) and is
used by the tests to check the Spark jobs.  Jobs that parse payloads have no
SQL here: DuckDB's JSON reader is stricter than the lenient rules the jobs use.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Map of job name to its DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
