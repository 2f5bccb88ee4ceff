"""Lineage lookups on small hand-made stores, and the flagship against a brute-force computation."""

import datetime as dt
from collections import defaultdict

from provenant.jobs import topic as T
from provenant.operators import lineage as L
from provenant.schemas import LINEAGE_STORE_SCHEMA


def store_of(spark, runs):
    """A store with one row for each run; a (run, version) pair sets the version too."""
    pairs = [r if isinstance(r, tuple) else (r, 0) for r in runs]
    rows = [(i + 1, str(v), run, f"sha{v}", 7, v, "2031-02-03 04:05:06") for i, (run, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, LINEAGE_STORE_SCHEMA)


def test_a_run_is_found_in_every_version_that_it_spans(spark):
    store = store_of(spark, [("run_x", 3), ("run_X", 3), ("run_x", 4), ("run_x ", 4)])
    found = L.lineage_by_run(store, "run_x").collect()
    assert sorted((r.delta_version, r.git_sha) for r in found) == [(3, "sha3"), (4, "sha4")]


def test_a_version_lists_its_own_rows_and_keeps_stored_repeats(spark):
    store = store_of(spark, [("run_x", 1), ("run_y", 2), ("run_y", 2), ("run_z", 3)])
    assert [r.run_id for r in L.lineage_by_version(store, 2).collect()] == ["run_y", "run_y"]
    assert L.lineage_by_version(store, 5).isEmpty()


def test_reports_nest_rows_in_id_order(spark):
    store = store_of(spark, ["run_b", "run_a", "run_b"])
    report = {r.run_id: r.results for r in L.run_report(store).collect()}
    assert len(report["run_b"]) == 2 and len(report["run_a"]) == 1
    assert sum(len(v) for v in report.values()) == 3


def test_recent_lineage_limits(spark):
    store = store_of(spark, [f"run_{i}" for i in range(30)])
    assert [r.id for r in L.recent_lineage(store, 3).collect()] == [30, 29, 28]
    assert L.recent_lineage(store, 0).count() == 0
    assert L.recent_lineage(store, None).count() == 30


def test_flagship_matches_brute_force(spark, sf0001):
    judged = T.split_valid(spark, sf0001).join(
        T.parse_messages(spark, sf0001).select("src_partition", "src_offset", "published_at"),
        ["src_partition", "src_offset"],
    )
    runs = defaultdict(lambda: [0, set()])
    for r in judged.where("side = 'valid'").collect():
        micros = (r.published_at - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        batch = micros // 15_000_000
        entry = runs[(batch, r.run_id)]
        entry[0] += 1
        if r.git_sha is not None:
            entry[1].add(r.git_sha)
    batches = sorted({b for b, _ in runs})
    version = {b: i for i, b in enumerate(batches)}
    total = defaultdict(int)
    for (b, _), (n, _) in runs.items():
        total[b] += n
    expected = sorted(
        (run, min(shas) if shas else "unknown", version[b], total[b], n, b) for (b, run), (n, shas) in runs.items()
    )
    got = sorted(tuple(r) for r in T.build_lineage(spark, sf0001).collect())
    assert got == expected
