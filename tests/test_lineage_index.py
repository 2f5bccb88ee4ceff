"""Lookups in an indexed lineage table: answers, later rows, and what a lookup reads."""

from provenant.plans.lineage_index import LineageIndex
from provenant.schemas import LINEAGE_STORE_SCHEMA
from provenant.workspace import new_run_folder


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_single_lookups_answer_like_many_and_see_later_rows(spark):
    row = lambda k, run, version: (k, str(version), run, "sha", 1, version, "t")
    index = LineageIndex(spark, new_run_folder(spark, "test-index") + "/lineage", buckets=4).init()
    assert index.answer("run", "a").first().asDict() == {"kind": "run", "lookup_key": "a", "found": False, "results": []}
    index.insert(spark.createDataFrame([row(3, "a", 1), row(1, "a", 0), row(2, "A ", 1)] + [row(k, "hot", k % 50) for k in range(10, 400)], LINEAGE_STORE_SCHEMA))
    index.insert(spark.createDataFrame([row(500, "a", 1), row(501, "late", 60)], LINEAGE_STORE_SCHEMA))
    lookups = [("run", "a"), ("run", "A "), ("run", "A"), ("run", "late"), ("run", "hot"), ("version", "1"), ("version", "60"), ("version", "99"), ("run", "1")]
    many = {(r.kind, r.lookup_key): r for r in index.answers(spark.createDataFrame(lookups, "kind string, lookup_key string")).collect()}
    assert all(index.answer(*key).first() == many[key] for key in lookups)
    assert [r.delta_version for r in many["run", "a"].results] == [0, 1, 1] and len(many["run", "hot"].results) == 390
    assert {key for key in lookups if not many[key].found} == {("run", "A"), ("run", "1"), ("version", "99")}


def test_a_lookup_reads_only_what_can_hold_its_key(spark):
    index = LineageIndex(spark, new_run_folder(spark, "test-index") + "/lineage", buckets=4).init()
    index.insert(spark.createDataFrame([(k, "b", f"run{k}", "sha", 1, k, "t") for k in range(100)], LINEAGE_STORE_SCHEMA))
    run = plan_of(index.of_run("run7"))
    assert "PartitionFilters: [isnotnull(bucket" in run and "EqualTo(run_id,run7)" in run
    assert "EqualTo(delta_version,7)" in plan_of(index.of_version(7))
    assert index.of_run("run7").count() == index.of_version(7).count() == 1
