"""Audits of the versioned dataset and the lineage store.

These answer operational questions: how many records each version holds,
which commits and runs are behind a version, whether lineage agrees with the
records, which versions were appended twice by an unguarded replay, and which
versions must be reprocessed together.  All are aggregations and joins on
keys; the only iterative one (connected components) checkpoints each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provenant.operators.lineage import UNKNOWN_SHA
from provenant.operators.sequence import running_aggregate
from provenant.sources.dataset import RECORD_COLUMNS


def record_count(records: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Per committed version: rows appended by it and rows as of it (cumulative)."""
    appended = records.groupBy("dataset_version").agg(F.count(F.lit(1)).alias("appended"))
    versions = commit_log.select(F.col("version").alias("dataset_version")).distinct()
    per_version = versions.join(appended, "dataset_version", "left").fillna(0, ["appended"])
    # Rows of versions absent from the history still count towards later versions' as_of.
    uncommitted = appended.join(versions, "dataset_version", "left_anti").withColumn("_committed", F.lit(False))
    frame = per_version.withColumn("_committed", F.lit(True)).unionByName(uncommitted)
    totals = running_aggregate(frame, ["dataset_version"], "appended", "as_of")
    return totals.where("_committed").select(
        "dataset_version", F.col("appended").cast("long"), F.col("as_of").cast("long")
    )


def dataset_provenance(rows: DataFrame) -> DataFrame:
    """Per (run, sha, tool, tool version): records and the first and last version holding them."""
    return rows.groupBy("run_id", "git_sha", "tool", "tool_version").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("dataset_version").alias("first_version"),
        F.max("dataset_version").alias("last_version"),
    )


def run_version_span(rows: DataFrame) -> DataFrame:
    """Per run: first and last version, number of versions, and records (repeats included)."""
    return rows.groupBy("run_id").agg(
        F.min("dataset_version").alias("first_version"),
        F.max("dataset_version").alias("last_version"),
        F.count_distinct("dataset_version").alias("versions"),
        F.count(F.lit(1)).alias("records"),
    )


def commit_attribution(rows: DataFrame) -> DataFrame:
    """Per commit sha (null its own group): runs, records and versions.

    A popular sha can hold a large share of the rows; the distinct counts are
    pre-aggregated per (sha, value) on the map side, so no task sees more than
    the distinct values of one sha.
    """
    return rows.groupBy("git_sha").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("dataset_version").alias("versions"),
        F.min("dataset_version").alias("first_version"),
        F.max("dataset_version").alias("last_version"),
    )


def dedup_snapshot(rows: DataFrame) -> DataFrame:
    """One row per source message: the copy from the least version."""
    first = rows.groupBy("src_partition", "src_offset").agg(
        F.min_by(F.struct(*RECORD_COLUMNS), "dataset_version").alias("r")
    )
    return first.select(*[F.col("r")[c].alias(c) for c in RECORD_COLUMNS])


def replayed_versions(records: DataFrame) -> DataFrame:
    """Versions whose set of source messages equals that of an earlier version.

    Each version's content gets an order-independent fingerprint (distinct
    message count plus two 64-bit hash sums).  Versions are grouped by
    fingerprint, and each version is then checked exactly against the least
    version of its group by joining their message sets.
    """
    pairs = records.select("dataset_version", "src_partition", "src_offset").distinct()
    rows = records.groupBy("dataset_version").agg(F.count(F.lit(1)).alias("rows"))
    h1 = F.xxhash64("src_partition", "src_offset")
    h2 = F.hash("src_offset", "src_partition").cast("long")
    prints = pairs.groupBy("dataset_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h1.cast("decimal(38,0)")).alias("h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("h2"),
    )
    first = prints.groupBy("n", "h1", "h2").agg(F.min("dataset_version").alias("replay_of"))
    candidates = (
        prints.join(first, ["n", "h1", "h2"])
        .where(F.col("dataset_version") > F.col("replay_of"))
        .select("dataset_version", "replay_of", "n")
    )
    original = pairs.select(
        F.col("dataset_version").alias("replay_of"), "src_partition", "src_offset"
    )
    matched = (
        pairs.join(candidates, "dataset_version")
        .join(original, ["replay_of", "src_partition", "src_offset"])
        .groupBy("dataset_version", "replay_of", "n")
        .agg(F.count(F.lit(1)).alias("matched"))
        .where(F.col("matched") == F.col("n"))
    )
    return matched.join(rows, "dataset_version").select("dataset_version", "replay_of", F.col("rows").cast("long"))


def connected_versions(links: DataFrame) -> DataFrame:
    """Connected components of versions linked through shared runs.

    ``links`` holds distinct (dataset_version, run_id).  Each run first links
    all its versions to its least version (a star, so no pairs are formed).
    Labels then propagate as the least label over neighbours, with pointer
    jumping (label of the label) so that long chains of consecutive versions
    converge in a logarithmic number of rounds.  Each round is checkpointed.
    """
    run_min = links.groupBy("run_id").agg(F.min("dataset_version").alias("hub"))
    edges = (
        links.join(run_min, "run_id")
        .where(F.col("dataset_version") != F.col("hub"))
        .select(F.col("dataset_version").alias("a"), F.col("hub").alias("b"))
        .distinct()
    )
    both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both_ways = both_ways.checkpoint(eager=True)
    labels = links.select(F.col("dataset_version").alias("v")).distinct().withColumn("label", F.col("v"))
    labels = labels.checkpoint(eager=True)
    while True:
        from_neighbours = (
            both_ways.join(labels.withColumnRenamed("v", "b").withColumnRenamed("label", "nl"), "b")
            .groupBy("a")
            .agg(F.min("nl").alias("nl"))
            .withColumnRenamed("a", "v")
        )
        stepped = labels.join(from_neighbours, "v", "left").select(
            "v", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jumped = (
            stepped.alias("s")
            .join(stepped.alias("t"), F.col("s.label") == F.col("t.v"), "left")
            .select(F.col("s.v").alias("v"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label"))
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.withColumnRenamed("v", "dataset_version").withColumnRenamed("label", "group_id")


def reprocess_closure(records: DataFrame) -> DataFrame:
    """Per version: its reprocessing group (least version), group size and the group's runs."""
    links = records.select("dataset_version", "run_id").distinct().checkpoint(eager=True)
    groups = connected_versions(links)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_versions"))
    runs = (
        links.join(groups, "dataset_version")
        .select("group_id", "run_id")
        .distinct()
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("group_runs"))
    )
    return groups.join(sizes, "group_id").join(runs, "group_id").select(
        "dataset_version", "group_id", F.col("group_versions").cast("long"), F.col("group_runs").cast("long")
    )


# White space removed from both ends of a cell name before comparing spellings:
# the Unicode White_Space property (zero-width and other format characters stay).
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def normal_cell_name(name):
    return F.lower(F.regexp_replace(name, _EDGE_WHITE_SPACE, ""))


def cell_name_variants(rows: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) carried by two or more raw cell names."""
    per_name = rows.groupBy("cell_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_name.withColumn("norm_name", normal_cell_name(F.col("cell_name")))
        .groupBy("norm_name")
        .agg(
            F.array_sort(F.collect_list("cell_name")).alias("spellings"),
            F.sum("n").cast("long").alias("records"),
        )
        .where(F.size("spellings") >= 2)
    )


def lineage_reconcile(store: DataFrame, records: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Per version: records and runs against lineage rows and runs, with the mismatches."""
    rec_runs = records.groupBy(F.col("dataset_version").alias("v"), "run_id").agg(F.count(F.lit(1)).alias("rec_n"))
    lin_runs = store.groupBy(F.col("delta_version").alias("v"), "run_id").agg(F.count(F.lit(1)).alias("lin_n"))
    per_run = rec_runs.join(lin_runs, ["v", "run_id"], "full_outer")
    per_version = per_run.groupBy("v").agg(
        F.coalesce(F.sum("rec_n"), F.lit(0)).alias("records"),
        F.count("rec_n").alias("record_runs"),
        F.coalesce(F.sum("lin_n"), F.lit(0)).alias("lineage_rows"),
        F.count("lin_n").alias("lineage_runs"),
        F.count_if(F.col("rec_n").isNotNull() & F.col("lin_n").isNull()).alias("missing_runs"),
        F.count_if(F.col("lin_n").isNotNull() & F.col("rec_n").isNull()).alias("extra_runs"),
    )
    lin_counts = store.groupBy(F.col("delta_version").alias("v"), "row_count").agg(F.count(F.lit(1)).alias("k"))
    bad = (
        lin_counts.join(per_version.select("v", "records"), "v", "left")
        .where(F.col("row_count") != F.coalesce(F.col("records"), F.lit(0)))
        .groupBy("v")
        .agg(F.sum("k").alias("bad_row_counts"))
    )
    history = commit_log.select(F.col("version").alias("v")).distinct().withColumn("in_history", F.lit(True))
    merged = per_version.join(history, "v", "full_outer").join(bad, "v", "left")
    counts = ["records", "record_runs", "lineage_rows", "lineage_runs", "missing_runs", "extra_runs", "bad_row_counts"]
    return merged.select(
        F.col("v").alias("dataset_version"),
        F.coalesce("in_history", F.lit(False)).alias("in_history"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


def sha_misattribution(store: DataFrame, records: DataFrame) -> DataFrame:
    """Lineage rows whose sha is not what the run's own records in that version resolve to."""
    resolved = records.groupBy(F.col("run_id"), F.col("dataset_version").alias("delta_version")).agg(
        F.coalesce(F.min("git_sha"), F.lit(UNKNOWN_SHA)).alias("expected_sha"),
        F.array_sort(F.collect_set("git_sha")).alias("shas"),
    )
    joined = store.join(resolved, ["run_id", "delta_version"], "left")
    return joined.where(F.col("expected_sha").isNull() | (F.col("git_sha") != F.col("expected_sha"))).select(
        "id",
        "run_id",
        "delta_version",
        F.col("git_sha").alias("stored_sha"),
        "expected_sha",
        F.coalesce("shas", F.array().cast("array<string>")).alias("shas"),
    )
