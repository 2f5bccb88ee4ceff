"""Jobs over the measurement topic: parsing, validation, batches, versions, lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.functions.payload import payload_text
from provenant.functions.rules import default_rules
from provenant.functions.times import clock_reading, parse_instant, plain_clock_text, utc_day
from provenant.operators import lineage as L
from provenant.operators import measurements as M
from provenant.operators import quality as Q
from provenant.sources.topic import MESSAGE_KEY, read_topic
from provenant.workspace import table_path


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, "topic_messages"))


def _judged(
    spark: SparkSession,
    tables_dir: str,
    valid: bool | None = None,
    columns: list[str] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    return Q.judged_messages(_topic(spark, tables_dir), keep=keep, valid=valid, columns=columns)


_LINEAGE_COLUMNS = ["batch_id", "run_id", "git_sha"]


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message's payload read into the nine-field schema."""
    return Q.parse_messages(_topic(spark, tables_dir)).dropDuplicates(MESSAGE_KEY)


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: the required-field rule messages (null where the rule passes)."""
    rules = {r.name: r.check for r in default_rules()}
    parsed = parse_messages(spark, tables_dir)
    return parsed.select(
        *MESSAGE_KEY,
        rules["missing_cell_name"].alias("cell_name_error"),
        rules["missing_run_id"].alias("run_id_error"),
        rules["missing_value"].alias("value_error"),
    )


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: the value and its range message (null when in range or null)."""
    rules = {r.name: r.check for r in default_rules()}
    return parse_messages(spark, tables_dir).select(*MESSAGE_KEY, "value", rules["out_of_range"].alias("range_error"))


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: all failing rule messages in rule order, and whether it is valid."""
    return Q.with_errors(parse_messages(spark, tables_dir)).select(*MESSAGE_KEY, "errors", "is_valid")


def split_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message on exactly one side: 'valid' for storage, 'invalid' for dead letters."""
    judged = Q.with_errors(parse_messages(spark, tables_dir))
    return judged.select(
        "src_partition", "src_offset",
        "cell_name", "tool", "tool_version", "metric", "value", "timestamp", "run_id", "git_sha", "ingested_at",
        Q.side_of(F.col("is_valid")).alias("side"),
    )


def dead_letter_envelope(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Invalid messages wrapped with their joined errors, batch id, failure time and raw payload."""
    failed_at = F.lit(plain_clock_text(clock_reading(now)))
    invalid = _judged(spark, tables_dir, valid=False, keep=("payload",))
    return Q.dead_letter_envelope(invalid, failed_at)


def batch_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: total, valid and invalid counts and the version it created (null if none)."""
    judged = _judged(spark, tables_dir, columns=["batch_id", "is_valid"])
    counts = Q.batch_counts(judged).checkpoint(eager=True)
    versions = L.assign_versions(counts)
    return counts.join(versions, "batch_id", "left").select("batch_id", "total", "valid", "invalid", "dataset_version")


def distinct_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct run ids among each batch's valid messages.

    Redeliveries cannot add a run, so no message deduplication is needed.
    """
    judged = Q.with_batch(Q.with_errors(Q.parse_messages(_topic(spark, tables_dir))))
    pairs = judged.groupBy("batch_id", "run_id").agg(F.max("is_valid").alias("_any_valid"))
    return pairs.where("_any_valid").select("batch_id", "run_id")


def resolve_code_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (batch, run): the least non-null sha of its valid messages ('unknown' if none) and the sha count."""
    valid = _judged(spark, tables_dir, valid=True, columns=_LINEAGE_COLUMNS)
    return L.resolve_code_version(valid).select("batch_id", "run_id", "git_sha", "sha_count")


def assign_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive versions from 0 for batches with a valid message."""
    valid = _judged(spark, tables_dir, valid=True, columns=["batch_id"])
    return L.assign_versions(valid.groupBy("batch_id").agg(F.count(F.lit(1)).alias("valid")))


def valid_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage rows of the topic's valid messages, one per (version, run)."""
    return L.lineage_rows(_judged(spark, tables_dir, valid=True, columns=_LINEAGE_COLUMNS))


def build_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which runs, at which commit, produced each dataset version (from the topic, no storage)."""
    rows = valid_lineage(spark, tables_dir)
    return rows.select("run_id", "git_sha", "dataset_version", "row_count", "run_row_count", "batch_id")


def dead_letter_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-lettered messages per error text: count, distinct runs, first and last publish time."""
    invalid = _judged(spark, tables_dir, valid=False, columns=["errors", "run_id", "published_at"])
    return (
        invalid.withColumn("error", F.array_join("errors", Q.ERROR_SEPARATOR))
        .groupBy("error")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(F.when(F.col("run_id") != "", F.col("run_id"))).alias("runs"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )


def payload_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields and value types that payloads really carry, known or not."""
    return Q.payload_fields(_topic(spark, tables_dir))


def message_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message once, with its payload decoded as UTF-8 text (static read)."""
    return (
        _topic(spark, tables_dir)
        .dropDuplicates(MESSAGE_KEY)
        .select(*MESSAGE_KEY, "published_at", payload_text(F.col("payload")).alias("payload_text"))
    )


def cell_metric_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (UTC arrival day, cell, metric): valid measurement count and mean."""
    valid = _judged(spark, tables_dir, valid=True, columns=["published_at", "cell_name", "metric", "value"])
    return M.daily_metrics(valid.withColumn("day", utc_day(F.col("published_at"))))


def approx_distinct_runs_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC arrival day with a valid message: estimated distinct runs (HyperLogLog++).

    Redeliveries cannot change the set of runs of a day, so messages are not
    deduplicated and the sketch merges partially on the map side.
    """
    judged = Q.with_errors(Q.parse_messages(_topic(spark, tables_dir)))
    days = judged.groupBy(utc_day(F.col("published_at")).alias("day")).agg(
        F.approx_count_distinct(F.when(F.col("is_valid"), F.col("run_id")), rsd).cast("double").alias("runs_approx"),
        F.max("is_valid").alias("_any_valid"),
    )
    return days.where("_any_valid").select("day", "runs_approx")


def value_outlier_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score valid topic messages against each (cell, metric)'s median and MAD in the stored dataset."""
    from provenant.jobs.dataset import snapshot_scan

    keys = ["cell_name", "metric"]
    model = M.median_model(snapshot_scan(spark, tables_dir).select(*keys, "value"), keys).checkpoint(eager=True)
    valid = _judged(spark, tables_dir, valid=True, columns=keys + ["value"])
    scored = M.outlier_scores(valid, model, keys)
    return scored.select("src_partition", "src_offset", "cell_name", "metric", "value", "score", "outlier")


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: deliveries, distinct messages, redeliveries and offset gaps."""
    per_offset = _topic(spark, tables_dir).groupBy("src_partition", "src_offset").agg(F.count(F.lit(1)).alias("n"))
    report = per_offset.groupBy("src_partition").agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("n") > 1).alias("redelivered"),
        F.min("src_offset").alias("min_offset"),
        F.max("src_offset").alias("max_offset"),
    )
    return report.select(
        "src_partition",
        F.col("deliveries").cast("long"),
        "messages",
        "redelivered",
        (F.col("deliveries") - F.col("messages")).cast("long").alias("extra"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).cast("long").alias("missing"),
    )


def late_event_report(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 86_400) -> DataFrame:
    """Messages whose event time is over a day before ingest ('late') or after it ('ahead')."""
    parsed = Q.parse_messages(_topic(spark, tables_dir)).select(
        *MESSAGE_KEY,
        "run_id",
        parse_instant(F.col("timestamp")).alias("event_time"),
        parse_instant(F.col("ingested_at")).alias("ingest_time"),
    )
    lag = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    kind = F.when(lag > max_lag_seconds, F.lit("late")).when(lag < 0, F.lit("ahead"))
    flagged = parsed.withColumn("lag_seconds", lag).withColumn("kind", kind).dropDuplicates(MESSAGE_KEY)
    # Filtering after the deduplication keeps the parse from being repeated inside the filter.
    return flagged.where(F.col("kind").isNotNull()).select(
        *MESSAGE_KEY, "run_id", "event_time", "ingest_time", "lag_seconds", "kind"
    )
