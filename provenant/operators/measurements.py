"""Analytics over measurements: summaries, quantiles, heavy hitters, outliers, drift.

One cell can carry a large share of all records, so every aggregate here
either combines partially on the map side (counts, sums, sketches) or, for
the exact median, sorts with range partitioning so that a hot group is spread
over many tasks instead of being collected into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provenant.functions.times import parse_instant
from provenant.operators.sequence import dense_sequence

# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Consistency constant that turns a median absolute deviation into a standard
# deviation for normally distributed data.
MAD_TO_SD = 1.4826


def metric_summary(rows: DataFrame) -> DataFrame:
    """Per (cell, metric): count, mean, min, max and sample standard deviation."""
    return rows.groupBy("cell_name", "metric").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("sd_value"),
    )


def daily_metrics(valid: DataFrame, day_col: str = "day") -> DataFrame:
    """Per (day, cell, metric): count and mean of valid measurements."""
    return valid.groupBy(day_col, "cell_name", "metric").agg(
        F.count(F.lit(1)).alias("records"), F.avg("value").alias("mean_value")
    )


def _digits_order(text):
    """Numeric order of a string of decimal digits without casting (any length)."""
    stripped = F.regexp_replace(text, "^0+(?=.)", "")
    return [F.length(stripped), stripped]


def tool_version_comparison(rows: DataFrame) -> DataFrame:
    """Per (metric, tool, tool_version 'major.minor'): stats and the change from the previous version."""
    numbered = rows.where(F.col("tool_version").rlike(r"^[0-9]+\.[0-9]+\z"))
    stats = numbered.groupBy("metric", "tool", "tool_version").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("sd_value"),
    )
    major = F.regexp_extract("tool_version", r"^([0-9]+)\.", 1)
    minor = F.regexp_extract("tool_version", r"\.([0-9]+)$", 1)
    order = _digits_order(major) + _digits_order(minor) + [F.col("tool_version")]
    previous = Window.partitionBy("metric", "tool").orderBy(*order)
    return stats.withColumn("mean_change", F.col("mean_value") - F.lag("mean_value").over(previous))


def metric_quantiles(rows: DataFrame) -> DataFrame:
    """Per metric: exact count and approximate p50, p90 and p99 from a mergeable sketch."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("metric").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "metric", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitters(rows: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` cells by record count, ranked 1..top (ties by name).

    Counts are exact (partial aggregation per cell on the map side) and the top
    is a distributed take-ordered, so the hot cell costs nothing extra.
    """
    counts = rows.groupBy("cell_name").agg(F.count(F.lit(1)).alias("n"))
    leaders = counts.orderBy(F.desc("n"), F.asc("cell_name")).limit(top)
    ranked = Window.orderBy(F.desc("n"), F.asc("cell_name"))
    return leaders.select(
        F.row_number().over(ranked).cast("int").alias("rank"),
        "cell_name",
        F.col("n").cast("double").alias("approx_records"),
    )


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal (a null key is a group of its own)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def exact_group_median(rows: DataFrame, keys: list[str], value_col: str, name: str) -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values for even counts).

    The whole frame is numbered in (keys, value) order with a range-partitioned
    sort, so a group much larger than one task's memory is split across tasks.
    A group's rows are contiguous in that order; the middle ranks are found from
    the group's first position and size.
    """
    numbered = dense_sequence(rows.select(*keys, value_col), [*keys, value_col], "_pos")
    bounds = numbered.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    lo = F.col("_first") + F.floor((F.col("_n") - 1) / 2)
    hi = F.col("_first") + F.ceil((F.col("_n") - 1) / 2)
    middle = bounds.select(*keys, "_n", lo.cast("long").alias("_lo"), hi.cast("long").alias("_hi"))
    joined = join_on_keys(numbered, middle, keys)
    picked = joined.where((F.col("_pos") == F.col("_lo")) | (F.col("_pos") == F.col("_hi")))
    return picked.groupBy(*keys).agg(F.avg(value_col).alias(name), F.first("_n").alias("records"))


def median_model(rows: DataFrame, keys: list[str], min_rows: int = 5) -> DataFrame:
    """Per group with at least ``min_rows`` rows: median ``med`` and median absolute deviation ``mad``."""
    med = exact_group_median(rows, keys, "value", "med").where(F.col("records") >= min_rows)
    dev = join_on_keys(rows.select(*keys, "value"), med.select(*keys, "med"), keys).select(
        *keys, F.abs(F.col("value") - F.col("med")).alias("dev")
    )
    mad = exact_group_median(dev, keys, "dev", "mad").drop("records")
    return join_on_keys(med, mad, keys).select(*keys, "med", "mad", "records")


def outlier_scores(messages: DataFrame, model: DataFrame, keys: list[str], threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each message against its group's median model."""
    joined = join_on_keys(messages, model.select(*keys, "med", "mad"), keys, "left")
    score = F.when(F.col("mad") > 0, (F.col("value") - F.col("med")) / (F.lit(MAD_TO_SD) * F.col("mad")))
    return joined.withColumn("score", score).withColumn(
        "outlier", F.coalesce(F.abs(F.col("score")) > threshold, F.lit(False))
    )


def latest_measurements(rows: DataFrame) -> DataFrame:
    """Per (cell, tool, metric): the record with the latest event time.

    Records without a readable time are older than all others; ties go to the
    greatest version, then source position.  One maximum per group, combined
    on the map side, so that a hot cell costs no more than another.
    """
    keys = ["cell_name", "tool", "metric"]
    shown = ["value", "event_time", "tool_version", "run_id", "git_sha", "dataset_version"]
    order = ["event_time", "dataset_version", "src_partition", "src_offset"]
    timed = rows.withColumn("event_time", parse_instant(F.col("timestamp")))
    newest = timed.groupBy(*keys).agg(F.max(F.struct(*order, *[c for c in shown if c not in order])).alias("newest"))
    return newest.select(*keys, *[F.col(f"newest.{c}") for c in shown])


def outlier_attribution(rows: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Runs, commits and tool versions with their share of outlying records, and that share against the overall one.

    Each record is scored against the median model of its own (cell, metric);
    records without a score are left out.  Records are counted once per
    combination of the factors, which are then added up factor by factor.
    """
    keys = ["cell_name", "metric"]
    scored = outlier_scores(rows, median_model(rows, keys), keys, threshold).where(F.col("score").isNotNull())
    counts = (
        scored.groupBy("run_id", "git_sha", "tool", "tool_version")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("outlier").alias("outliers"))
        .checkpoint(eager=True)
    )
    records, outliers = counts.agg(F.sum("records"), F.sum("outliers")).first()
    factor = lambda name, tool: F.struct(F.lit(name).alias("factor"), tool.alias("tool"), F.col(name).alias("level"))
    no_tool = F.lit(None).cast("string")
    factors = F.array(factor("run_id", no_tool), factor("git_sha", no_tool), factor("tool_version", F.col("tool")))
    share = F.col("outliers") / F.col("records")
    return (
        counts.select(F.inline(factors), "records", "outliers")
        .groupBy("factor", "tool", "level")
        .agg(F.sum("records").alias("records"), F.sum("outliers").alias("outliers"))
        .withColumn("share", share)
        .withColumn("lift", F.col("share") / F.lit(outliers / records) if outliers else F.lit(None).cast("double"))
    )


def run_drift(rows: DataFrame, min_baseline_runs: int = 3, threshold: float = 3.0) -> DataFrame:
    """Runs whose mean differs from all earlier runs of the same (cell, tool, metric).

    Runs are ordered by the first version holding them, then by id.  The
    baseline is every earlier run's records pooled (count, mean, sample sd,
    from running sums over the per-run aggregates).  ``drift_score`` is the
    run's mean minus the baseline mean, in baseline standard deviations; a run
    is ``drifted`` when it has at least ``min_baseline_runs`` earlier runs and
    the score's magnitude exceeds ``threshold``.
    """
    group = ["cell_name", "tool", "metric"]
    per_run = rows.groupBy(*group, "run_id").agg(
        F.min("dataset_version").alias("first_version"),
        F.count(F.lit(1)).alias("records"),
        F.sum("value").alias("_s"),
        F.sum(F.col("value") * F.col("value")).alias("_ss"),
    )
    earlier = Window.partitionBy(*group).orderBy("first_version", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    base = (
        per_run.withColumn("baseline_runs", F.count(F.lit(1)).over(earlier))
        .withColumn("baseline_records", F.coalesce(F.sum("records").over(earlier), F.lit(0)))
        .withColumn("_bs", F.sum("_s").over(earlier))
        .withColumn("_bss", F.sum("_ss").over(earlier))
    )
    n = F.col("baseline_records")
    mean = F.col("_bs") / n
    var = (F.col("_bss") - F.col("_bs") * F.col("_bs") / n) / (n - 1)
    sd = F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0))))
    run_mean = F.col("_s") / F.col("records")
    scored = (
        base.withColumn("run_mean", run_mean)
        .withColumn("baseline_mean", F.when(n > 0, mean))
        .withColumn("baseline_sd", sd)
        .withColumn(
            "drift_score",
            F.when(F.col("baseline_sd") > 0, (F.col("run_mean") - F.col("baseline_mean")) / F.col("baseline_sd")),
        )
    )
    return scored.select(
        *group,
        "run_id",
        "first_version",
        F.col("records").cast("long"),
        "run_mean",
        F.col("baseline_runs").cast("long"),
        F.col("baseline_records").cast("long"),
        "baseline_mean",
        "baseline_sd",
        "drift_score",
        (
            (F.col("baseline_runs") >= min_baseline_runs)
            & F.coalesce(F.abs(F.col("drift_score")) > threshold, F.lit(False))
        ).alias("drifted"),
    )
