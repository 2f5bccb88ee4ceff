"""Judging cells by their measurements: yield against limits, the best trade-offs, and how fast results arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provenant.functions.times import MICROS_PER_SECOND, parse_instant, utc_day
from provenant.operators.measurements import QUANTILE_ACCURACY, join_on_keys, latest_measurements
from provenant.workspace import shared_root

# Least and greatest allowed value of each metric; None where there is no such limit.
LIMITS = {"loss_db": (-9.0, None), "crosstalk_db": (None, -15.0), "bw3db_ghz": (20.0, None)}

# The metrics that are weighed against each other, and whether a higher value is better.
TRADED = {"power_mw": False, "bw3db_ghz": True, "loss_db": True}
_SALTS = 256  # parts in which a tool's candidates are compared before they meet


def cell_yield(rows: DataFrame, limits: dict[str, tuple[float | None, float | None]] = LIMITS) -> DataFrame:
    """Per cell: samples, how many meet all limits, their share, and the metric that fails in most samples.

    A sample is what one run measured of one cell.  Repeated records change
    nothing, since a sample only knows whether a metric has a record outside
    its limits.  A missing value is outside.  Both groupings combine on the map
    side, so a hot cell costs no more than another.
    """
    names = sorted(limits)
    outside = {}
    for name in names:
        least, greatest = limits[name]
        inside = F.lit(True)
        if least is not None:
            inside = inside & (F.col("value") >= least)
        if greatest is not None:
            inside = inside & (F.col("value") <= greatest)
        outside[name] = (F.col("metric") == name) & ~F.coalesce(inside, F.lit(False))
    samples = rows.where(F.col("metric").isin(names)).groupBy("cell_name", "run_id").agg(
        *[F.max(outside[name]).alias(f"outside_{k}") for k, name in enumerate(names)]
    )
    failed = [F.col(f"outside_{k}") for k in range(len(names))]
    cells = samples.groupBy("cell_name").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(~F.greatest(*failed, F.lit(False))).alias("passed"),
        F.array(*[F.struct((-F.count_if(c)).alias("order"), F.lit(n).alias("metric")) for c, n in zip(failed, names)]).alias("failures"),
    )
    worst = F.array_min(F.filter("failures", lambda f: f["order"] < 0))["metric"]
    return cells.select("cell_name", "samples", "passed", (F.col("passed") / F.col("samples")).alias("yield_share"), worst.alias("worst_metric"))


def frontier(points: np.ndarray) -> np.ndarray:
    """The different rows of ``points`` that no other row beats; higher is better in every column."""
    left = np.unique(points, axis=0)[::-1]  # a row can only be beaten by one before it
    found = []
    while len(left):
        found.append(left[0])
        left = left[(left > left[0]).any(axis=1)]
    return np.array(found).reshape(-1, points.shape[1])


def best_tradeoffs(rows: DataFrame, traded: dict[str, bool] = TRADED) -> DataFrame:
    """Per (cell, tool) with a current value of all traded metrics: these values, and whether no other cell beats them.

    Cells are compared within a tool.  Cells are never paired: each batch of
    rows first drops what its own rows beat, then parts of a tool do, and the
    few that are left of each part meet at last.  So a task holds the best
    cells of a tool at most, however many cells there are.
    """
    shared_root(rows.sparkSession)
    names = [*traded]
    current = latest_measurements(rows.where(F.col("metric").isin(names)))
    values = current.groupBy("cell_name", "tool").agg(
        *[F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name) for name in names]
    ).dropna(subset=names).checkpoint()
    signs = np.array([1.0 if higher else -1.0 for higher in traded.values()])

    def best_of(group: pd.DataFrame) -> pd.DataFrame:
        best = pd.DataFrame(frontier(group[names].to_numpy() * signs) * signs, columns=names)
        best.insert(0, "tool", group["tool"].iloc[0])
        return best

    def best_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, group in batch.groupby("tool", dropna=False):
                yield best_of(group)

    points = values.select("tool", *names)
    part = F.pmod(F.xxhash64(*names), F.lit(_SALTS))
    best = points.mapInPandas(best_of_batches, points.schema)
    best = best.groupBy("tool", part.alias("part")).applyInPandas(best_of, points.schema)
    best = best.groupBy("tool").applyInPandas(best_of, points.schema).withColumn("best", F.lit(True))
    return join_on_keys(values, best, ["tool", *names], "left").fillna(False, ["best"]).select("cell_name", "tool", *names, "best")


def arrival_times(records: DataFrame, history: DataFrame) -> DataFrame:
    """Per UTC day of commit and stage: records, and the median, 95th percentile and greatest duration in seconds.

    Stage ``ingest`` lasts from the measurement to its ingest, ``commit`` from
    there until the record's version is readable.  A record without a readable
    start or end is left out of that stage.  The percentiles come from a
    mergeable sketch of whole microseconds.
    """
    commits = history.groupBy(F.col("version").alias("dataset_version")).agg(F.min("committed_at").alias("committed_at"))
    measured, ingested = (F.unix_micros(parse_instant(F.col(c))) for c in ("timestamp", "ingested_at"))
    timed = records.select("dataset_version", measured.alias("measured"), ingested.alias("ingested")).join(
        commits.where("committed_at is not null"), "dataset_version"
    )
    stages = F.array(
        F.struct(F.lit("ingest").alias("stage"), (F.col("ingested") - F.col("measured")).alias("micros")),
        F.struct(F.lit("commit").alias("stage"), (F.unix_micros("committed_at") - F.col("ingested")).alias("micros")),
    )
    seconds = lambda micros, name: (micros / F.lit(float(MICROS_PER_SECOND))).alias(name)
    return (
        timed.select(utc_day(F.col("committed_at")).alias("day"), F.inline(stages))
        .where("micros is not null")
        .groupBy("day", "stage")
        .agg(
            F.count(F.lit(1)).alias("records"), F.max("micros").alias("greatest"),
            F.percentile_approx("micros", [0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
        )
        .select(
            "day", "stage", "records", seconds(F.col("q")[0], "median_seconds"), seconds(F.col("q")[1], "p95_seconds"),
            seconds(F.col("greatest"), "max_seconds"),
        )
    )
