"""Yield, trade-offs and arrival times of cells on small made-up records with known answers."""

import datetime as dt

import numpy as np

from provenant.operators import cells
from provenant.schemas import COMMIT_LOG_SCHEMA, DATASET_RECORD_SCHEMA


def record(cell, metric, value, run="r", tool="t", time=None, ingested=None, version=0, offset=0):
    return (cell, tool, "1.0", metric, value, time, run, None, ingested, offset, 0, version)


def test_yield_counts_samples_and_names_the_worst_metric(spark):
    rows = [
        record("a", "loss_db", -9.0), record("a", "crosstalk_db", -15.0), record("a", "power_mw", 99.0),  # at the limits
        record("a", "loss_db", -9.5, "s"), record("a", "loss_db", -3.0, "s"), record("a", "bw3db_ghz", 1.0, "s"),
        record("a", "loss_db", -9.5, "s", version=1),  # the same record again
        record("A", "bw3db_ghz", 20.0), record("a ", "crosstalk_db", 0.0, None), record("none", None, 0.0),
    ]
    found = {r.cell_name: tuple(r)[1:] for r in cells.cell_yield(spark.createDataFrame(rows, DATASET_RECORD_SCHEMA)).collect()}
    # Both of the failing metrics of "a" fail in one sample, so the lesser name is given.
    assert found == {"a": (2, 1, 0.5, "bw3db_ghz"), "A": (1, 1, 1.0, None), "a ": (1, 0, 0.0, "crosstalk_db")}


def test_frontier_against_brute_force():
    draw = np.random.default_rng(2)
    for high in (3, 50):
        points = draw.integers(0, high, (300, 3)).astype(float)
        beaten = [((points >= p).all(axis=1) & (points > p).any(axis=1)).any() for p in points]
        assert {*map(tuple, cells.frontier(points))} == {tuple(p) for p, b in zip(points, beaten) if not b}
    assert cells.frontier(np.empty((0, 3))).shape == (0, 3)


def test_best_tradeoffs_compare_cells_of_a_tool(spark):
    values = {  # power (lower is better), bandwidth, loss (both higher)
        ("a", "t"): (1.0, 30.0, -2.0), ("b", "t"): (1.0, 30.0, -2.0), ("c", "t"): (2.0, 30.0, -2.0), ("d", "t"): (9.0, 31.0, -8.0),
        ("c", None): (2.0, 30.0, -2.0), ("e", None): (1.0, 29.0, -2.0), ("f", "u"): (5.0, 1.0, None),
    }
    names = ("power_mw", "bw3db_ghz", "loss_db")
    rows = [record(c, m, v, tool=t) for (c, t), vs in values.items() for m, v in zip(names, vs) if v is not None]
    table = spark.createDataFrame(rows, DATASET_RECORD_SCHEMA)
    found = {(r.cell_name, r.tool): r for r in cells.best_tradeoffs(table).collect()}
    assert {k for k, r in found.items() if r.best} == {("a", "t"), ("b", "t"), ("d", "t"), ("c", None), ("e", None)}
    assert found.keys() == values.keys() - {("f", "u")} and all(tuple(r)[2:5] == values[k] for k, r in found.items())
    assert cells.best_tradeoffs(table.limit(0)).isEmpty()


def test_arrival_times_of_both_stages(spark):
    noon = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    text = lambda seconds: (noon + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    rows = [record("a", "m", 0.0, time=text(-k), ingested=text(0), offset=k) for k in range(1, 21)]
    rows += [record("a", "m", 0.0, time="soon", ingested=text(30.5)), record("a", "m", 0.0, time=text(0), ingested=None)]
    rows += [record("a", "m", 0.0, time=text(0), ingested=text(0), version=7)]  # in no commit
    history = spark.createDataFrame([(0, noon + dt.timedelta(seconds=10), "WRITE")] * 2, COMMIT_LOG_SCHEMA)
    found = {r.stage: r for r in cells.arrival_times(spark.createDataFrame(rows, DATASET_RECORD_SCHEMA), history).collect()}
    assert tuple(found["ingest"])[2:] == (20, 10.0, 19.0, 20.0)
    assert tuple(found["commit"])[2:] == (21, 10.0, 10.0, 10.0)
    assert found["ingest"].day == dt.date(2024, 5, 1)
