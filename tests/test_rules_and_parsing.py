"""Validation rules and lenient payload parsing on small hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from provenant.functions.numbers import double_text
from provenant.functions.payload import is_json_object, parse_payload
from provenant.functions.times import parse_instant
from provenant.operators.measurements import tool_version_comparison
from provenant.operators.quality import parse_messages, with_errors

RULE_CASES = [
    (" ", "r", 0.0, []),
    ("c", "", 99.9999, ["missing run_id"]),
    ("c", "r", 100.0, ["value 100.0 out of expected range"]),
    ("c", "r", -100.0, ["value -100.0 out of expected range"]),
    ("c", "r", float("nan"), ["value NaN out of expected range"]),
    ("c", "r", float("inf"), ["value Infinity out of expected range"]),
    ("", "r", -250.5, ["missing cell_name", "value -250.5 out of expected range"]),
    (None, None, None, ["missing cell_name", "missing run_id", "missing value"]),
    ("c", "r", 1e7, ["value 1.0E7 out of expected range"]),
    ("c", "r", 1e23, ["value 1.0E23 out of expected range"]),
    ("c", "r", 2.82879384806159e17, ["value 2.82879384806159E17 out of expected range"]),
]


@pytest.mark.parametrize("cell, run, value, expected", RULE_CASES)
def test_rules_in_order(spark, cell, run, value, expected):
    df = spark.createDataFrame([(cell, run, value)], "cell_name string, run_id string, value double")
    row = with_errors(df).first()
    assert row.errors == expected
    assert row.is_valid == (expected == [])


DOUBLES = [100.0, -250.5, 1000.0, 330000.0, -1e7, 1e-4, 0.001, 123456789.0, 1234567.0, 0.1, 5e-324, 1e22, -0.0, 12.5]


def java_style(v):
    """Expected canonical text, built from Python's shortest repr."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    s = "-" if v < 0 else ""
    a = abs(v)
    d = repr(a)
    if "e" in d:
        m, e = d.split("e")
        e = int(e)
        digits = m.replace(".", "")
    else:
        ip, _, fp = d.partition(".")
        if ip != "0":
            digits = (ip + fp).rstrip("0") or "0"
            e = len(ip) - 1
        else:
            stripped = fp.lstrip("0")
            e = -(len(fp) - len(stripped)) - 1
            digits = stripped
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= a < 1e7:
        if e >= 0:
            whole = digits[: e + 1].ljust(e + 1, "0")
            frac = digits[e + 1:] or "0"
            return f"{s}{whole}.{frac}"
        return f"{s}0.{'0' * (-e - 1)}{digits}"
    return f"{s}{digits[0]}.{digits[1:] or '0'}E{e}"


def test_double_text_is_shortest_round_trip(spark):
    df = spark.createDataFrame([(v,) for v in DOUBLES], "v double")
    got = [r.t for r in df.select(double_text(F.col("v")).alias("t")).collect()]
    assert got == [java_style(v) for v in DOUBLES]


PAYLOADS = [
    ('{"cell_name":"a","value":7}', ("a", 7.0), True),
    ('{"cell_name":"a","value":"1.5"}', ("a", None), True),
    ('{"cell_name":"a","value":"NaN"}', ("a", "NaN"), True),
    ('{"cell_name":"a","value":"+INF"}', ("a", None), True),
    ('{"cell_name":18.10}', ("18.1", None), True),
    ('{"cell_name":2e23,"value":1.5}', ("2.0E23", 1.5), True),
    ('{"cell_name":"1.9999999999999998E23","tool":1.5}', ("1.9999999999999998E23", None), True),
    ("{'cell_name' : -5e-324}", ("-5.0E-324", None), True),
    ('{"cell_name":123456789012345678901234,"tool":1.5}', ("123456789012345678901234", None), True),
    ('{"cell_name":{"x": [1, 2]}}', ('{"x":[1,2]}', None), True),
    ('{"cell_name":"a","tool":"x"', (None, None), False),
    ("not json", (None, None), False),
    ("null", (None, None), False),
    ('[{"cell_name":"a"}]', (None, None), False),
    ("5", (None, None), False),
    ("{'cell_name':'a'}", ("a", None), True),
    ('{"cell_name":"a"} trailing', ("a", None), True),
    ('{"cell_name":"a","cell_name":"b"}', ("b", None), True),
    ('{"Cell_Name":"a"}', (None, None), True),
    ("﻿" + '{"cell_name":"a"}', (None, None), False),
]


@pytest.mark.parametrize("text, expected, is_object", PAYLOADS)
def test_lenient_payload_parsing(spark, text, expected, is_object):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(parse_payload(F.col("s")).alias("p"), is_json_object(F.col("s")).alias("ok")).first()
    value = row.p.value
    value = "NaN" if isinstance(value, float) and math.isnan(value) else value
    assert (row.p.cell_name, value) == expected
    assert row.ok == is_object


def test_instant_parsing(spark):
    texts = [
        ("2026-03-02T07:45:49.269320+02:00", "2026-03-02 05:45:49.269320"),
        ("2026-03-02T07:45:49Z", "2026-03-02 07:45:49"),
        ("2026-03-02 07:45:49", "2026-03-02 07:45:49"),
        ("2026-03-02 07:45:49.5", "2026-03-02 07:45:49.500000"),
        ("1774117024", None),
        ("02/03/2026 07:45", None),
        ("2026-13-02T07:45:49Z", None),
    ]
    df = spark.createDataFrame(texts, "s string, want string")
    for r in df.select("want", parse_instant(F.col("s")).alias("t")).collect():
        got = None if r.t is None else r.t.strftime("%Y-%m-%d %H:%M:%S.%f")
        want = None if r.want is None else (r.want if "." in r.want else r.want + ".000000")
        assert got == want


def test_tool_versions_are_two_numbers_and_nothing_else(spark):
    rows = spark.createDataFrame([("m", "t", v, 1.0) for v in ("1.0", "1.0\n", "1.10", "1.9", "v1")], "metric string, tool string, tool_version string, value double")
    assert {r.tool_version for r in tool_version_comparison(rows).collect()} == {"1.0", "1.10", "1.9"}


def test_a_filter_on_judged_messages_does_not_parse_them_again(spark, capsys):
    messages = spark.range(1).selectExpr("1 src_partition", "id src_offset", "timestamp_seconds(id) published_at", "cast(cast(id as string) as binary) payload")
    with_errors(parse_messages(messages)).where("is_valid").explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    assert "from_json" not in "".join(line for line in plan.splitlines() if "Filter" in line)


def test_a_message_without_payload_keeps_its_row(spark):
    messages = spark.createDataFrame([(0, 1, None, None)], "src_partition int, src_offset long, published_at timestamp, payload binary")
    row = parse_messages(messages).first()
    assert row.src_offset == 1 and row.cell_name is None and row.value is None
