"""Validation rules as column expressions.

A rule is a column that yields its message when a record fails and null when
it passes.  Rules run in order without stopping at the first failure, and the
list of messages of the failing rules is the record's ``errors``.  Callers may
pass their own list of rules; the defaults are the four measurement rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from provenant.functions.numbers import double_text

VALUE_LOW = -100.0
VALUE_HIGH = 100.0

# Messages of the default rules, in rule order.
MISSING_CELL_NAME = "missing cell_name"
MISSING_RUN_ID = "missing run_id"
MISSING_VALUE = "missing value"


@dataclass(frozen=True)
class Rule:
    """A named validation rule: ``check`` yields the failure message or null."""

    name: str
    check: Column


def missing_text(column: str, message: str) -> Column:
    """Fails when the text column is null or exactly empty (white space passes)."""
    return F.when(F.coalesce(F.col(column), F.lit("")) == "", F.lit(message))


def missing_value(column: str = "value", message: str = MISSING_VALUE) -> Column:
    """Fails when the value is null (NaN is not null and passes)."""
    return F.when(F.col(column).isNull(), F.lit(message))


def out_of_range(column: str = "value", low: float = VALUE_LOW, high: float = VALUE_HIGH) -> Column:
    """Fails when a non-null value is not strictly between ``low`` and ``high``.

    NaN and both infinities fail; the message quotes the value's canonical text.
    """
    v = F.col(column)
    inside = (v > F.lit(low)) & (v < F.lit(high)) & ~F.isnan(v)
    return F.when(
        v.isNotNull() & ~inside,
        F.concat(F.lit("value "), double_text(v), F.lit(" out of expected range")),
    )


def default_rules(low: float = VALUE_LOW, high: float = VALUE_HIGH) -> list[Rule]:
    """The measurement rules: required cell name, run id and value, then the range."""
    return [
        Rule("missing_cell_name", missing_text("cell_name", MISSING_CELL_NAME)),
        Rule("missing_run_id", missing_text("run_id", MISSING_RUN_ID)),
        Rule("missing_value", missing_value()),
        Rule("out_of_range", out_of_range(low=low, high=high)),
    ]


def errors_of(rules: list[Rule]) -> Column:
    """Messages of the failing rules in rule order; an empty array when all pass."""
    return F.array_compact(F.array(*[r.check for r in rules]))
