"""Canonical text of doubles, as quoted in rejection messages.

The canonical text is the shortest decimal that reads back as the same double,
always with a fractional part (``100.0``, ``-250.5``), in scientific form
``1.0E7`` when the magnitude is at least 10^7 or below 10^-3, and ``NaN``,
``Infinity``, ``-Infinity`` for the non-finite values.  A plain cast to string
follows the same layout but is not always shortest on every JVM, so the digits
are found by trying 1 to 17 significant digits and keeping the first rendering
that reads back exactly.  Everything stays inside Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCI = r"^(-?)(\d)(?:\.(\d*))?e([+-]\d+)$"


def _call(name: str, *cols: Column) -> Column:
    return F.call_function(name, *cols)


def double_text(v: Column) -> Column:
    """Shortest round-trip text of a double in the canonical layout; null for null."""
    renderings = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda d: _call("format_string", F.concat(F.lit("%."), d.cast("string"), F.lit("e")), v),
    )
    shortest = F.get(F.filter(renderings, lambda s: s.cast("double") == v), 0)

    sign = F.regexp_extract(shortest, _SCI, 1)
    lead = F.regexp_extract(shortest, _SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(shortest, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(shortest, _SCI, 4).cast("int")
    digits = F.concat(lead, frac)
    n_digits = F.length(digits)

    int_len = exp + F.lit(1)
    whole = _call("rpad", _call("substring", digits, F.lit(1), int_len), int_len, F.lit("0"))
    after = F.when(n_digits > int_len, _call("substring", digits, int_len + F.lit(1))).otherwise(F.lit("0"))
    plain_big = F.concat(sign, whole, F.lit("."), after)
    plain_small = F.concat(sign, F.lit("0."), _call("repeat", F.lit("0"), -exp - F.lit(1)), digits)
    scientific = F.concat(
        sign, lead, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac), F.lit("E"), exp.cast("string")
    )

    magnitude = F.abs(v)
    finite_text = (
        F.when((magnitude >= 1e-3) & (magnitude < 1e7), F.when(exp >= 0, plain_big).otherwise(plain_small))
        .otherwise(scientific)
    )
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("NaN"))
        .when(v == F.lit(float("inf")), F.lit("Infinity"))
        .when(v == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(v == 0, v.cast("string"))
        .otherwise(finite_text)
    )
