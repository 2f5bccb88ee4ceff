"""Reading JSON payloads into the fixed measurement schema.

Payloads are read leniently, the way a permissive JSON reader does: keys match
exactly, unknown keys are ignored, the last of a repeated key wins, single
quotes and text after the closing brace are accepted.  Anything that is not a
JSON object gives all fields null.  Text fields take integers as their digits, other
numbers as the shortest text of the double, and objects as compact JSON; ``value`` takes numbers and the non-finite spellings
NaN, Infinity and -Infinity (bare or quoted).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provenant.functions.numbers import double_text
from provenant.schemas import PAYLOAD_SCHEMA

# Quoted spellings the JSON reader also turns into infinities, although the
# measurement format only allows "NaN", "Infinity" and "-Infinity".
_EXTRA_INFINITY_SPELLINGS = ["+INF", "-INF", "+Infinity"]

# The JSON reader writes some doubles with more digits than they need. Only such texts can be one of them.
_LONG_DOUBLE = r"^-?\d[\d.]*E|^-?[\d.]{17}"

_OBJECT_PROBE_SCHEMA = T.StructType(
    [
        T.StructField("cell_name", T.StringType(), True),
        T.StructField("_corrupt_record", T.StringType(), True),
    ]
)


def parse_payload(text: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Parse JSON text into a struct of ``schema`` (default: the nine payload fields).

    The one-element array lets the corrections use the parsed struct often and parse it once.
    To get the fields as columns, unfold the struct with ``payload_columns``.
    """
    return F.transform(F.array(F.from_json(text, schema)), lambda parsed: _corrected(parsed, text, schema))[0]


def payload_columns(text: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """The fields of ``parse_payload`` as columns of a ``select``.

    They are generated, not projected.  Otherwise a later filter on one of them
    would be moved before the parsing and would parse the text again for each use of a field.
    """
    return F.inline(F.array(parse_payload(text, schema)))


def _corrected(parsed: Column, text: Column, schema: T.StructType) -> Column:
    """The parsed struct with the shortest text of each double in a text field, and without values from odd spellings of infinity.

    Read as a double, a field has a value only if it holds a number, which tells
    numbers from strings that look like them.  Few rows need that second look.
    """
    fields = []
    for field in schema:
        value = parsed[field.name]
        if isinstance(field.dataType, T.StringType):
            number = F.from_json(text, T.StructType([T.StructField(field.name, T.DoubleType())]))[field.name]
            shorter = F.transform(F.array(number), double_text)[0]
            long = value.contains(".") & value.rlike(_LONG_DOUBLE)
            value = F.when(long, F.coalesce(shorter, value)).otherwise(value)
        elif field.name == "value":
            quoted = F.from_json(text, "value string")["value"]
            infinite = (value == F.lit(float("inf"))) | (value == F.lit(float("-inf")))
            value = F.when(infinite & quoted.isin(_EXTRA_INFINITY_SPELLINGS), F.lit(None).cast("double")).otherwise(value)
        fields.append(value.alias(field.name))
    return F.when(parsed.isNotNull(), F.struct(*fields))


def is_json_object(text: Column) -> Column:
    """True when ``text`` reads as one JSON object under the lenient rules above."""
    probe = F.from_json(text, _OBJECT_PROBE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    return F.coalesce(probe.isNotNull() & probe["_corrupt_record"].isNull(), F.lit(False))


def payload_text(payload: Column) -> Column:
    """Decode a binary payload as UTF-8 text, unchanged (null stays null)."""
    return payload.cast("string")
