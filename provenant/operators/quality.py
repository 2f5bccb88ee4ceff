"""Parsing and judging topic messages: rules, the valid/invalid split, dead letters.

Everything here is a projection over one message at a time, so parse, stamp
and validate run in one whole-stage-codegen stage with the scan.  The only
shuffles are the message deduplication and the per-batch aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provenant.functions.payload import is_json_object, payload_columns, payload_text
from provenant.functions.rules import Rule, default_rules, errors_of
from provenant.functions.times import batch_of
from provenant.schemas import PAYLOAD_FIELDS, RECORD_FIELDS
from provenant.sources.topic import MESSAGE_KEY

ERROR_SEPARATOR = ", "


def parse_messages(deliveries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten each delivery's payload into the nine fields, keeping its position.

    Columns: src_partition, src_offset, published_at, the nine payload fields,
    then any ``keep`` columns of the input (for instance ``payload``).  Works on
    streaming deliveries too; duplicates are not dropped here.
    """
    return deliveries.select("src_partition", "src_offset", "published_at", payload_columns(payload_text(F.col("payload"))), *keep)


def with_errors(parsed: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``errors`` (messages of failing rules, in order) and ``is_valid``."""
    rules = rules if rules is not None else default_rules()
    return parsed.withColumn("errors", errors_of(rules)).withColumn("is_valid", F.size("errors") == 0)


def with_rule_flags(parsed: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add one boolean column per rule, true when the message fails it."""
    rules = rules if rules is not None else default_rules()
    return parsed.select("*", *[r.check.isNotNull().alias(r.name) for r in rules])


def with_batch(df: DataFrame, ts: str = "published_at") -> DataFrame:
    """Add ``batch_id``: the 15-second micro-batch of the publish time."""
    return df.withColumn("batch_id", batch_of(F.col(ts)))


def judged_messages(
    deliveries: DataFrame,
    rules: list[Rule] | None = None,
    keep: tuple[str, ...] = (),
    valid: bool | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Distinct messages with parsed fields, ``batch_id``, ``errors`` and ``is_valid``.

    ``columns`` projects before the deduplication, so the shuffle carries only
    the columns the caller needs.  ``valid`` then keeps only valid (True) or
    invalid (False) messages.  The validity filter is applied after the
    deduplication on purpose: above the aggregate it cannot be pushed into the
    parsing projection, where the optimizer would inline (and so repeat) the
    JSON parse once per referenced field.
    """
    judged = with_batch(with_errors(parse_messages(deliveries, keep), rules))
    if columns is not None:
        wanted = [c for c in columns if c not in MESSAGE_KEY]
        if valid is not None and "is_valid" not in wanted:
            wanted.append("is_valid")
        judged = judged.select(*MESSAGE_KEY, *wanted)
    judged = judged.dropDuplicates(MESSAGE_KEY)
    if valid is not None:
        judged = judged.where(F.col("is_valid") if valid else ~F.col("is_valid"))
    return judged


def _type_of_text(value: Column) -> Column:
    return (
        F.when(value.isNull(), "VOID")
        .when(value.startswith("{"), "OBJECT")
        .when(value.startswith("["), "ARRAY")
        .when(value.isin("true", "false"), "BOOLEAN")
        .when(value.try_cast("double").isNotNull(), "DOUBLE")
        .otherwise("STRING")
    )


def payload_fields(deliveries: DataFrame) -> DataFrame:
    """Per top-level key of the payloads and type of its value: how many messages carry it, and since when.

    Finds renamed, mistyped and unknown fields, which parsing ignores.  Where a
    payload repeats a key, the last value counts.  Typed parsing refuses objects
    that repeat a key inside a nested one; there the type is read off the
    value's text, so that a string holding a number counts as a number.
    """
    text = payload_text(F.col("payload"))
    types_of = lambda value_type, name: F.transform(
        F.map_entries(F.from_json(text, f"map<string, {value_type}>")),
        lambda e: F.struct(e["key"].alias("field"), name(e["value"]).alias("type")),
    )
    typed = F.coalesce(types_of("variant", F.schema_of_variant), types_of("string", _type_of_text))
    last = F.filter("fields", lambda e, k: ~F.exists(F.slice("fields", k + 2, F.size("fields")), lambda later: later["field"] == e["field"]))
    messages = (
        deliveries.select(*MESSAGE_KEY, "published_at", F.when(is_json_object(text), typed).alias("fields"))
        .dropDuplicates(MESSAGE_KEY)
        .select("published_at", F.inline(last))
    )
    kind = (
        F.when(F.col("type").isNull() | (F.col("type") == "VOID"), "null")
        .when(F.col("type").startswith("OBJECT"), "object")
        .when(F.col("type").startswith("ARRAY"), "array")
        .when(F.col("type") == "STRING", "string")
        .when(F.col("type") == "BOOLEAN", "boolean")
        .otherwise("number")
    )
    return (
        messages.groupBy("field", kind.alias("json_type"))
        .agg(F.count(F.lit(1)).alias("messages"), F.min("published_at").alias("first_seen"), F.max("published_at").alias("last_seen"))
        .select("field", "json_type", F.col("field").isin(*PAYLOAD_FIELDS).alias("known"), "messages", "first_seen", "last_seen")
    )


def side_of(is_valid: Column) -> Column:
    return F.when(is_valid, F.lit("valid")).otherwise(F.lit("invalid"))


def original_record() -> Column:
    """The eleven parsed columns of a message as a struct, nulls kept."""
    return F.struct(*[F.col(name) for name in RECORD_FIELDS])


def dead_letter_envelope(judged_invalid: DataFrame, failed_at: Column) -> DataFrame:
    """Wrap invalid messages: record struct, joined errors, batch id text, failure time, raw text.

    ``judged_invalid`` holds invalid judged messages with ``batch_id`` and ``payload``.
    """
    return judged_invalid.select(
        "src_partition",
        "src_offset",
        original_record().alias("original_record"),
        F.array_join("errors", ERROR_SEPARATOR).alias("error"),
        F.col("batch_id").cast("string").alias("batch_id"),
        failed_at.alias("failed_at"),
        payload_text(F.col("payload")).alias("raw_payload"),
    )


def batch_counts(judged: DataFrame) -> DataFrame:
    """Total, valid and invalid distinct messages per batch (batches with a message only)."""
    return judged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_valid")).alias("valid"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
    )
