"""Landed topic records: validation, decoding and quarantine.

A record's value must be a UTF-8, strict-JSON object whose field names are
only ``id``, ``timestamp``, ``nick`` and ``body`` (exact case), with no
nested object or array, and whose ``body`` is a string.  Every other record is
rejected with exactly one reason, the first that applies:

``null_record``   value is NULL or the JSON literal ``null``
``malformed``     empty bytes, invalid UTF-8, or not strict JSON
``wrong_type``    top level not an object, a field holding an object or array,
                  or a body that is a number or boolean
``unknown_field`` a field name other than the four
``missing_body``  body absent or null

The value is parsed into a VARIANT (``try_parse_json``), and every check is a
native expression over it, so validation is a single projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.schemas import POST_FIELDS, RECORD_KEY

REASONS = ("null_record", "malformed", "wrong_type", "unknown_field", "missing_body")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); landed repeats are copies, so any one is kept.

    De-duplicating on the key (not the whole row) also keeps the validation
    that follows above the shuffle: it then runs spread over the shuffle
    partitions, whatever the file layout of the input, instead of being
    pushed down into the scan tasks.
    """
    return records.dropDuplicates(RECORD_KEY)


def _field_type(fields: Column, name: str) -> Column:
    """Variant type name of one field ('STRING', 'VOID', 'OBJECT<...>', ...), NULL when absent."""
    return F.schema_of_variant(F.try_element_at(fields, F.lit(name)))


def strict_json(text: Column) -> Column:
    """The parsed JSON value of ``text``, or NULL unless it is one complete value and nothing else.

    The parser ignores whatever follows a complete value, so the text is
    parsed as the only element of an array.  Only a bracket in the text could
    close that array early; such a text must also parse as a field of an object.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    within = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(alone & (~F.contains(text, F.lit("]")) | within), F.try_variant_get(listed, "$[0]", "variant"))


def with_validation(records: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed value) and ``reason`` (NULL for a valid record).

    The value comes out of a one-element array, so that a filter on the reason
    stays above it.  Pushed below, it would parse the text anew for each check.
    """
    text = F.col("value").cast("string")
    df = records.withColumn("_v", F.explode(F.array(F.when(F.is_valid_utf8(text), strict_json(text)))))
    v = F.col("_v")
    top = F.schema_of_variant(v)
    fields = F.try_variant_get(v, "$", "map<string,variant>")
    field_types = F.transform(F.map_values(fields), lambda x: F.schema_of_variant(x))
    nested = F.exists(field_types, lambda t: t.startswith("OBJECT") | t.startswith("ARRAY"))
    body_type = _field_type(fields, "body")
    body_not_text = body_type.isNotNull() & ~body_type.isin("STRING", "VOID")
    unknown = F.exists(F.map_keys(fields), lambda k: ~k.isin(*POST_FIELDS))
    reason = (
        F.when(F.col("value").isNull() | (top == "VOID"), F.lit("null_record"))
        .when(v.isNull(), F.lit("malformed"))
        .when(~top.startswith("OBJECT") | nested | body_not_text, F.lit("wrong_type"))
        .when(unknown, F.lit("unknown_field"))
        .when(body_type.isNull() | (body_type == "VOID"), F.lit("missing_body"))
    )
    return df.withColumn("reason", reason)


# A JSON number as written, right after a quoted key and its colon.
NUMBER_AFTER_KEY = r'"{name}"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'


def _key_pattern(name: str) -> str:
    """Pattern of a field name in which any letter may be written as its unicode escape."""
    return "".join(rf"(?:{letter}|\\u00(?i:{ord(letter):02x}))" for letter in name)

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def post_fields(v: Column, text: Column) -> list[Column]:
    """The four post fields as text: strings as decoded, numbers and booleans as written, NULL when null or missing.

    Parsing normalises numbers (1.50 reads back as 1.5, -0 as 0), so a numeric
    field's text is taken from the raw value instead.  In a valid record
    every field is a top-level key (nested values are rejected), and a
    quoted key followed by a colon cannot occur inside a string, so the first
    match is the field itself.
    """
    out = []
    for name in POST_FIELDS:
        kind = F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))
        numeric = kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")
        written = F.regexp_extract(text, NUMBER_AFTER_KEY.replace("{name}", _key_pattern(name)), 1)
        value = F.when(numeric, written).otherwise(F.try_variant_get(v, f"$.{name}", "string"))
        out.append(value.alias(name))
    return out


def decode_valid(validated: DataFrame, *others: str) -> DataFrame:
    """Posts from validated records: one row per valid record, with the ``others`` columns kept as they are."""
    return validated.where(F.col("reason").isNull()).select(
        "topic",
        "partition",
        "offset",
        *post_fields(F.col("_v"), F.col("value").cast("string")),
        F.col("timestamp").alias("event_time"),
        *others,
    )


def rejects(validated: DataFrame) -> DataFrame:
    """Quarantine rows from validated records: raw value, record time and reason."""
    return validated.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "value", F.col("timestamp").alias("event_time"), "reason"
    )


def decode_tweets(records: DataFrame) -> DataFrame:
    """Each distinct valid record decoded into id, timestamp, nick, body and event_time."""
    return decode_valid(with_validation(distinct_records(records)))


def reject_bad_tweets(records: DataFrame) -> DataFrame:
    """Each distinct invalid record with its raw value, record time and first failing reason."""
    return rejects(with_validation(distinct_records(records)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def reject_counts_by_reason(records: DataFrame) -> DataFrame:
    """Quarantined records counted per reason and UTC calendar day of the record time."""
    day = utc_date(F.col("event_time"))
    return (
        reject_bad_tweets(records)
        .groupBy("reason", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("rejects"))
    )
